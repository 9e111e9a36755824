"""Data quality trends: warehouse load lag and month-over-month distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, utc_day
from orderlake.functions.measures import percent
from orderlake.operators.joins import skew_safe_join
from orderlake.operators.quantiles import quantile, with_cumulative_counts
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize

MIX_COLUMNS = ("country", "vehicle_brand", "transport_mode")


def load_lags(orders: DataFrame, late_threshold_days: int = 30) -> DataFrame:
    """Compute shipment-to-load lag in days and the percentage of late-arriving orders per shipment month."""
    lag = F.datediff(utc_day("record_created_at"), "shipment_date").alias("lag")
    histogram = orders.groupBy(
        month_start("shipment_date").alias("shipment_month"), lag
    ).count()
    late_arrival_count = F.sum(
        F.when(F.col("lag") > late_threshold_days, F.col("count")).otherwise(0)
    )
    return (
        with_cumulative_counts(histogram, ["shipment_month"], "lag", F.col("count"))
        .groupBy("shipment_month")
        .agg(
            F.sum("count").alias("total_orders"),
            quantile("lag", 50).alias("p50_lag_days"),
            quantile("lag", 99).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
            percent(late_arrival_count, F.sum("count")).alias("straggler_pct"),
        )
    )


def mix_shifts(orders: DataFrame, columns: Sequence[str] = MIX_COLUMNS) -> DataFrame:
    """Compare each string column's distribution with the previous month's, where both months have orders.

    `shift_pct` is the total variation distance: the percentage of the month's orders that would have to change
    value to match the previous distribution. `new_values` and `lost_values` count the values found only in the
    current month and only in the previous month, respectively.
    """
    values = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
            for name in columns
        ]
    )
    counts = (
        orders.select(month_start("order_date").alias("order_month"), F.inline(values))
        .groupBy("order_month", "column_name", "value")
        .count()
    )
    paired_counts = materialize(
        counts.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("order_month", F.col("ahead")).alias("order_month"),
            "column_name",
            "value",
        )
        .agg(
            F.sum(F.col("count") * (1 - F.col("ahead"))).alias("now"),
            F.sum(F.col("count") * F.col("ahead")).alias("before"),
        )
    )
    group_keys = ["order_month", "column_name"]
    totals = paired_counts.groupBy(group_keys).agg(
        F.sum("now").alias("all_now"), F.sum("before").alias("all_before")
    )
    nonzero_totals = totals.filter(F.least("all_now", "all_before") > 0)
    share_delta = percent("now", "all_now") - percent("before", "all_before")
    return (
        skew_safe_join(paired_counts, nonzero_totals, group_keys, "inner", ["value"])
        .groupBy(group_keys)
        .agg(
            (F.sum(F.abs(share_delta)) / 2).alias("shift_pct"),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("lost_values"),
        )
    )


def monthly_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from shipment to load, which indicates how long a month's metrics keep changing.

    Returns one row per `shipment_month` with the median, 99th percentile and maximum lag in days, and the
    percentage of orders with a lag over 30 days.
    """
    return load_lags(CAR_ORDERS.read(spark, data_dir))


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in country, brand and transport mode to detect a missing source or changed wording.

    Returns one row per `order_month` and column with the `shift_pct` from the previous month, and the number
    of values that appeared and disappeared.
    """
    return mix_shifts(CAR_ORDERS.read(spark, data_dir))
