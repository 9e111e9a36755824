"""Delay reports: trends, outliers and associated factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import (
    late_delivery_pct,
    order_totals,
    percent,
    total_orders,
)
from orderlake.operators.backfitting import backfit
from orderlake.operators.joins import skew_safe_join
from orderlake.operators.quantiles import quantile, with_cumulative_counts
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize

LANE = ("country", "transport_mode")
DELAY_FACTORS = ("transport_mode", "country", "vehicle_brand")


def longest_delays(orders: DataFrame) -> DataFrame:
    """Return all orders tied for the maximum delay."""
    max_delay = orders.agg(F.max("delay_days")).scalar()
    return orders.filter(F.col("delay_days") == max_delay).select(
        "order_key", "order_date", "shipment_date", "delay_days"
    )


def delay_by_month(orders: DataFrame) -> DataFrame:
    """Compute the order count and mean delay per calendar month of the order date."""
    by_month = orders.groupBy(
        F.year("order_date").alias("year"), F.month("order_date").alias("month")
    )
    return by_month.agg(total_orders(), F.avg("delay_days").alias("avg_delay"))


def rolling_delay_metrics(orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the late rate and mean delay per lane over the `window_days` days ending on each shipment date.

    The window runs over daily aggregates, so its size is bounded by the number of days, not by order volume.
    """
    window = (
        Window.partitionBy(*LANE)
        .orderBy(F.unix_date("shipment_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window)
        for name in (
            "total_orders",
            "late_sum",
            "late_known",
            "delay_sum",
            "delay_known",
        )
    }
    daily_totals = orders.groupBy(*LANE, "shipment_date").agg(*order_totals())
    return daily_totals.select(
        *LANE,
        "shipment_date",
        F.col("total_orders").alias("day_orders"),
        rolling_sums["total_orders"].alias("window_orders"),
        percent(rolling_sums["late_sum"], rolling_sums["late_known"]).alias(
            "late_delivery_pct"
        ),
        F.try_divide(rolling_sums["delay_sum"], rolling_sums["delay_known"]).alias(
            "avg_delay"
        ),
    )


def extreme_delays(orders: DataFrame) -> DataFrame:
    """Return orders whose delay exceeds Q3 + 3 * IQR of the delayed orders in their lane."""
    delayed = orders.filter(F.col("delay_days") > 0).select(
        "order_key", *LANE, "delay_days"
    )
    histogram = with_cumulative_counts(
        delayed.groupBy(*LANE, "delay_days").count(), LANE, "delay_days", F.col("count")
    )
    q1, q3 = (
        quantile("delay_days", percentile).cast("bigint") for percentile in (25, 75)
    )
    lane_stats = materialize(
        histogram.groupBy(*LANE).agg(
            (q3 + 3 * (q3 - q1)).alias("limit_days"), F.sum("count").alias("count")
        )
    )
    joined = skew_safe_join(
        delayed,
        lane_stats.drop("count"),
        LANE,
        "inner",
        ["order_key"],
        key_counts=lane_stats,
    )
    return joined.filter(F.col("delay_days") > F.col("limit_days")).select(
        *delayed.columns, "limit_days"
    )


def delay_impact_of_checks(orders: DataFrame) -> DataFrame:
    """Compute late rate and duration per mode and check combination, with fully checked orders as the baseline."""
    metrics = orders.groupBy(
        "transport_mode", "inventory_verified", "payment_confirmed"
    ).agg(
        total_orders(),
        late_delivery_pct(),
        F.avg("delivery_duration_days").alias("avg_duration_days"),
    )
    fully_checked_rate = F.when(
        F.col("inventory_verified") & F.col("payment_confirmed"),
        F.col("late_delivery_pct"),
    )
    baseline = F.max(fully_checked_rate).over(Window.partitionBy("transport_mode"))
    return metrics.withColumn("late_ratio", F.try_divide("late_delivery_pct", baseline))


def adjusted_delays(
    orders: DataFrame, factors: Sequence[str] = DELAY_FACTORS, iterations: int = 10
) -> DataFrame:
    """Compute the mean delay per factor level, both unadjusted and adjusted for the other factors."""
    column_renames = {
        "count": "total_orders",
        "mean": "avg_delay",
        "adjusted_mean": "adjusted_delay",
    }
    return backfit(orders, factors, "delay_days", iterations).withColumnsRenamed(
        column_renames
    )


def highest_delay_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when the longest delay occurred.

    Returns one row per order with the maximum delay, including ties, with its order and shipment dates.
    """
    return longest_delays(CAR_ORDERS.read(spark, data_dir))


def monthly_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean delay by order month.

    Returns one row per `year` and `month`. Orders with a null delay are counted but excluded from the mean.
    """
    return delay_by_month(CAR_ORDERS.read(spark, data_dir))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rolling 28-day late rate and mean delay by country and transport mode.

    Returns one row per country, mode and day with shipments. All orders in the window are weighted equally.
    """
    return rolling_delay_metrics(CAR_ORDERS.read(spark, data_dir))


def delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose delay is an outlier for their country and transport mode.

    Returns one row per order above the `limit_days` threshold, which is three interquartile ranges above the
    third quartile of the lane's delayed orders.
    """
    return extreme_delays(CAR_ORDERS.read(spark, data_dir))


def release_check_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how skipped inventory or payment checks correlate with late delivery.

    Returns one row per transport mode and check combination. `late_ratio` is the group's late rate divided by
    that of the mode's fully checked orders.
    """
    return delay_impact_of_checks(CAR_ORDERS.read(spark, data_dir))


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute delay to transport mode, country and brand.

    Returns one row per `factor` and `member`. Unlike `avg_delay`, `adjusted_delay` controls for the other
    factors, so a brand is not penalized for shipping by a slow mode or to a slow country.
    """
    return adjusted_delays(CAR_ORDERS.read(spark, data_dir))
