"""Delivery performance reports by transport mode, location, quarter and wait time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import (
    has_five_point_rating,
    kpis_from_totals,
    late_delivery_pct,
    order_totals,
    summed_totals,
    total_orders,
)
from orderlake.operators.joins import join_lookup_tables
from orderlake.operators.quantiles import quantile, with_cumulative_counts
from orderlake.plans.dimensions import LOCATION, TRANSPORT, build_date_dimension
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize

DURATION_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def mode_performance(orders: DataFrame) -> DataFrame:
    """Compute delay metrics and exact duration percentiles per mode. Percentiles exclude negative durations."""
    duration_col = "delivery_duration_days"
    histogram = orders.groupBy("transport_mode", duration_col).agg(*order_totals())
    valid_order_count = F.when(F.col(duration_col) >= 0, F.col("total_orders"))
    percentiles = [
        quantile(duration_col, percentile).alias(name)
        for name, percentile in DURATION_PERCENTILES.items()
    ]
    return (
        with_cumulative_counts(
            histogram, ["transport_mode"], duration_col, valid_order_count
        )
        .groupBy("transport_mode")
        .agg(*summed_totals(), *percentiles)
        .select("transport_mode", *kpis_from_totals(), *DURATION_PERCENTILES)
        .withColumnRenamed("avg_delay_days", "avg_delay")
        .drop("avg_customer_rating")
    )


def kpis_by_location(orders: DataFrame) -> DataFrame:
    """Roll up KPIs by city, by country and overall, computing each level from its own order totals."""
    city_totals = orders.groupBy("country", "city").agg(*order_totals())
    # A rollup over empty input has no grand total row; a zero-count placeholder guarantees one.
    placeholder = orders.sparkSession.sql("SELECT 0L AS total_orders")
    level = F.array(F.lit("city"), F.lit("country"), F.lit("all"))[
        F.bit_count(F.grouping_id())
    ]
    return (
        city_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "city")
        .agg(level.alias("level"), *summed_totals())
        .filter((F.col("total_orders") > 0) | (F.col("level") == "all"))
        .select("level", "country", "city", *kpis_from_totals())
    )


def quarterly_figures(
    orders: DataFrame, dates: DataFrame, locations: DataFrame, transports: DataFrame
) -> DataFrame:
    """Join orders to the dimensions and compute delivery metrics per order quarter, country and mode.

    The date dimension is joined on both order and shipment date. Unmatched orders get a null country or mode.
    """
    quarter_number = F.col("year") * 4 + F.col("quarter")
    joined = join_lookup_tables(
        orders,
        {
            ("order_date",): dates.select(
                F.col("date").alias("order_date"), "year", "quarter"
            ),
            ("shipment_date",): dates.select(
                F.col("date").alias("shipment_date"), quarter_number.alias("shipped_in")
            ),
            LOCATION.natural_key: locations,
            TRANSPORT.natural_key: transports,
        },
        ["order_key"],
    )
    enriched = joined.withColumns(
        {
            "country": F.when(F.isnotnull(LOCATION.key), F.col("country")),
            "transport_mode": F.when(
                F.isnotnull(TRANSPORT.key), F.col("transport_mode")
            ),
        }
    )
    return enriched.groupBy("year", "quarter", "country", "transport_mode").agg(
        total_orders(),
        late_delivery_pct(),
        F.avg("delivery_duration_days").alias("avg_duration_days"),
        F.count_if(F.col("shipped_in") > quarter_number).alias(
            "shipped_in_later_quarter"
        ),
    )


def ratings_by_delay_band(orders: DataFrame) -> DataFrame:
    """Compute the mean five-point rating and the percentage of low ratings per brand and delay band."""
    delay = F.col("delay_days")
    band = (
        F.when(delay.isNull(), "unknown")
        .when(delay <= 0, "none")
        .when(delay <= 3, "1-3")
        .when(delay <= 7, "4-7")
        .when(delay <= 14, "8-14")
        .otherwise("15+")
    )
    return (
        orders.filter(has_five_point_rating())
        .groupBy("vehicle_brand", band.alias("delay_band"))
        .agg(
            F.count("*").alias("rated_orders"),
            F.avg("rating").alias("avg_rating"),
            (F.avg((F.col("rating") <= 2).cast("int")) * 100).alias("low_rating_pct"),
        )
    )


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Compute the count and mean age of open orders (placed but not yet shipped) per country and day.

    Each order contributes +1 on its order date and -1 on its shipment date. Running sums of these deltas
    give the backlog, which avoids exploding each order into one row per open day.
    """
    deltas = F.array(
        F.struct(F.unix_date("order_date").alias("since"), F.lit(1).alias("change")),
        F.struct(
            F.unix_date("shipment_date").alias("since"), F.lit(-1).alias("change")
        ),
    )
    daily_deltas = (
        orders.filter(F.col("shipment_date") > F.col("order_date"))
        .select("country", F.unix_date("order_date").alias("placed"), F.inline(deltas))
        .groupBy("country", "since")
        .agg(
            F.sum("change").alias("change"),
            F.sum(F.col("change") * F.col("placed")).alias("placed_change"),
        )
    )
    window = Window.partitionBy("country").orderBy("since")
    backlog_intervals = daily_deltas.select(
        "country",
        "since",
        (F.lead("since").over(window) - 1).alias("until"),
        F.sum("change").over(window).alias("open_orders"),
        F.sum("placed_change").over(window).alias("placed_sum"),
    )
    age_sum = F.col("day") * F.col("open_orders") - F.col("placed_sum")
    return (
        backlog_intervals.filter(F.col("open_orders") > 0)
        .withColumn("day", F.explode(F.sequence("since", "until")))
        .select(
            "country",
            F.date_from_unix_date("day").alias("day"),
            "open_orders",
            (age_sum / F.col("open_orders")).alias("avg_age_days"),
        )
    )


def transport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transport modes by late rate and by median and tail time to shipment.

    Returns one row per mode with its late rate, mean delay and exact p50, p90 and p99 duration in days.
    """
    return mode_performance(CAR_ORDERS.read(spark, data_dir))


def location_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs by country and city, with subtotals and a grand total.

    Returns one row per city, one per country and one overall, distinguished by `level`.
    """
    return kpis_by_location(CAR_ORDERS.read(spark, data_dir))


def star_quarterly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to the previously loaded dimensions and report by quarter, country and mode.

    Returns one row per group with its late rate, mean duration and count of orders shipped in a later quarter.
    Orders with an unmatched location or mode are kept and grouped under null.
    """
    orders = CAR_ORDERS.read(spark, data_dir)
    dates = materialize(build_date_dimension(orders))
    return quarterly_figures(
        orders, dates, LOCATION.known(spark, data_dir), TRANSPORT.known(spark, data_dir)
    )


def rating_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each brand's ratings vary with delay.

    Returns one row per brand and `delay_band`, using only orders with a valid five-point rating.
    """
    return ratings_by_delay_band(CAR_ORDERS.read(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and mean age of open orders in each country.

    Returns one row per country and day with open orders. An order is open from its order date (inclusive) to
    its shipment date (exclusive).
    """
    return daily_backlog(CAR_ORDERS.read(spark, data_dir))
