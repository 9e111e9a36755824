"""Low-cost approximate aggregations using sketches, whose memory use does not grow with order volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.measures import total_orders
from orderlake.plans.dimensions import DIMENSIONS
from orderlake.reports.service import DURATION_PERCENTILES
from orderlake.sources.datasets import CAR_ORDERS


def estimate_members(orders: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate dimension cardinality per order year and for `all` years. The default standard error is 0.8%.

    The overall estimate merges the yearly HyperLogLog sketches, so the orders are scanned once.
    """

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(value, precision_bits)

    sketches = {
        "date": F.hll_union(
            build_sketch(F.unix_date("order_date")),
            build_sketch(F.unix_date("shipment_date")),
        )
    }
    sketches.update(
        {
            dimension.name: build_sketch(F.xxhash64(*dimension.natural_key))
            for dimension in DIMENSIONS
        }
    )
    structs = [
        F.struct(F.lit(name).alias("dimension"), sketch.alias("sketch"))
        for name, sketch in sketches.items()
    ]
    return (
        orders.groupBy(F.year("order_date").alias("year"))
        .agg(total_orders(), F.array(*structs).alias("sketches"))
        .select("year", "total_orders", F.inline("sketches"))
        .withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("dimension", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("members"),
            F.sum("total_orders").alias("total_orders"),
        )
    )


def estimate_durations(orders: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate percentiles of non-negative durations per country and mode, within the relative `rank_error`."""
    probabilities = [percentile / 100 for percentile in DURATION_PERCENTILES.values()]
    estimates = F.percentile_approx(
        "delivery_duration_days", probabilities, math.ceil(1 / rank_error)
    )
    return (
        orders.filter(F.col("delivery_duration_days") >= 0)
        .groupBy("country", "transport_mode")
        .agg(
            total_orders(),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(DURATION_PERCENTILES)
            ],
        )
    )


def estimate_frequent_locations(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return every location with at least `min_share` of all orders, and none below `min_share - 2 * max_error`.

    Each task builds a frequent-items sketch and emits only its top-k entries. The sketch and the truncation
    each contribute at most half of `max_error`, the bound on a count's error as a fraction of all orders.
    """
    top_k = math.ceil(2 / max_error)
    location_sql = "to_json(struct(city, country))"
    top_locations = F.expr(f"approx_top_k({location_sql}, {top_k}, {3 * top_k})")
    order_count = orders.agg(F.count("*")).scalar()
    return (
        orders.groupBy(F.spark_partition_id())
        .agg(top_locations.alias("leaders"))
        .select(F.inline("leaders"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_orders"))
        .filter(F.col("estimated_orders") >= order_count * (min_share - max_error))
        .select(
            F.from_json("item", "city string, country string").alias("location"),
            "estimated_orders",
        )
        .select("location.*", "estimated_orders")
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each dimension, per order year and overall.

    Returns one row per `dimension` and `period`. It runs in a single pass and shuffles only sketches, so it
    is a cheap sizing check before a rebuild.
    """
    return estimate_members(CAR_ORDERS.read(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time to shipment by country and transport mode.

    Returns one row per country and mode with its exact order count and the p50, p90 and p99 duration in days.
    """
    return estimate_durations(CAR_ORDERS.read(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations that account for a large share of all orders, without counting the long tail.

    Returns one row per location with roughly 0.5% or more of all orders, with its `estimated_orders`.
    """
    return estimate_frequent_locations(CAR_ORDERS.read(spark, data_dir))
