"""Gold layer: summary tables for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.measures import kpis_from_totals, order_totals, total_orders
from orderlake.plans.dimensions import VEHICLE
from orderlake.plans.star import join_dimensions
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.tables import BRAND_PERFORMANCE, FACT_ORDERS, ORDER_SUMMARY
from orderlake.sources.warehouse import Warehouse


def summarize_orders(orders: DataFrame) -> DataFrame:
    """Return one row with the order count, late delivery percentage, average delay and average rating.

    Empty input produces a count of 0 and three nulls.
    """
    return orders.agg(*order_totals()).select(kpis_from_totals())


def summarize_brands(orders: DataFrame) -> DataFrame:
    """Compute the order count, average rating and average delay per brand, for batch or streaming input."""
    averages = [
        F.avg("rating").alias("avg_rating"),
        F.avg("delay_days").alias("avg_delay"),
    ]
    return orders.groupBy("vehicle_brand").agg(total_orders(), *averages)


def summarize_brands_from_star(warehouse: Warehouse) -> DataFrame:
    """Compute brand KPIs from the stored fact table and vehicle dimension. They must match the gold table."""
    return summarize_brands(
        join_dimensions(
            warehouse.read(FACT_ORDERS), {VEHICLE.key: warehouse.read(VEHICLE.table)}
        )
    )


def order_summary_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the one-row summary of all orders.

    Returns the stored table: order count, late delivery percentage, average delay and average rating. Orders
    with null values are counted, but the nulls are excluded from the averages.
    """
    summary = summarize_orders(CAR_ORDERS.read(spark, data_dir))
    return Warehouse.of_session(spark).overwrite(ORDER_SUMMARY, summary)


def brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of order count, average rating and average delay per brand.

    Returns the stored table: one row per brand, including the empty one.
    """
    brand_kpis = summarize_brands(CAR_ORDERS.read(spark, data_dir))
    return Warehouse.of_session(spark).overwrite(BRAND_PERFORMANCE, brand_kpis)
