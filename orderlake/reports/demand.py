"""Demand reports: top models and brand share over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_number, month_start
from orderlake.functions.measures import percent, total_orders
from orderlake.functions.text import ascii_upper
from orderlake.sources.datasets import CAR_ORDERS


def top_models_by_country(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most ordered models (case-insensitive) per country, excluding incomplete orders.

    Models are ranked after aggregation, and Spark keeps only each task's top rows before shuffling by country.
    """
    is_complete = (
        (F.col("country") != "")
        & (F.col("vehicle_brand") != "")
        & (F.col("vehicle_model") != "")
    )
    model_counts = (
        orders.filter(is_complete)
        .groupBy(
            "country",
            "vehicle_brand",
            ascii_upper("vehicle_model").alias("vehicle_model"),
        )
        .agg(total_orders())
    )
    window = Window.partitionBy("country").orderBy(
        F.desc("total_orders"), "vehicle_brand", "vehicle_model"
    )
    top_models = model_counts.withColumn(
        "position", F.row_number().over(window)
    ).filter(F.col("position") <= top_n)
    country_totals = model_counts.groupBy("country").agg(
        F.sum("total_orders").alias("country_orders")
    )
    return top_models.join(country_totals, "country").select(
        "country",
        "position",
        "vehicle_brand",
        "vehicle_model",
        "total_orders",
        percent("total_orders", "country_orders").alias("share_pct"),
    )


def monthly_brand_shares(orders: DataFrame) -> DataFrame:
    """Compute each brand's monthly order count, share of orders and year-over-year growth."""
    monthly_counts = orders.groupBy(
        "vehicle_brand", month_start("order_date").alias("order_month")
    ).agg(total_orders())
    window = Window.partitionBy("vehicle_brand").orderBy(month_number("order_month"))

    def get_lagged_count(months_back: int) -> Column:
        return F.coalesce(
            F.sum("total_orders").over(window.rangeBetween(-months_back, -months_back)),
            F.lit(0),
        )

    yoy_change = F.col("total_orders") - F.col("previous_year_orders")
    return monthly_counts.withColumns(
        {
            "share_pct": percent(
                "total_orders",
                F.sum("total_orders").over(Window.partitionBy("order_month")),
            ),
            "previous_month_orders": get_lagged_count(1),
            "previous_year_orders": get_lagged_count(12),
        }
    ).withColumn("yearly_growth_pct", percent(yoy_change, "previous_year_orders"))


def top_models_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most ordered car models in each country.

    Returns the order count and share per country and `position`. Ties are broken by brand and model name.
    """
    return top_models_by_country(CAR_ORDERS.read(spark, data_dir))


def brand_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's monthly order count, share of all orders and growth.

    Returns one row per brand and month with orders, compared with the previous month and the same month of
    the previous year.
    """
    return monthly_brand_shares(CAR_ORDERS.read(spark, data_dir))
