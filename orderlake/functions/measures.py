"""Delivery measures shared by gold tables and reports.

Averages ignore nulls, and a measure with no non-null inputs is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTALS = (
    "total_orders",
    "late_sum",
    "late_known",
    "delay_sum",
    "delay_known",
    "rating_sum",
    "rating_known",
)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0 or null."""
    return F.try_divide(numerator, denominator) * 100


def has_five_point_rating() -> Column:
    """Return whether an order has a valid rating on the five-point scale. Never null."""
    return F.coalesce(
        (F.col("max_rating") == 5) & F.col("rating").between(1, 5), F.lit(False)
    )


def total_orders() -> Column:
    """Return an aggregate for the order count."""
    return F.count("*").alias("total_orders")


def late_delivery_pct() -> Column:
    """Return an aggregate for the percentage of late orders, ignoring rows where `is_late_delivery` is null."""
    return (F.avg(F.col("is_late_delivery").cast("int")) * 100).alias(
        "late_delivery_pct"
    )


def order_totals() -> list[Column]:
    """Return aggregates for the counts and sums in `TOTALS`. Unlike averages, these are additive."""
    return [
        total_orders(),
        F.count_if("is_late_delivery").alias("late_sum"),
        F.count("is_late_delivery").alias("late_known"),
        F.sum("delay_days").alias("delay_sum"),
        F.count("delay_days").alias("delay_known"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_known"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that roll up the `TOTALS` columns across groups."""
    return [F.sum(name).alias(name) for name in TOTALS]


def kpis_from_totals() -> list[Column]:
    """Derive the four summary KPIs from the `TOTALS` columns."""
    return [
        F.col("total_orders"),
        percent("late_sum", "late_known").alias("late_delivery_pct"),
        F.try_divide("delay_sum", "delay_known").alias("avg_delay_days"),
        F.try_divide("rating_sum", "rating_known").alias("avg_customer_rating"),
    ]
