"""Order cleaning: critical-field validation, case normalisation and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.logic import any_of

# Fields required for a valid order; all others are optional.
CRITICAL_FIELDS = ("order_date", "shipment_date", "city")

_CAPITALISED_COLUMNS = ("city", "vehicle_brand", "vehicle_color", "transport_mode")


def rejection_reasons() -> dict[str, Column]:
    """Return a missing-value predicate for each critical field, keyed by rejection reason."""
    return {
        "bad_order_date": F.col("order_date").isNull(),
        "bad_shipment_date": F.col("shipment_date").isNull(),
        "no_city": F.col("city") == "",
    }


def is_rejected() -> Column:
    """Return whether any critical field is missing."""
    return any_of(rejection_reasons().values())


def is_late(delay_days: Column) -> Column:
    """Return whether the delay is positive, or null if it is unknown."""
    return delay_days > 0


def clean_orders(extracted: DataFrame) -> DataFrame:
    """Drop rows missing a critical field, normalise case, and add the delivery duration and late flag."""
    return extracted.filter(~is_rejected()).withColumns(
        {
            **{name: F.initcap(name) for name in _CAPITALISED_COLUMNS},
            "country": F.upper("country"),
            "delivery_duration_days": F.datediff("shipment_date", "order_date"),
            "is_late_delivery": is_late(F.col("delay_days")),
        }
    )
