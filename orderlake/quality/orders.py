"""Data quality checks for the stored orders and their dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import digest
from orderlake.operators.copies import find_redundant_rows
from orderlake.plans.dimensions import DIMENSIONS, Dimension
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.tables import EXPOSED_COLUMNS, PUBLISHED_ORDERS

# Business columns used to detect duplicates; excludes the key and the load timestamp.
_CONTENT_COLUMNS = [
    name
    for name in PUBLISHED_ORDERS.columns
    if name not in ("order_key", "record_created_at")
]


def row_rules() -> dict[str, Column]:
    """Return named predicates that flag implausible or incomplete orders. A null result is not a violation."""
    duration = F.col("delivery_duration_days")
    rating = F.col("rating")
    return {
        "ships_before_order": F.col("shipment_date") < F.col("order_date"),
        "delay_exceeds_duration": (duration >= 0) & (duration < F.col("delay_days")),
        "rating_off_scale": (rating < 1) | (rating > F.col("max_rating")),
        "missing_country": F.col("country") == "",
        "missing_vehicle": F.array_contains(
            F.array("vehicle_brand", "vehicle_model", "vehicle_color"), ""
        ),
        "missing_transport": F.col("transport_mode") == "",
    }


def rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, including `repeated_order` for duplicates with a new key."""
    violated_rules = F.array(
        *[F.when(condition, rule) for rule, condition in row_rules().items()]
    )
    violations = orders.select(
        "order_key", F.explode(violated_rules).alias("rule")
    ).dropna()
    content_hash = digest(F.to_json(F.struct(*_CONTENT_COLUMNS))).alias("content")
    duplicates = find_redundant_rows(
        orders.select("order_key", content_hash), "content", ["order_key"]
    )
    return violations.unionByName(
        duplicates.select("order_key", F.lit("repeated_order").alias("rule"))
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = EXPOSED_COLUMNS
) -> DataFrame:
    """Return each column's null and empty-string counts, plus the exact distinct count and range of other values.

    The input is scanned once to count rows per column and value; all statistics are derived from those counts.
    """
    data_types = dict(df.dtypes)
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("_rows"),
        *[(F.grouping(name) == 0).alias(f"_of_{name}") for name in columns],
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    def build_profile(name: str) -> Column:
        is_empty = F.col(name) == "" if data_types[name] == "string" else F.lit(False)
        value = F.when(~is_empty, F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            count_rows_where(F.col(f"_of_{name}") & F.isnull(name)).alias("null_count"),
            count_rows_where(is_empty).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
        )

    return value_counts.agg(
        F.array(*map(build_profile, columns)).alias("profiles")
    ).select(F.inline("profiles"))


def dimension_staleness(
    orders: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count the total, unused and missing members of each dimension, and the orders with no matching member."""

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    def audit_dimension(dimension: Dimension) -> DataFrame:
        natural_key = list(dimension.natural_key)
        order_counts = orders.groupBy(natural_key).agg(F.count("*").alias("orders"))
        member_counts = (
            dimensions[dimension].groupBy(natural_key).agg(F.count("*").alias("rows"))
        )
        return order_counts.join(member_counts, natural_key, "full").agg(
            F.lit(dimension.name).alias("dimension"),
            sum_or_zero(F.col("rows")).alias("members"),
            sum_or_zero(F.when(F.isnull("orders"), F.col("rows"))).alias(
                "unused_members"
            ),
            F.count_if(F.isnull("rows")).alias("missing_members"),
            sum_or_zero(F.when(F.isnull("rows"), F.col("orders"))).alias(
                "unmatched_orders"
            ),
        )

    return reduce(DataFrame.unionByName, map(audit_dimension, dimensions))


def order_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored orders that passed cleaning but are implausible, incomplete or duplicated.

    Returns one row per order and violated `rule`: one of the `row_rules`, or `repeated_order`.
    """
    return rule_violations(CAR_ORDERS.read(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns exposed to SQL users.

    Returns one row per column with its null, empty-string and distinct counts, and its min and max as strings.
    """
    return profile_columns(CAR_ORDERS.read(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how stale the previously loaded dimensions are before facts are built against them.

    Returns one row per `dimension`. `unmatched_orders` counts the orders that would get a null foreign key.
    """
    existing_dimensions = {
        dimension: dimension.inherited.read(spark, data_dir) for dimension in DIMENSIONS
    }
    return dimension_staleness(CAR_ORDERS.read(spark, data_dir), existing_dimensions)
