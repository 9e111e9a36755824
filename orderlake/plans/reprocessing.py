"""Load order messages with their raw text, so they can be reprocessed when the extraction patterns change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.operators.cleaning import clean_orders, is_rejected, rejection_reasons
from orderlake.operators.extraction import (
    ORDER_FIELDS,
    REWORDED_FIELDS,
    Field,
    extract_from_notes,
)
from orderlake.operators.joins import skew_safe_join
from orderlake.plans import gold, star
from orderlake.plans.dimensions import DIMENSIONS, missing_days, upsert_members
from orderlake.quality.quarantine import QUARANTINED_NOTES
from orderlake.session import run_concurrently
from orderlake.sources.datasets import ORDER_NOTES
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import (
    BRAND_PERFORMANCE,
    DIM_DATE,
    FACT_ORDERS,
    ORDER_COLUMNS,
    ORDER_SUMMARY,
    Table,
)
from orderlake.sources.warehouse import Warehouse

# `order_key` is the message's `note_id`, so it is stable across pattern changes and quarantining.
NOTE_ORDERS = Table(
    "silver.note_orders",
    f"note_id bigint, order_key bigint, record string, {ORDER_COLUMNS}",
)
# The outcome of the latest reprocessing run for each order.
RESTATEMENTS = Table(
    "silver.restatements",
    "order_key bigint, note_id bigint, old_order_key bigint, outcome string",
)

_VALUE_COLUMNS = NOTE_ORDERS.columns[3:]


def load_notes(
    warehouse: Warehouse, notes: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> None:
    """Deduplicate messages, write each to silver or quarantine, and rebuild the star schema and gold tables."""
    parsed = _parse_notes(notes, fields)
    warehouse.overwrite(QUARANTINED_NOTES, _select_rejected_notes(parsed))
    orders = warehouse.overwrite(NOTE_ORDERS, clean_orders(parsed))
    star.refresh_star(warehouse, orders)
    _restate_gold_and_check(warehouse, orders, parsed.count())


def reprocess(warehouse: Warehouse, fields: Sequence[Field]) -> None:
    """Reparse all stored messages with new patterns and restate the silver, quarantine, star and gold tables.

    Messages may leave or enter quarantine. Order and dimension keys are preserved. Each message is always in
    silver, quarantine or both, so an interrupted run is safe to retry.
    """
    existing_orders = warehouse.read(NOTE_ORDERS)
    quarantined = warehouse.read(QUARANTINED_NOTES)
    if not warehouse.exists(NOTE_ORDERS):
        raise IntegrityError(f"There is no {NOTE_ORDERS.name} to reprocess.")
    parsed = _parse_notes(
        existing_orders.unionByName(quarantined, allowMissingColumns=True), fields
    )
    old_values = existing_orders.select(
        "note_id",
        F.col("order_key").alias("old_order_key"),
        F.struct(*_VALUE_COLUMNS).alias("old"),
    )
    outcome = (
        F.when(F.isnull("old"), "recovered")
        .when(F.col("old") == F.struct(*_VALUE_COLUMNS), "same")
        .otherwise("changed")
    )
    warehouse.overwrite(
        RESTATEMENTS,
        clean_orders(parsed)
        .join(old_values, "note_id", "left")
        .withColumn("outcome", outcome),
    )

    warehouse.append(
        QUARANTINED_NOTES,
        _select_rejected_notes(parsed).join(quarantined, "note_id", "left_anti"),
    )
    orders = warehouse.overwrite(NOTE_ORDERS, clean_orders(parsed))
    warehouse.overwrite(QUARANTINED_NOTES, _select_rejected_notes(parsed))

    warehouse.append(DIM_DATE, missing_days(warehouse.read(DIM_DATE), orders))
    run_concurrently(
        warehouse.spark,
        lambda dimension: upsert_members(warehouse, dimension, orders),
        DIMENSIONS,
    )
    star.store_fact(warehouse, orders)
    _restate_gold_and_check(warehouse, orders, parsed.count())


def _parse_notes(notes: DataFrame, fields: Sequence[Field]) -> DataFrame:
    distinct_notes = notes.select("note_id", "record").distinct()
    return materialize(
        extract_from_notes(distinct_notes, fields).withColumn(
            "order_key", F.col("note_id")
        )
    )


def _select_rejected_notes(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_rejected()).withColumns(rejection_reasons())


def _restate_gold_and_check(
    warehouse: Warehouse, orders: DataFrame, note_count: int
) -> None:
    aggregates = {
        ORDER_SUMMARY: gold.summarize_orders(orders),
        BRAND_PERFORMANCE: gold.summarize_brands(orders),
    }
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.overwrite(table, aggregates[table]),
        aggregates,
    )
    fact_count, quarantined_count = (
        warehouse.read(table).count() for table in (FACT_ORDERS, QUARANTINED_NOTES)
    )
    if fact_count + quarantined_count != note_count:
        raise IntegrityError(
            f"{note_count} messages became {fact_count} facts and {quarantined_count} quarantined."
        )


def reprocess_with_new_patterns(
    spark: SparkSession, data_dir: str, fields: Sequence[Field] = REWORDED_FIELDS
) -> DataFrame:
    """Load the order messages with the standard patterns, reprocess them with new ones, and report the changes.

    Returns one row per fact with its current star schema and gold values. `outcome` is `recovered` (from
    quarantine), `changed` (at least one value differs) or `same`.
    """
    warehouse = Warehouse.of_session(spark)
    load_notes(warehouse, ORDER_NOTES.read(spark, data_dir))
    reprocess(warehouse, fields)
    brands = warehouse.read(BRAND_PERFORMANCE).select(
        "vehicle_brand", F.col("avg_delay").alias("brand_avg_delay")
    )
    facts = skew_safe_join(
        star.read_star(warehouse), brands, ["vehicle_brand"], "left", ["order_key"]
    )
    value_columns = [
        "order_date",
        "city",
        "vehicle_brand",
        "transport_mode",
        "delay_days",
        "is_late_delivery",
    ]
    return facts.join(warehouse.read(RESTATEMENTS), "order_key").select(
        "note_id",
        "outcome",
        "order_key",
        "old_order_key",
        *value_columns,
        "brand_avg_delay",
    )
