"""Streaming jobs that load order messages into silver, and clean orders into the fact and gold brand tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.extraction import extract_from_notes
from orderlake.plans.dimensions import DIMENSIONS, Dimension, read_stored_dimensions
from orderlake.plans.gold import summarize_brands
from orderlake.plans.merge import complete_rewrite, delete_rows, replace_rows
from orderlake.plans.star import has_null_dimension_key, with_dimension_keys
from orderlake.session import run_concurrently
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import (
    BRAND_PERFORMANCE,
    FACT_ORDERS,
    ORDER_COLUMNS,
    PUBLISHED_ORDERS,
    Table,
)
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.runner import (
    start_append_stream,
    partition_by_batch,
    start_overwrite_stream,
    deduplicate_by_id,
    start,
)

STREAMED_ORDERS = partition_by_batch(
    Table("silver.order_notes_clean", f"note_id bigint, {ORDER_COLUMNS}")
)
STREAMED_FACTS = partition_by_batch(FACT_ORDERS)
HELD_ORDERS = partition_by_batch(
    Table(
        "silver.held_orders",
        f"{PUBLISHED_ORDERS.schema}, order_date_key int, shipment_date_key int, "
        "location_key bigint, vehicle_key bigint, transport_key bigint",
    )
)


def clean_notes(
    warehouse: Warehouse, notes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write the clean order from each message, deduplicating by `note_id` however late duplicates arrive."""
    orders_df = clean_orders(extract_from_notes(notes)).select(
        STREAMED_ORDERS.data_columns
    )
    return start_append_stream(
        warehouse, STREAMED_ORDERS, deduplicate_by_id(orders_df, "note_id"), every
    )


def append_facts(
    warehouse: Warehouse,
    orders: DataFrame,
    every: str | None = None,
    dimensions: Mapping[Dimension, DataFrame] | None = None,
) -> StreamingQuery:
    """Append orders to the fact table, routing those with an unknown dimension member to `HELD_ORDERS` in full.

    If `dimensions` is omitted, each micro-batch looks up its keys in the warehouse's current dimension tables.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = with_dimension_keys(
            batch_df, dimensions or read_stored_dimensions(warehouse)
        )
        outputs = {
            STREAMED_FACTS: keyed_df.filter(~has_null_dimension_key()),
            HELD_ORDERS: keyed_df.filter(has_null_dimension_key()),
        }
        run_concurrently(
            warehouse.spark,
            lambda table: warehouse.replace_partition(table, batch_id, outputs[table]),
            outputs,
        )

    return start(warehouse, STREAMED_FACTS, orders, write_batch, every)


def release_held(warehouse: Warehouse) -> int:
    """Move held orders whose dimension keys now resolve into the fact table, and return the number moved.

    Run this while `append_facts` is stopped. Facts are written before held orders are deleted, so an interrupted
    run can be retried. Each order keeps its batch ID, so replaying that batch cannot duplicate it.
    """
    complete_rewrite(warehouse, HELD_ORDERS)
    held_df = warehouse.read(HELD_ORDERS).drop(
        *[dimension.key for dimension in DIMENSIONS]
    )
    resolved_df = materialize(
        with_dimension_keys(held_df, read_stored_dimensions(warehouse)).filter(
            ~has_null_dimension_key()
        )
    )
    replace_rows(
        warehouse, STREAMED_FACTS, resolved_df.select("order_key"), resolved_df
    )
    delete_rows(warehouse, HELD_ORDERS, resolved_df.select("order_key"))
    return resolved_df.count()


def read_order_hold_status(warehouse: Warehouse) -> DataFrame:
    """Return the keys of every order processed by `append_facts`, with a `held` flag."""
    key_columns = [name for name in FACT_ORDERS.columns if name.endswith("_key")]
    facts_df = warehouse.read(STREAMED_FACTS).select(
        *key_columns, F.lit(False).alias("held")
    )
    return facts_df.unionByName(
        warehouse.read(HELD_ORDERS).select(*key_columns, F.lit(True).alias("held"))
    )


def track_brands(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the gold brand table so that it matches a full rebuild over all orders received so far."""
    return start_overwrite_stream(
        warehouse, BRAND_PERFORMANCE, summarize_brands(orders), every
    )
