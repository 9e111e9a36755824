"""Quarantine order messages that fail critical-field validation, and re-parse them to recover orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.operators.cleaning import clean_orders, is_rejected, rejection_reasons
from orderlake.operators.columns import ensure_min_partitions
from orderlake.operators.extraction import (
    LENIENT_FIELDS,
    Field,
    extract_from_notes,
    extract_fields_per_note,
)
from orderlake.session import run_concurrently
from orderlake.sources.datasets import ORDER_NOTES
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import ORDER_COLUMNS, Table
from orderlake.sources.warehouse import Warehouse

ACCEPTED_NOTES = Table(
    "silver.order_notes_accepted", f"note_id bigint, {ORDER_COLUMNS}"
)
RECOVERED_NOTES = Table("silver.order_notes_recovered", ACCEPTED_NOTES.schema)
QUARANTINED_NOTES = Table(
    "silver.order_notes_quarantine",
    "note_id bigint, record string, bad_order_date boolean, bad_shipment_date boolean, no_city boolean",
)


def validate_and_quarantine(warehouse: Warehouse, notes: DataFrame) -> DataFrame:
    """Write valid notes as clean orders, quarantine the rest with rejection reasons, and return the quarantined rows.

    The raw text is parsed once and retained only for rejected notes.
    """
    extracted = extract_from_notes(
        ensure_min_partitions(notes.select("note_id", "record"))
    )
    parsed = materialize(
        extracted.withColumn(
            "record", F.when(is_rejected(), F.col("record"))
        ).distinct()
    )
    outputs = {
        ACCEPTED_NOTES: clean_orders(parsed),
        QUARANTINED_NOTES: parsed.filter(is_rejected()).withColumns(
            rejection_reasons()
        ),
    }
    accepted, quarantined = run_concurrently(
        warehouse.spark,
        lambda table: warehouse.overwrite(table, outputs[table]),
        outputs,
    )
    note_ids = [
        accepted.select("note_id").union(quarantined.select("note_id")),
        notes.select("note_id").distinct(),
    ]
    written_count, received_count = run_concurrently(
        warehouse.spark, lambda ids: ids.count(), note_ids
    )
    if written_count != received_count:
        raise IntegrityError(
            f"{received_count} notes were received but {written_count} accepted or quarantined."
        )
    return quarantined


def recover_orders(
    rejected_notes: DataFrame, fields: Sequence[Field] = LENIENT_FIELDS
) -> DataFrame:
    """Re-parse rejected notes, such as quarantined ones, with alternative patterns and return the clean orders."""
    return clean_orders(extract_fields_per_note(rejected_notes, fields))


def quarantine_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that critical-field validation would otherwise drop.

    Writes the accepted and quarantine tables and returns the latter: one row per rejected message, with its
    raw text and a flag for each missing field.
    """
    return validate_and_quarantine(
        Warehouse.of_session(spark), ORDER_NOTES.read(spark, data_dir)
    )


def recover_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover messages that were rejected only because their dates or city use a different format.

    Writes and returns one clean order per message that `LENIENT_FIELDS` can parse. Invalid calendar dates
    are never coerced. Reads from the warehouse's quarantine table, populating it first if it does not
    exist. To load these orders into the fact and gold tables, run `reprocess` with the same fields.
    """
    warehouse = Warehouse.of_session(spark)
    if not warehouse.exists(QUARANTINED_NOTES):
        validate_and_quarantine(warehouse, ORDER_NOTES.read(spark, data_dir))
    return warehouse.overwrite(
        RECOVERED_NOTES, recover_orders(warehouse.read(QUARANTINED_NOTES))
    )
