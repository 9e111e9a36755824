"""Full refresh of all nine tables from the landed text files, resumable at any point."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.plans import bronze, gold, silver, star
from orderlake.session import run_concurrently
from orderlake.sources import filesystem
from orderlake.sources.journal import Journal
from orderlake.sources.tables import (
    BRAND_PERFORMANCE,
    CLEAN_ORDERS,
    FACT_ORDERS,
    ORDER_SUMMARY,
    RAW_LINES,
    Table,
)
from orderlake.sources.warehouse import Warehouse

# Tables depend only on earlier stages, so those within a stage are built concurrently.
STAGES = {
    "bronze": (RAW_LINES,),
    "silver": (CLEAN_ORDERS,),
    "dimensions": star.DIMENSION_TABLES,
    "marts": (FACT_ORDERS, ORDER_SUMMARY, BRAND_PERFORMANCE),
}
TABLES = tuple(table for tables in STAGES.values() for table in tables)


def refresh_warehouse(
    warehouse: Warehouse,
    landing_dir: str,
    resume: bool = False,
    stop_after: str | None = None,
) -> list[str]:
    """Rebuild the warehouse from a landing directory and return the names of the tables written.

    A table is marked complete once it is written and validated. `resume` continues the most recent
    refresh and skips its completed tables, unless an earlier stage has to be rebuilt.
    Resuming requires the same landing directory and table format.
    `stop_after` names the last of the `STAGES` to run.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"stop_after must be one of {', '.join(STAGES)}, not {stop_after!r}."
        )
    progress = _begin_attempt(warehouse, landing_dir, resume)

    def build_and_record(table: Table) -> str:
        _build_table(warehouse, table, landing_dir)
        progress.record(table.name)
        return table.name

    written_tables: list[str] = []
    for stage, tables in STAGES.items():
        pending_tables = [table for table in tables if table.name not in progress]
        written_tables += run_concurrently(
            warehouse.spark, build_and_record, pending_tables
        )
        if stage == stop_after:
            break
    return written_tables


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the nine tables."""
    row_counts = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in TABLES
    ]
    return reduce(DataFrame.unionByName, row_counts)


def is_refresh_unfinished(warehouse: Warehouse) -> bool:
    """Return whether the last refresh rebuilt some, but not all, of the tables."""
    attempts = warehouse.journal("refresh")
    completed = set(attempts.chapter(attempts.last_number()))
    return 0 < sum(table.name in completed for table in TABLES) < len(TABLES)


def _begin_attempt(warehouse: Warehouse, landing_dir: str, resume: bool) -> Journal:
    """Open the journal for a new attempt. When resuming, carry over the previous attempt's valid entries."""
    attempts = warehouse.journal("refresh")
    previous_attempt = attempts.chapter(attempts.last_number())
    source = f"{filesystem.qualify_path(warehouse.spark, landing_dir)} as {warehouse.table_format}"
    source_marker = f"source-{hashlib.sha256(source.encode()).hexdigest()}"
    if (
        resume
        and RAW_LINES.name in previous_attempt
        and source_marker not in previous_attempt
    ):
        raise ValueError(
            f"The last refresh did not store {source}, so it cannot be resumed that way."
        )
    progress = attempts.chapter(attempts.begin_chapter())
    progress.record(source_marker)
    for tables in STAGES.values() if resume else ():
        reusable_tables = [
            table
            for table in tables
            if table.name in previous_attempt and warehouse.exists(table)
        ]
        for table in reusable_tables:
            progress.record(table.name)
        if len(reusable_tables) < len(tables):
            break
    return progress


def _build_table(warehouse: Warehouse, table: Table, landing_dir: str) -> None:
    """Build one table from its stored upstream inputs."""
    if table == RAW_LINES:
        bronze.check_ingested_file_ids(
            bronze.ingest(warehouse, landing_dir), landing_dir
        )
    elif table == CLEAN_ORDERS:
        warehouse.overwrite(table, silver.orders_from_lines(warehouse.read(RAW_LINES)))
    elif table in star.DIMENSION_TABLES:
        star.store_dimension(warehouse, table, warehouse.read(CLEAN_ORDERS))
    elif table == FACT_ORDERS:
        star.store_fact(warehouse, warehouse.read(CLEAN_ORDERS))
    elif table == ORDER_SUMMARY:
        warehouse.overwrite(table, gold.summarize_orders(warehouse.read(CLEAN_ORDERS)))
    else:
        warehouse.overwrite(table, gold.summarize_brands(warehouse.read(CLEAN_ORDERS)))
