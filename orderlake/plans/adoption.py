"""Migrate a warehouse built by a full refresh to the layout used by incremental updates."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.errors import LayoutError
from orderlake.plans.bronze import landed_files
from orderlake.plans.file_loads import (
    APPENDED_ORDERS,
    LOADED_FILES,
    build_loaded_file_rows,
)
from orderlake.plans.order_loads import (
    LOAD_TOTALS,
    LOADED_DAYS,
    LOADED_FACTS,
    LOADED_MEMBERS,
    REPLACED_TOTALS,
    monthly_brand_totals,
)
from orderlake.plans.refresh import is_refresh_unfinished
from orderlake.session import run_concurrently
from orderlake.sources.tables import RAW_LINES, Table
from orderlake.sources.warehouse import Warehouse

# The load and batch numbers assigned to migrated rows. The batch precedes the first regular batch.
ADOPTED_LOAD, ADOPTED_BATCH = 0, -1


def migrate_refresh_to_first_load(warehouse: Warehouse, bronze_table: Table) -> None:
    """Rewrite the warehouse's rows as the first load if it was last populated by a full refresh.

    No text is parsed and no keys change. `bronze_table` is the target layout for the raw lines. It is written last
    because its layout marks the migration as complete, so an interrupted migration is retried.
    """
    if is_refresh_unfinished(warehouse):
        raise LayoutError("The last refresh is unfinished. Resume it before updating.")
    if warehouse.stored_partition(bronze_table):
        return
    lines = warehouse.read(RAW_LINES)
    orders = warehouse.read(APPENDED_ORDERS)
    derived_rows = {
        LOADED_FILES: build_loaded_file_rows(landed_files(lines), orders),
        LOAD_TOTALS: monthly_brand_totals(orders),
        REPLACED_TOTALS: monthly_brand_totals(orders.limit(0)),
    }
    tables_to_copy = (
        APPENDED_ORDERS,
        LOADED_FACTS,
        LOADED_DAYS,
        *LOADED_MEMBERS.values(),
    )
    rows_by_table = derived_rows | {
        table: warehouse.read(table) for table in tables_to_copy
    }

    def write_table(table: Table) -> None:
        warehouse.overwrite(
            table, rows_by_table[table].withColumn("load_no", F.lit(ADOPTED_LOAD))
        )

    run_concurrently(warehouse.spark, write_table, rows_by_table)
    warehouse.overwrite(
        bronze_table, lines.withColumn(bronze_table.partition, F.lit(ADOPTED_BATCH))
    )
