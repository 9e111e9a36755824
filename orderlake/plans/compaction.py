"""Compact the many small partitions written by batch loads and streams.

Rows from old partitions are rewritten into a few large files in the history table, where the load or batch number
is a regular column. A single marker then switches all readers over, so rows are never missing or duplicated.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlake.errors import IntegrityError, LayoutError
from orderlake.plans.merge import complete_rewrite
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse

ROWS_PER_FILE = 2_000_000


def compact(
    warehouse: Warehouse, table: Table, below: int, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact the partitions below a cutoff, which must all be complete. Idempotent, and no rows change.

    Later partitions and earlier compactions are not touched. Returns the superseded directories that remain
    because another run wrote them; they are no longer read and can be deleted.
    """
    if merge_partitions(warehouse, table, below, rows_per_file):
        return warehouse.retire_partitions(table, below)
    committed_cutoffs = warehouse.compactions(table).numbers()
    return (
        warehouse.retire_partitions(table, committed_cutoffs[-1])
        if committed_cutoffs
        else []
    )


def merge_partitions(
    warehouse: Warehouse, table: Table, below: int, rows_per_file: int = ROWS_PER_FILE
) -> bool:
    """Write the compacted files without committing them (phase one of `compact`). Return False if there are no rows."""
    if not table.partition or not warehouse.keeps_plain_files:
        raise LayoutError(f"{table.name} is no partitioned table of plain files.")
    complete_rewrite(warehouse, table)
    old_rows = warehouse.parts(table)[table].filter(F.col(table.partition) < below)
    if not (expected := old_rows.count()):
        return False
    # Range partitioning keeps adjacent loads together, so filters by load still skip most files. Large loads are split.
    compacted = old_rows.repartitionByRange(
        math.ceil(expected / rows_per_file), table.partition, F.xxhash64(*table.columns)
    )
    warehouse.replace_partition(table.history, below, compacted)
    if (actual := warehouse.read_partition(table.history, below).count()) != expected:
        raise IntegrityError(
            f"Compacting {expected} rows of {table.name} gave {actual}."
        )
    return True
