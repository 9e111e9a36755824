"""Delete and upsert rows by key in a partitioned table, for formats without MERGE support.

At most the key column is scanned in full, and only partitions with matching rows are rewritten. A
rewrite swaps entire directories, so a crash midway could lose a partition. The retained rows are
therefore written to a staging table first, and the next call completes any interrupted rewrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import JoinKeys, filter_by_keys, filter_by_key_range
from orderlake.sources.journal import Journal
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse, get_partition_values


def replace_rows(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame | JoinKeys,
    new_rows: DataFrame,
    salt_cols: Sequence[str] = (),
    partitions: Sequence[int] | None = None,
) -> None:
    """Delete the rows matching `keys`, then append `new_rows`. Pass their target `partitions` if known.

    Idempotent, even after a failure, as long as `keys` includes every key in `new_rows`.
    """
    delete_rows(warehouse, table, keys, salt_cols)
    warehouse.append(table, new_rows, partitions)


def delete_rows(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame | JoinKeys,
    salt_cols: Sequence[str] = (),
) -> None:
    """Delete the stored rows whose key is in `keys`, a single column that must not be derived from the table.

    If many rows can share a key, `salt_cols` must distinguish them so that skewed keys can be spread across tasks.
    """
    complete_rewrite(warehouse, table)
    if not warehouse.exists(table):
        return
    keys = JoinKeys.of(keys)
    for part, stored in warehouse.parts(table).items():
        if partitions := get_partition_values(
            part,
            filter_by_keys(
                filter_by_key_range(stored, keys), keys, "left_semi", salt_cols
            ),
        ):
            retained_rows = filter_by_keys(
                stored.filter(F.col(part.partition).isin(partitions)),
                keys,
                "left_anti",
                salt_cols,
            )
            _stage_rewrite(warehouse, part, partitions, retained_rows)
            _apply_rewrite(warehouse, part)


def complete_rewrite(warehouse: Warehouse, table: Table) -> None:
    """Apply the latest staged rewrite of the table and of its history table, if still pending."""
    for part in (table, table.history):
        _apply_rewrite(warehouse, part)


def _apply_rewrite(warehouse: Warehouse, table: Table) -> None:
    journal = _rewrite_journal(warehouse, table)
    rewrite = journal.chapter(journal.last_number())
    if "staged" in rewrite and "applied" not in rewrite:
        retained_rows = warehouse.read(_staging_table(table))
        warehouse.replace_partitions(
            table, rewrite.chapter("partitions").numbers(), retained_rows
        )
        rewrite.record("applied")
        warehouse.overwrite(
            _staging_table(table),
            warehouse.spark.createDataFrame([], table.schema).limit(0),
        )


def _stage_rewrite(
    warehouse: Warehouse, table: Table, partitions: set[int], retained_rows: DataFrame
) -> None:
    journal = _rewrite_journal(warehouse, table)
    rewrite = journal.chapter(journal.begin_chapter())
    warehouse.overwrite(_staging_table(table), retained_rows)
    for partition in partitions:
        rewrite.chapter("partitions").record(partition)
    rewrite.record("staged")


def _staging_table(table: Table) -> Table:
    return Table(f"staging.{table.name.replace('.', '_')}", table.schema)


def _rewrite_journal(warehouse: Warehouse, table: Table) -> Journal:
    return warehouse.journal(f"rewrites/{table.name}")
