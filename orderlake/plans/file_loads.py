"""Incrementally load landed files into the clean orders table, without parsing any file twice.

A warehouse uses one of two strategies: `load_new_files` treats every upload as a separate file, and
`merge_uploads` replaces earlier uploads of a path with the latest one. Both take `files`, the upload
metadata (`file_id`, `file_path`, `modified_at`), and `lines`, the text (`file_id`, `line_no`, `value`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_day
from orderlake.operators.joins import skew_safe_join
from orderlake.operators.segmentation import filter_lines_by_files
from orderlake.plans.merge import replace_rows
from orderlake.plans.silver import orders_from_lines
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import CLEAN_ORDERS, Table
from orderlake.sources.warehouse import Warehouse

# Every upload processed by a committed load, including those that produced no orders.
LOADED_FILES = Table(
    "silver.loaded_files",
    "file_id bigint, file_path string, modified_at timestamp, orders bigint, last_order_key bigint",
).partitioned_by("load_no", "int")

APPENDED_ORDERS = CLEAN_ORDERS.partitioned_by("load_no", "int")

# Most re-uploads arrive soon after the original, so a merge usually leaves older month partitions untouched.
MERGED_ORDERS = Table(
    CLEAN_ORDERS.name, f"file_path string, {CLEAN_ORDERS.schema}"
).partitioned_by("landed_month", "int")

_JOURNAL = "file_loads"
_RECORDS_PER_BUCKET = 16_384


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted load: its orders are written, but its files are not yet marked as processed."""

    load_no: int
    files: DataFrame
    orders: DataFrame


def load_new_files(warehouse: Warehouse, files: DataFrame, lines: DataFrame) -> int:
    """Append the orders from files that no committed load has processed, and return the load number."""
    return finish_load(warehouse, write_new_orders(warehouse, files, lines))


def write_new_orders(
    warehouse: Warehouse, files: DataFrame, lines: DataFrame
) -> PendingLoad:
    """Write the orders from new files without committing the load (phase one of `load_new_files`).

    Until a load is committed, the next run reuses its number and overwrites the same partition,
    so an interrupted run cannot create duplicate orders.
    """
    load_no, loaded = _next_load(warehouse)
    new_files = materialize(files.join(loaded, "file_id", "left_anti"))
    warehouse.replace_partition(
        APPENDED_ORDERS,
        load_no,
        _parse_orders(new_files, lines, _last_order_key(loaded)),
    )
    return PendingLoad(
        load_no, new_files, warehouse.read_partition(APPENDED_ORDERS, load_no)
    )


def merge_uploads(warehouse: Warehouse, files: DataFrame, lines: DataFrame) -> int:
    """Replace each path's stored orders with those from its latest upload, and return the load number.

    Uploads are ordered by `modified_at` and then `file_id`. An upload is parsed only if it is newer than
    the one already loaded for its path, so the merge is idempotent.
    """
    load_no, loaded = _next_load(warehouse)
    uploads = files.unionByName(loaded.select(files.columns))
    latest_uploads = uploads.groupBy("file_path").agg(
        F.max(F.struct("modified_at", "file_id")).alias("upload")
    )
    new_files = materialize(
        latest_uploads.select("file_path", "upload.*").join(
            loaded, "file_id", "left_anti"
        )
    )

    landed_on = utc_day("modified_at")
    metadata = new_files.select(
        "file_id",
        "file_path",
        (F.year(landed_on) * 100 + F.month(landed_on)).alias("landed_month"),
    )
    line_counts = lines.groupBy("file_id").count()
    last_key = _last_order_key(loaded)
    orders = skew_safe_join(
        _parse_orders(new_files, lines, last_key),
        metadata,
        ["file_id"],
        "inner",
        ["record_no"],
        line_counts,
    )
    # Rebalance to avoid one small file per task in every month. Buckets keep a large upload spread across tasks.
    bucketed_orders = orders.withColumn(
        "stretch", F.floor(F.col("record_no") / _RECORDS_PER_BUCKET)
    )
    orders = bucketed_orders.hint("rebalance", "landed_month", "stretch")
    replace_rows(
        warehouse, MERGED_ORDERS, new_files.select("file_path"), orders, ["record_no"]
    )

    written_orders = warehouse.read(MERGED_ORDERS).filter(F.col("order_key") > last_key)
    return finish_load(warehouse, PendingLoad(load_no, new_files, written_orders))


def finish_load(warehouse: Warehouse, load: PendingLoad) -> int:
    """Mark the load's files as processed, then commit the load to the journal and return its number."""
    warehouse.replace_partition(
        LOADED_FILES, load.load_no, build_loaded_file_rows(load.files, load.orders)
    )
    warehouse.journal(_JOURNAL).record(load.load_no)
    return load.load_no


def build_loaded_file_rows(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each upload with its order count and highest order key."""
    file_stats = orders.groupBy("file_id").agg(
        F.count("*").alias("orders"), F.max("order_key").alias("last_order_key")
    )
    return files.join(file_stats, "file_id", "left").fillna({"orders": 0})


def _next_load(warehouse: Warehouse) -> tuple[int, DataFrame]:
    """Return the next load number and the files processed by earlier committed loads."""
    load_no = warehouse.journal(_JOURNAL).last_number() + 1
    return load_no, warehouse.read(LOADED_FILES).filter(F.col("load_no") < load_no)


def _last_order_key(loaded_files: DataFrame) -> int:
    return loaded_files.agg(F.max("last_order_key")).first()[0] or 0


def _parse_orders(files: DataFrame, lines: DataFrame, last_key: int) -> DataFrame:
    """Parse orders from the given files only, offsetting their keys by `last_key`."""
    orders = orders_from_lines(filter_lines_by_files(files, lines))
    return orders.withColumn("order_key", F.col("order_key") + last_key)
