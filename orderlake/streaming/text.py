"""Streaming jobs that ingest landing files into bronze and segment lines into records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.joins import skew_safe_join
from orderlake.operators.segmentation import (
    is_terminated,
    segment,
    strip_leading_number,
)
from orderlake.plans.bronze import to_bronze_rows
from orderlake.session import run_concurrently
from orderlake.sources.landing import read_lines_stream, with_reading_order
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import RAW_LINES, Table
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.runner import partition_by_batch, start

STREAMED_LINES = partition_by_batch(RAW_LINES)
STREAMED_RECORDS = partition_by_batch(
    Table("silver.order_records", "file_id bigint, record_no bigint, record string")
)

# Per-file state: the completed record count, the unterminated trailing text, and the batch that last updated
# them. Batches alternate between two partitions, so that a replayed batch can still read its input state.
OPEN_FILES = Table(
    "silver.order_records_open",
    "file_id bigint, finished bigint, unfinished string, batch_id bigint",
).partitioned_by("turn", "int")

_MIN_LINE_NO = -(2**63)
_FLUSH_BATCH = -1


def ingest_landing_folder(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the lines of each newly landed file to the bronze table exactly once."""
    lines = read_lines_stream(warehouse.spark, landing_dir, files_per_batch)
    return start(
        warehouse, STREAMED_LINES, lines, partial(store_lines, warehouse), every
    )


def store_lines(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of landed lines to the bronze table."""
    warehouse.replace_partition(
        STREAMED_LINES, batch_id, to_bronze_rows(with_reading_order(lines))
    )


def ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return ingested line and character counts per file, for reconciliation with the sender's totals."""
    aggregations = [
        F.count("*").alias("kept_lines"),
        F.sum(F.length("value")).alias("characters"),
    ]
    return warehouse.read(STREAMED_LINES).groupBy("file_id").agg(*aggregations)


def segment_lines(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Segment a stream of lines and append each record once it is complete. A file's lines must arrive in order.

    Partial records are kept in a table, because per-key streaming state would route all of a file's lines
    through one task. Each micro-batch is segmented by the same parallel operator as a full table.
    """
    return start(
        warehouse, STREAMED_RECORDS, lines, partial(segment_batch, warehouse), every
    )


def segment_batch(warehouse: Warehouse, lines: DataFrame, batch_id: int) -> None:
    """Segment one micro-batch, resuming from the previous batch's state. Replaying a batch is idempotent."""
    previous_state_df = warehouse.read_partition(OPEN_FILES, (batch_id - 1) % 2)
    carryover_df = materialize(
        previous_state_df.join(
            lines.select("file_id").distinct(), "file_id", "left_semi"
        )
    )
    carryover_lines_df = carryover_df.select(
        "file_id",
        F.lit(_MIN_LINE_NO).alias("line_no"),
        F.col("unfinished").alias("value"),
    )
    segments_df = materialize(
        segment(
            carryover_lines_df.unionByName(lines.select(carryover_lines_df.columns))
        ).select("file_id", "record_no", "piece")
    )
    numbered_df = skew_safe_join(
        segments_df,
        carryover_df.select("file_id", "finished"),
        ["file_id"],
        "left",
        ["record_no"],
    ).withColumn("record_no", F.col("record_no") + F.coalesce("finished", F.lit(0)))

    is_complete = is_terminated("piece")
    records_df = numbered_df.filter(is_complete).withColumn(
        "record", strip_leading_number("piece")
    )
    new_state_df = numbered_df.groupBy("file_id").agg(
        F.max(F.col("record_no") - (~is_complete).cast("int")).alias("finished"),
        F.max(F.when(~is_complete, F.col("piece"))).alias("unfinished"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    writes = (STREAMED_RECORDS, batch_id, records_df), (
        OPEN_FILES,
        batch_id % 2,
        _latest_progress_per_file(previous_state_df.union(new_state_df)),
    )
    run_concurrently(
        warehouse.spark, lambda args: warehouse.replace_partition(*args), writes
    )


def flush_records(warehouse: Warehouse) -> None:
    """Write each file's unterminated final record. Idempotent; call only once no more input will arrive."""
    open_files_df = _latest_progress_per_file(warehouse.read(OPEN_FILES)).filter(
        F.isnotnull("unfinished")
    )
    final_records_df = open_files_df.withColumns(
        {
            "record_no": F.col("finished") + 1,
            "record": strip_leading_number("unfinished"),
        }
    )
    warehouse.replace_partition(STREAMED_RECORDS, _FLUSH_BATCH, final_records_df)


def _latest_progress_per_file(state_df: DataFrame) -> DataFrame:
    latest_state = F.max_by(F.struct("finished", "unfinished", "batch_id"), "batch_id")
    return (
        state_df.groupBy("file_id")
        .agg(latest_state.alias("latest"))
        .select("file_id", "latest.*")
    )
