"""Helpers for starting streaming queries that can be stopped at any time and resumed from a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.sources.scratch import short_lived_results
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse

_STREAMING = "org.apache.spark.sql.execution.streaming"
_SALTS = 256


def partition_by_batch(table: Table) -> Table:
    """Return the table partitioned by `batch_id`, so a replayed batch idempotently overwrites its own partition."""
    return table.partitioned_by("batch_id", "bigint")


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row per ID, however late duplicates arrive. With no watermark, IDs stay in state indefinitely.

    Streaming deduplication does no map-side aggregation before its shuffle. To limit skew, a salted pass runs
    first and reduces even a hot key to a bounded number of rows.
    """
    salted_df = stream_df.withColumn("_salt", F.floor(F.rand() * _SALTS))
    return (
        salted_df.dropDuplicates([id_column, "_salt"])
        .drop("_salt")
        .dropDuplicates([id_column])
    )


def start(
    warehouse: Warehouse,
    target: Table,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query that writes to `target`, checkpointing in the same warehouse.

    `every` is the trigger interval, such as `1 minute`. Without it, the query processes all available data and stops.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_results():
            write_batch(batch_df, batch_id)

    checkpoint_dir = warehouse.path("streams", target.name)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch_with_cleanup)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A query copies the session config when it starts. Values already set on the session take precedence.
    conf = stream_df.sparkSession.conf
    state_store_conf = _state_store_settings(stream_df.sparkSession, checkpoint_dir)
    defaults = {
        key: value for key, value in state_store_conf.items() if not conf.get(key, None)
    }
    try:
        for key, value in defaults.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key in defaults:
            conf.unset(key)


def start_append_stream(
    warehouse: Warehouse, target: Table, stream_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Write each row of a stream exactly once to a table defined with `partition_by_batch`."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace_partition(target, batch_id, batch_df)

    return start(warehouse, target, stream_df, write_batch, every)


def start_overwrite_stream(
    warehouse: Warehouse, target: Table, aggregate_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Overwrite a summary table after each batch. Intended for low-cardinality keys such as brand, day or hour."""

    def write_batch(summary_df: DataFrame, _batch_id: int) -> None:
        warehouse.overwrite(target, summary_df)

    return start(warehouse, target, aggregate_df, write_batch, every, "complete")


def _state_store_settings(spark: SparkSession, checkpoint_dir: str) -> dict[str, str]:
    """Return RocksDB state store settings, so that state can exceed the heap and batches upload only changelogs."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if checkpoint_dir.startswith("file:"):
        # On a local or mounted file system, the default checkpoint file manager spawns several processes per file.
        manager_class = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and the default of 200 is far too many for local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
