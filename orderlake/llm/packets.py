"""Shuffle billions of small integer tuples using a few bytes per tuple.

One Spark row per tuple would take several times the space. Instead, each task packs all its tuples for a shard into
a single row of varints (a packet). Spark shuffles the packets, and the receiving task unpacks them into a matrix.

Each column's varints are stored in byte planes: all first bytes, then all second bytes where present, and so on.
This takes no more space than consecutive varints, is much faster to process in numpy, and compresses better.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    flatten_strings,
    chunk_slices,
    find_run_offsets,
)
from orderlake.llm.frames import iter_sorted_groups
from orderlake.session import shuffle_partitions, with_settings

PACKET_SCHEMA = "shard int, size int, payload binary"

# Python task startup and teardown cost about as much as processing a small shard.
_SHARDS_PER_TASK = 4
# Parquet's defaults assume small rows and would buffer hundreds of large ones before checking the page size.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SMALL_ROW_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
}


def pack(
    shard_ids: np.ndarray, tuples: np.ndarray, gaps: bool = False
) -> pa.RecordBatch:
    """Encode the rows of a non-negative matrix as one packet per destination shard.

    Set `gaps` to delta-encode the first column, which helps when it changes little between rows.
    """
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids.take(order)
    offsets = find_run_offsets([shard_ids])
    planes = []
    for column in tuples.T:
        values = column.take(order)
        if gaps and not planes:
            deltas = np.diff(values, prepend=0)
            deltas[offsets[:-1]] = values[offsets[:-1]]
            values = zigzag_encode(deltas)
        planes += [unflatten_strings(*plane) for plane in _to_planes(values, offsets)]
    payloads = pc.binary_join_element_wise(
        *planes, pa.scalar(b"", pa.large_binary())
    ).cast(pa.binary())
    headers = {
        "shard": shard_ids[offsets[:-1]].astype(np.int32),
        "size": np.diff(offsets).astype(np.int32),
    }
    return pa.record_batch({**headers, "payload": payloads})


def unpack(packets: pa.RecordBatch, n_columns: int, gaps: bool = False) -> np.ndarray:
    """Decode packets into a matrix of tuples. `gaps` must match the value passed to `pack`."""
    data, cursors = flatten_strings(packets["payload"])
    offsets = sizes_to_offsets(packets["size"].to_numpy())
    tuples = np.empty((offsets[-1], n_columns), np.int64, order="F")
    for column in tuples.T:
        _read_planes(data, cursors[:-1], offsets, column)
    if gaps:
        prefix_sums = sizes_to_offsets(zigzag_decode(tuples[:, 0]))
        tuples[:, 0] = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return tuples


def unpack_in_chunks(
    batches: Iterator[pa.RecordBatch],
    n_columns: int,
    chunk_size: int = 2**20,
    gaps: bool = False,
) -> Iterator[np.ndarray]:
    """Decode a stream of packets, yielding about `chunk_size` tuples at a time."""
    for packets in batches:
        for chunk in chunk_slices(
            sizes_to_offsets(packets["size"].to_numpy()), chunk_size
        ):
            yield unpack(packets[chunk], n_columns, gaps)


def _to_planes(
    values: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte plane with its packet offsets. The high bit of each byte is the continuation bit."""
    has_more = values >= 128
    yield values.astype(np.uint8) | has_more.view(np.uint8) * 128, offsets
    if len(continued := np.flatnonzero(has_more)):
        yield from _to_planes(
            values.take(continued) >> 7, np.searchsorted(continued, offsets)
        )


def _read_planes(
    data: np.ndarray, cursors: np.ndarray, offsets: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Decode the byte planes at each packet's cursor into `out`, advancing the cursors in place."""
    if len(out):
        byte_ranges = np.column_stack([cursors, cursors + np.diff(offsets)])
        plane = flatten_strings(unflatten_strings(data, byte_ranges.ravel())[::2])[0]
        cursors[:], out[:] = byte_ranges[:, 1], plane & 127
        continued = np.flatnonzero(plane >= 128)
        out[continued] |= (
            _read_planes(
                data,
                cursors,
                np.searchsorted(continued, offsets),
                np.empty(len(continued), np.int64),
            )
            << 7
        )
    return out


def zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Zigzag-encode signed integers: 0, -1, 1, -2 become 0, 1, 2, 3."""
    return (values << 1) ^ (values >> 63)


def zigzag_decode(values: np.ndarray) -> np.ndarray:
    """Invert `zigzag_encode`."""
    return (values >> 1) ^ -(values & 1)


def task_count(spark: SparkSession, n_shards: int) -> int:
    """Return a task count that uses all cores with a few shards per task, capped at the shuffle partition count."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            n_shards,
            n_cores * math.ceil(n_shards / _SHARDS_PER_TASK / n_cores),
            shuffle_partitions(spark),
        ),
    )


def map_shards(
    packets: DataFrame,
    n_tasks: int,
    process_shard: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    replica: Column | int = 0,
) -> DataFrame:
    """Apply `process_shard` to each shard's stream of rows. Rows with a null `size` come first.

    Shards are assigned round-robin to `n_tasks` tasks. `replica` offsets the partition id, routing replicas of a
    shard to different tasks.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_batches in iter_sorted_groups(batches, ["shard"]):
            yield from process_shard(shard_batches)

    partitioned = packets.repartitionById(
        n_tasks, (F.col("shard") + replica).cast("int")
    )
    return (
        partitioned.sortWithinPartitions("shard", "size")
        .select("shard", "size", "payload")
        .mapInArrow(process_partition, schema)
    )


def materialize_to_parquet(df: DataFrame, path: str, large: bool = True) -> DataFrame:
    """Write `df` to an empty directory and read it back, releasing its shuffle files.

    `large` selects the write options tuned for large rows.
    """
    spark = df.sparkSession
    with with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.mode("append").options(
            **(_LARGE_ROW_WRITE_OPTIONS if large else _SMALL_ROW_WRITE_OPTIONS)
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
