"""Store a corpus as range-coded token ids, sorted by document id.

A store is a directory of Parquet files with one row per frame. A frame holds consecutive whole documents: their
`doc_ids`, their `lengths` in tokens, and their token ids as range-coded `blocks`. Frames are ordered by `part` and
`offset`, the token offset within that partition. Parquet is only a container format that lets Spark commit and split
the store on any supported file system.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.frames import cache_per_worker
from orderlake.llm.range_coder import MAX_BLOCK_IDS, decode_blocks, encode_blocks
from orderlake.llm.tokenizing import TextEncoder
from orderlake.llm.words import text_chunk_slices

_FRAME_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "blocks": pa.list_(pa.binary()),
    }
)
_FRAME_BYTES = 2**19
# Length of the text prefix that is sampled to compute range partition boundaries.
_BOUND_CHARS = 32
# Range coder throughput improves with more blocks per batch, at about 50 kB of memory per block.
_IDS_PER_BATCH = 1800 * MAX_BLOCK_IDS


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_store(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write a new store at `path`, sorted by `doc_id`.

    The tokenizer file is read on the driver and sent to the tasks. A null or empty text is stored as just `end_id`.
    Null document ids sort first, and rows with duplicate ids are all kept, sorted by text. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = cache_per_worker(
        documents.sparkSession, partial(TextEncoder, tokenizer_json)
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    # Partitioning on a text prefix preserves the sort order and spreads duplicate or null ids across tasks.
    text_prefix = F.substring("text", 1, _BOUND_CHARS)
    sorted_texts = texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    frames = sorted_texts.mapInArrow(
        partial(_encode, encoder, end_id), from_arrow_schema(_FRAME_SCHEMA)
    )
    frames.write.parquet(path, compression="none")


def read_token_store(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a store to `doc_id`, `start` (the document's global token offset), `n_tokens`, `ids_crc32` and `ids`.

    The checksum covers the ids as little-endian 32-bit integers. With `with_ids=False`, `ids` is omitted but the
    store is still fully decoded and verified. A corrupt block fails the job.
    """
    frames = spark.read.schema(from_arrow_schema(_FRAME_SCHEMA)).parquet(path)
    # One row per task that wrote the store.
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")
    )
    with_offsets = frames.join(F.broadcast(parts), "part").withColumn(
        "offset", F.col("before") + F.col("offset")
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return with_offsets.mapInArrow(partial(_decode, with_ids), schema)


def _batch_frames(frames: Iterable[dict]) -> Iterator[list[dict]]:
    batch, n_ids = [], 0
    for frame in frames:
        batch.append(frame)
        n_ids += frame["n_ids"]
        if n_ids >= _IDS_PER_BATCH:
            yield batch
            batch, n_ids = [], 0
    if batch:
        yield batch


def _tokenize_to_frames(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], _FRAME_BYTES)
    ):
        encoded = encoder.encode(rows["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        yield {
            "part": partition_id,
            "offset": offset,
            "n_ids": len(ids),
            "doc_ids": rows["doc_id"].to_pylist(),
            "lengths": encoded.value_lengths().to_numpy() + 1,
            "blocks": np.split(ids, range(MAX_BLOCK_IDS, len(ids), MAX_BLOCK_IDS)),
        }
        offset += len(ids)


def _encode(
    encoder: Callable[[], TextEncoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frames in _batch_frames(_tokenize_to_frames(encoder(), end_id, batches)):
        encoded = iter(
            encode_blocks([block for frame in frames for block in frame["blocks"]])
        )
        for frame in frames:
            frame["blocks"] = list(islice(encoded, len(frame["blocks"])))
            yield pa.RecordBatch.from_pylist([frame], _FRAME_SCHEMA)


def _decode(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        frame
        for batch in batches
        for row in range(len(batch))
        for frame in batch.slice(row, 1).to_pylist()
    )
    for frames in _batch_frames(rows):
        decoded = iter(
            decode_blocks([block for frame in frames for block in frame["blocks"]])
        )
        for frame in frames:
            ids, offsets = np.concatenate(
                list(islice(decoded, len(frame["blocks"])))
            ), sizes_to_offsets(frame["lengths"])
            columns = {
                "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                "start": frame["offset"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            yield pa.record_batch(columns)
