"""Encode a corpus as word ids, using a distributed vocabulary of any size that is never collected to the driver.

Ids are assigned by descending frequency, as in Brants et al., "Large Language Models in Machine Translation" (2007).
Frequent words therefore get small ids, and a word's count can be derived from its id and a small count-of-counts table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    sizes_to_offsets,
    from_varints,
    offsets_to_row_indices,
    to_varints,
)
from orderlake.llm.packets import materialize_to_parquet
from orderlake.llm.words import WHITESPACE, hash_words, split_words, text_chunk_slices
from orderlake.sources.scratch import short_lived_results, temporary_folder

# The boundary token follows a text's last word and serves as the context for its first word.
UNKNOWN, BOUNDARY, _FIRST_WORD = 0, 1, 2

BLOCK_TEXTS = 2**14
_BLOCK_BYTES = 2**24
_ID_BITS = 36
_COMMON_IDS = 2**16
_SPLIT_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, words array<bigint>, counts array<bigint>, pieces array<binary>"
_BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, trains array<boolean>, pieces array<binary>"
)


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded training counts per id: `sizes[i]` consecutive ids have the count `counts[i]`."""

    counts: np.ndarray
    sizes: np.ndarray

    def classes_of(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's index into `counts`, using a lookup table for frequent ids and binary search for the rest."""
        offsets = sizes_to_offsets(self.sizes)
        rare = np.flatnonzero(ids >= _COMMON_IDS)
        classes = offsets_to_row_indices(offsets.clip(max=_COMMON_IDS)).take(
            ids, mode="clip"
        )
        first_rare = np.searchsorted(offsets, _COMMON_IDS)
        classes[rare] = (
            first_rare
            - 1
            + np.searchsorted(offsets[first_rare:], ids[rare], side="right")
        )
        return classes

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        return self.counts[self.classes_of(ids)]

    @property
    def tokens(self) -> int:
        """Total number of training tokens, including boundary tokens."""
        return int(self.counts @ self.sizes)

    @property
    def distinct_tokens(self) -> int:
        """Number of distinct training tokens."""
        return int(self.sizes[self.counts > 0].sum())


@dataclass(frozen=True)
class Vocabulary:
    """A training vocabulary. `words` holds each word's `id` and `count`, keyed by its 64-bit hash in `word`."""

    words: DataFrame
    counts: WordCounts


@dataclass(frozen=True)
class EncodedCorpus:
    """A corpus stored as numbered `blocks` of up to `BLOCK_TEXTS` documents. Read their ids with `iter_block_ids`."""

    vocabulary: Vocabulary
    blocks: DataFrame
    n_blocks: int


def encode_corpus(
    documents: DataFrame,
    trains: Column | None = None,
    vocabulary: Vocabulary | None = None,
) -> EncodedCorpus:
    """Encode each full text in `documents` (`doc_id`, `text`) as word ids followed by the boundary token.

    Texts are split on ASCII whitespace and ASCII letters are lowercased; a null text has no words. If no `vocabulary`
    is given, one is built from the rows where `trains` is true (all rows by default). Out-of-vocabulary words map to
    `UNKNOWN`.
    """
    spark = documents.sparkSession
    trains = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
    texts = documents.select(
        F.col("doc_id").cast("bigint"), "text", trains.alias("trains")
    )
    words_path = temporary_folder(spark, "words")
    blocks_path = temporary_folder(spark, "blocks")
    with short_lived_results():
        tokenized = texts.mapInArrow(_tokenize_blocks, _SPLIT_SCHEMA)
        tokenized, n_blocks = _write_with_row_numbers(
            tokenized, temporary_folder(spark, "split"), "block"
        )
        vocabulary = vocabulary or _learn_vocabulary(tokenized, words_path)

        # Each word is joined once per block, so even the most frequent word does not become a hot key.
        matched = tokenized.select(
            "block", F.posexplode("words").alias("code", "word")
        ).join(vocabulary.words, "word")
        entry = F.shiftleft(F.col("code").cast("bigint"), _ID_BITS) + F.col("id")
        entries = matched.groupBy("block").agg(F.collect_list(entry).alias("entries"))
        joined = (
            tokenized.withColumn("words", F.size("words"))
            .drop("counts")
            .join(entries.hint("merge"), "block", "left")
        )
        return EncodedCorpus(
            vocabulary,
            materialize_to_parquet(
                joined.mapInArrow(_map_to_global_ids, _BLOCK_SCHEMA), blocks_path
            ),
            n_blocks,
        )


def iter_block_ids(block: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, document offsets) for each chunk of texts in a single row of `EncodedCorpus.blocks`."""
    for chunk in block["pieces"][0].values:
        ids = _deserialize_ids(chunk)
        yield ids, np.append(0, np.flatnonzero(ids == BOUNDARY) + 1)


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split record batches into single-row batches."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _learn_vocabulary(tokenized: DataFrame, path: str) -> Vocabulary:
    block_counts = tokenized.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    # Counts are already aggregated per block, so map-side aggregation before the shuffle costs more than it saves.
    counts = (
        block_counts.repartition("words")
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    counts = materialize_to_parquet(
        counts, temporary_folder(tokenized.sparkSession, "counts"), large=False
    )
    sort_keys = (F.desc("count"), "word")
    words, _ = _write_with_row_numbers(
        counts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        path,
        "id",
        large=False,
    )

    # Safe to collect: N tokens have at most sqrt(2 N) distinct counts.
    count_of_counts = sorted(
        map(tuple, words.groupBy("count").agg(F.count("*")).collect()), reverse=True
    )
    n_texts = (
        tokenized.agg(F.sum(F.size(F.array_remove("trains", False)))).first()[0] or 0
    )
    word_counts = WordCounts(*np.array([(0, 1), (n_texts, 1), *count_of_counts]).T)
    return Vocabulary(words.withColumn("id", F.col("id") + _FIRST_WORD), word_counts)


def _write_with_row_numbers(
    df: DataFrame, path: str, id_col: str, large: bool = True
) -> tuple[DataFrame, int]:
    """Write `df` to Parquet and return it with zero-based row numbers in `id_col`, along with its row count.

    Numbering follows the existing row order. Only one count per partition is collected to the driver.
    """
    stored = materialize_to_parquet(
        df.withColumn(id_col, F.monotonically_increasing_id()), path, large
    )
    partition_id = F.shiftright(id_col, 33)
    sizes = dict(stored.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
    ).tolist()
    partition_offset = F.get(
        F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id.cast("int")
    )
    return (
        stored.withColumn(id_col, partition_offset + F.col(id_col) % 2**33),
        offsets[-1],
    )


def _serialize_ids(ids: np.ndarray) -> bytes:
    """Serialize ids as a length header, two bytes per id, and varints for the high bits of the few large ids.

    A model reads every chunk on each pass, and this format decodes several times faster than plain varints.
    """
    low_bits = ids.astype("<u2")
    overflow = np.flatnonzero(ids >= 2**15)
    low_bits[overflow] |= 2**15
    return b"".join(
        [len(ids).to_bytes(8, "little"), low_bits, to_varints(ids[overflow] >> 15)[0]]
    )


def _deserialize_ids(payload: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(payload.as_py(), np.uint8)
    low_bits = np.frombuffer(data, "<u2", int.from_bytes(data[:8], "little"), 8)
    ids = (low_bits & 2**15 - 1).astype(np.int64)
    overflow = np.flatnonzero(low_bits >= 2**15)
    ids[overflow] |= from_varints(data[8 + low_bits.nbytes :]) << 15
    return ids


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into dictionary-encoded blocks. Code 0 is the boundary token; code n + 1 is the block's word n."""
    for batch in batches:
        for rows in (
            batch.slice(start, BLOCK_TEXTS)
            for start in range(0, len(batch), BLOCK_TEXTS)
        ):
            for chunk in text_chunk_slices(rows["text"], _BLOCK_BYTES):
                yield _tokenize_block(rows[chunk])


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, offsets_by_chunk = [], []
    for chunk in text_chunk_slices(batch["text"], 2**19):
        words = split_words(batch["text"][chunk], WHITESPACE)
        hashes.append(hash_words(words.values).view(np.int64))
        offsets_by_chunk.append(words.bounds)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    lengths = np.concatenate([np.diff(offsets) for offsets in offsets_by_chunk])
    training_codes = codes[
        np.repeat(batch["trains"].to_numpy(zero_copy_only=False), lengths)
    ]
    codes_by_chunk = np.split(
        codes, sizes_to_offsets([len(chunk_hashes) for chunk_hashes in hashes])[1:-1]
    )
    columns = {
        "doc_ids": batch["doc_id"],
        "trains": batch["trains"],
        "words": encoded.dictionary,
        "counts": np.bincount(training_codes, minlength=len(encoded.dictionary)),
        "pieces": [
            _serialize_ids(np.insert(chunk_codes + 1, offsets[1:], 0))
            for chunk_codes, offsets in zip(codes_by_chunk, offsets_by_chunk)
        ],
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _map_to_global_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_single_row_batches(batches):
        entries = block["entries"].flatten().to_numpy()
        ids = np.full(block["words"][0].as_py() + 1, UNKNOWN)
        ids[0], ids[(entries >> _ID_BITS) + 1] = BOUNDARY, entries & (1 << _ID_BITS) - 1
        chunks = pa.array(
            [
                [
                    _serialize_ids(ids.take(_deserialize_ids(chunk)))
                    for chunk in block["pieces"][0].values
                ]
            ]
        )
        yield block.select(["block", "doc_ids", "trains"]).append_column(
            "pieces", chunks
        )
