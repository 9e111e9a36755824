"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that every task streams its documents through, so the corpus
is not shuffled. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderlake.llm.automaton import SuffixAutomaton
from orderlake.llm.frames import wrap_rows, cache_per_worker, unwrap_rows
from orderlake.llm.words import NON_ALPHANUMERIC, Words, split_words, text_chunk_slices
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "cut_text": pa.string(),
    }
)


@dataclass(frozen=True)
class MatchLimits:
    """Contamination thresholds: a match counts once it is `words` long or covers `item_coverage` of an item.

    Each automaton indexes about `automaton_bytes` of item text and uses roughly 60 times that in task memory.
    Larger benchmarks are hash-partitioned across several automata, at the cost of one corpus scan each.
    """

    words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 2 * 2**20

    def window_size(self, n_item_words: int) -> int:
        """Return the minimum match length that counts as contamination for an item of `n_item_words` words."""
        return max(1, min(self.words, math.ceil(self.item_coverage * n_item_words)))


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each row of `documents` (`text`) with its overlap with `benchmark` (`item_id`, `text`).

    Adds or replaces `n_words`; `spans`, the contaminated word ranges (zero-based, end-exclusive); `n_hit`, the
    number of words in them; `longest_match`, the length of the longest match with a single item; `item_ids`, as
    sorted strings; and `cut_text`, the text with the spans removed, or null if there are no spans.

    Null and empty texts have zero words, for both documents and items. Texts are never truncated, and duplicate
    rows each get a result. Duplicate items are listed once, and a null item id is reported as "".
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).distinct()
    n_shards = (
        1
        + (items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)
        // limits.automaton_bytes
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    *prior_shards, last_shard = [
        items.where(F.isnotnull("text") & (shard_id == i)) for i in range(n_shards)
    ]

    rows = wrap_rows(
        documents,
        text=F.col("text"),
        earlier=F.lit(None).cast(from_arrow_type(_SCAN_RESULT_TYPE)),
    )
    if prior_shards:
        rows = _with_prior_matches(rows, prior_shards, limits)
    scanned = rows.select("row", _scan_for_matches(last_shard, limits).alias("found"))
    return unwrap_rows(scanned.select("row", "found.*"), *_SCAN_RESULT_TYPE.names)


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove contaminated spans, and drop documents where more than `max_hit_share` of the words are contaminated.

    Other rows, including null texts, are unchanged. If present, `n_chars` is recomputed for modified texts.
    Words on either side of a removed span become adjacent and are not rescanned.
    """
    scanned = find_contamination(
        wrap_rows(documents, text=F.col("text")), benchmark, limits
    )
    clean_row = F.col("row").withField("text", F.col("cut_text"))
    if "n_chars" in documents.columns:
        clean_row = clean_row.withField(
            "n_chars", F.length("cut_text").cast(documents.schema["n_chars"].dataType)
        )
    retained = scanned.where(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return unwrap_rows(
        retained.select(
            F.when(F.col("n_hit") > 0, clean_row).otherwise(F.col("row")).alias("row")
        )
    )


def _with_prior_matches(
    rows: DataFrame, shards: list[DataFrame], limits: MatchLimits
) -> DataFrame:
    """Scan against each benchmark shard, materializing only the matches, and join them back as `earlier`."""
    rows = rows.withColumn("digest", F.sha2("text", 256))
    matches = []
    for shard in shards:
        matched = rows.select(
            "digest", _scan_for_matches(shard, limits).alias("found")
        ).where("found.n_hit > 0")
        matches.append(
            materialize(
                matched.select(
                    "digest", "found.longest_match", "found.item_ids", "found.spans"
                )
            )
        )
    merged_matches = F.struct(
        F.max("longest_match").alias("longest_match"),
        F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        F.flatten(F.collect_set("spans")).alias("spans"),
    )
    prior_matches = materialize(
        reduce(DataFrame.union, matches)
        .groupBy("digest")
        .agg(merged_matches.alias("earlier"))
    )
    salted = rows.drop("earlier").withColumn(
        "draw", F.xxhash64(F.col("row").cast("string"))
    )
    return skew_safe_join(salted, prior_matches, ["digest"], "left", ["draw"])


def _scan_for_matches(items: DataFrame, limits: MatchLimits) -> Column:
    """Return the scan result for the `text` column, merged with the prior matches in `earlier`."""
    items_table = items.toArrow()
    get_scanner = cache_per_worker(
        items.sparkSession, lambda: _ContaminationScanner(items_table, limits)
    )

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array, prior: pa.Array) -> pa.Array:
        rows = [
            row
            for chunk in text_chunk_slices(texts)
            for row in get_scanner().findings(texts[chunk], prior[chunk])
        ]
        return pa.array(rows, _SCAN_RESULT_TYPE)

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return scan.asNondeterministic()("text", "earlier")


class _ContaminationScanner:
    def __init__(self, items: pa.Table, limits: MatchLimits) -> None:
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [tokens[start:stop] for start, stop in pairwise(words.bounds)]
        window_sizes = [
            limits.window_size(len(sequence)) if sequence else limits.words
            for sequence in sequences
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._shortest_window = min(window_sizes, default=1)
        self._automaton = SuffixAutomaton(sequences, window_sizes)

    def findings(self, texts: pa.Array, prior: pa.Array) -> Iterator[dict]:
        words = split_words(texts, NON_ALPHANUMERIC)
        results = [
            row or {"longest_match": 0, "item_ids": [], "spans": []}
            for row in prior.to_pylist()
        ]
        item_ids = [set(row["item_ids"]) for row in results]
        for text_index, offset, tokens in self._known_runs(words):
            for end, size, match_length, sequence_ids in self._automaton.matches(
                tokens
            ):
                results[text_index]["longest_match"] = max(
                    results[text_index]["longest_match"], match_length
                )
                results[text_index]["spans"].append(
                    {"start": offset + end - size, "end": offset + end}
                )
                item_ids[text_index].update(
                    self._item_ids[sequence_id] for sequence_id in sequence_ids
                )

        for text_index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            spans = _merge_spans(results[text_index]["spans"])
            yield {
                "n_words": stop - start,
                "n_hit": sum(span["end"] - span["start"] for span in spans),
                "longest_match": results[text_index]["longest_match"],
                "item_ids": sorted(item_ids[text_index]),
                "spans": spans,
                "cut_text": (
                    _remove_spans(spans, texts[text_index].as_py(), words, start)
                    if spans
                    else None
                ),
            }

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, offset, tokens) for each run that fits a window. Out-of-vocabulary words end a run."""
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        is_boundary = np.zeros(len(tokens) + 1, bool)
        is_boundary[1:-1] = (tokens[1:] < 0) != (tokens[:-1] < 0)
        is_boundary[words.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(
            (np.diff(offsets) >= self._shortest_window) & (tokens[offsets[:-1]] >= 0)
        )
        text_indices = np.searchsorted(words.bounds, offsets[runs], side="right") - 1
        for text_index, start, stop in zip(
            text_indices.tolist(), offsets[runs].tolist(), offsets[runs + 1].tolist()
        ):
            yield text_index, start - int(words.bounds[text_index]), tokens[
                start:stop
            ].tolist()


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged: list[dict] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans(spans: list[dict], text: str, words: Words, word_offset: int) -> str:
    data, segments, position = text.encode(), [], 0
    for span in spans:
        last_word = word_offset + span["end"] - 1
        segments.append(data[position : words.starts[word_offset + span["start"]]])
        position = words.starts[last_word] + len(words.values[last_word].as_py())
    return b"".join([*segments, data[position:]]).decode()
