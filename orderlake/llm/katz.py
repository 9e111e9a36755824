"""Distributed training of a Katz backoff language model, and document scoring with it.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech Recognizer"
(1987). N-grams are not pruned. For counting, they are sharded by their last two tokens, which co-locates each n-gram
with its lower-order suffix; for estimation and storage, by their context. A token is looked up in the shard of its
longest context. On a miss, that context's backoff weight is applied and the token is sent to the shard of the next
shorter context.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import katz_tables as tables
from orderlake.llm.arrays import (
    stack_columns,
    offsets_to_row_indices,
    find_run_offsets,
    take_rows,
)
from orderlake.llm.katz_tables import Estimator
from orderlake.llm.packets import (
    PACKET_SCHEMA,
    map_shards,
    pack,
    materialize_to_parquet,
    task_count,
    zigzag_decode,
    zigzag_encode,
    unpack,
    unpack_in_chunks,
)
from orderlake.llm.vocabulary import (
    BLOCK_TEXTS,
    BOUNDARY,
    EncodedCorpus,
    Vocabulary,
    WordCounts,
    iter_block_ids,
    iter_single_row_batches,
)
from orderlake.sources import filesystem
from orderlake.sources.scratch import create_removable_folder, temporary_folder

_TABLE_SCHEMA = "shard int, tokens bigint, payload binary"
# Fixed-point unit for log probabilities, so that their sums do not depend on summation order.
_LOG_UNIT = 2.0**-24
# Additive smoothing constant for the unigram baseline.
_BASELINE_PRIOR = 0.1


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of n-grams up to `order`: into `waves` by last context token, with `shards` shards per wave."""

    order: int
    waves: int
    shards: int

    def shard_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each row's shard, based on a hash of its first two tokens."""
        return ((tables.hash_rows(tokens[:, :2]) >> 32) * self.shards >> 32).view(
            np.int64
        )


@dataclass(frozen=True)
class KatzModel:
    """A model stored in `folder` as `vocabulary`, `settings` and `ngrams/order=<n>/wave=<w>` (one row per shard)."""

    folder: str
    layout: ShardLayout
    estimator: Estimator
    vocabulary: Vocabulary

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model that `fit_katz` saved to `folder`."""
        settings = json.loads(spark.read.text(f"{folder}/settings").first().value)
        counts = WordCounts(*np.array(settings["word_counts"]))
        vocabulary = Vocabulary(spark.read.parquet(f"{folder}/vocabulary"), counts)
        return cls(
            folder,
            ShardLayout(**settings["layout"]),
            Estimator(counts, np.array(settings["discounts"])),
            vocabulary,
        )

    def score(self, corpus: EncodedCorpus) -> DataFrame:
        """Compute the log10 probability of each document in a corpus encoded with this model's vocabulary.

        Returns `doc_id`, `n_tokens` (words plus one end token), `n_known` (tokens seen in training), `base_score`
        (smoothed unigram baseline) and `score`. A null or empty text has only the end token. Duplicate rows and
        rows with a null id are scored individually. A model fitted on an empty corpus scores 0.
        """
        if corpus.vocabulary.counts.tokens != self.vocabulary.counts.tokens:
            raise ValueError(
                "The corpus was encoded with another vocabulary than the model's."
            )
        spark = corpus.blocks.sparkSession
        layout = self.layout
        term_dfs = []
        for wave in range(layout.waves):
            tokens = corpus.blocks.mapInArrow(
                partial(_emit_tokens, layout, wave), PACKET_SCHEMA
            )
            for order in range(layout.order, 1, -1):
                results = materialize_to_parquet(
                    self._look_up(tokens, order, wave),
                    temporary_folder(spark, "scores"),
                )
                term_dfs.append(results.filter("NOT backs_off").drop("backs_off"))
                tokens = results.filter("backs_off").drop("backs_off")

        n_tasks = task_count(spark, corpus.n_blocks)
        scores = map_shards(
            reduce(DataFrame.union, term_dfs),
            n_tasks,
            _sum_terms,
            "serial bigint, score double",
        )
        schema = "serial bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double"
        documents = corpus.blocks.mapInArrow(
            partial(_score_baseline, self.estimator.words), schema
        )
        return documents.join(scores, "serial").drop("serial")

    def _look_up(self, tokens: DataFrame, order: int, wave: int) -> DataFrame:
        """Look up tokens in their shards, salting and replicating hot shards in proportion to their token count."""
        spark = tokens.sparkSession
        shards = spark.read.schema(_TABLE_SCHEMA).parquet(
            _table_folder(self.folder, order, wave)
        )
        n_tasks = task_count(spark, self.layout.shards)
        tokens_per_task = shards.agg(F.sum("tokens")).scalar() / n_tasks
        shards = shards.withColumn(
            "copies", F.greatest(F.floor(F.col("tokens") / tokens_per_task), F.lit(1))
        )
        replicas = shards.select(
            "shard", "payload", F.expr("explode(sequence(0, copies - 1))").alias("copy")
        )
        # Safe to broadcast: there are fewer hot shards than tasks.
        hot_shards = F.broadcast(shards.filter("copies > 1").select("shard", "copies"))
        salted = tokens.join(hot_shards, "shard", "left").withColumn(
            "copy", F.expr("coalesce(crc32(payload) % copies, 0)")
        )
        return map_shards(
            salted.drop("copies").unionByName(replicas, allowMissingColumns=True),
            n_tasks,
            partial(_score_shard, self.layout, self.estimator, order),
            f"{PACKET_SCHEMA}, backs_off boolean",
            F.col("copy"),
        )


def fit_katz(
    corpus: EncodedCorpus,
    folder: str,
    order: int = 3,
    max_discounted: int = 5,
    waves: int = 4,
    tokens_per_shard: int = 500_000,
) -> KatzModel:
    """Fit a model on the corpus's training documents, including duplicates, and save it to `folder`.

    Counts up to `max_discounted` get Good-Turing discounts. Fitting and scoring process the n-grams in `waves`
    passes and need shuffle space for only one at a time. Each task holds one shard in memory: the n-grams of about
    `tokens_per_shard` tokens, plus at most one row for each word that follows a very common context.
    """
    spark = corpus.blocks.sparkSession
    word_counts = corpus.vocabulary.counts
    if order < 2:
        raise ValueError("A backoff model needs an order of 2 or more.")
    if any(filesystem.list_child_names(spark, folder)):
        raise FileExistsError(folder)
    layout = ShardLayout(
        order,
        waves,
        max(
            1 + word_counts.tokens // waves // tokens_per_shard,
            spark.sparkContext.defaultParallelism,
        ),
    )

    wave_counts = []
    n_tasks = task_count(spark, layout.shards)
    for wave in range(waves):
        ngrams = corpus.blocks.mapInArrow(
            partial(_emit_ngrams, layout, wave), PACKET_SCHEMA
        )
        count = partial(_count_shard, layout, max_discounted)
        counts = map_shards(
            ngrams, n_tasks, count, f"{PACKET_SCHEMA}, order int, tally array<bigint>"
        )
        scratch_folder, cleanup = create_removable_folder(spark, "counts")
        wave_counts.append((materialize_to_parquet(counts, scratch_folder), cleanup))

    histograms = np.zeros((order, max_discounted + 2), np.int64)
    histograms[0] = _counts_of_counts(
        word_counts.counts, max_discounted, word_counts.sizes
    )
    shard_bins = reduce(
        DataFrame.union,
        [counts.select("order", F.posexplode("tally")) for counts, _ in wave_counts],
    )
    for n, count, n_ngrams in shard_bins.groupBy("order", "pos").sum("col").collect():
        histograms[n - 1, count] = n_ngrams
    estimator = Estimator(
        word_counts,
        np.array([tables.good_turing_discounts(histogram) for histogram in histograms]),
    )

    for wave, (counts, cleanup) in enumerate(wave_counts):
        for n in range(2, order + 1):
            packets = counts.filter(F.col("order") == n)
            estimates = map_shards(
                packets, n_tasks, partial(_estimate_shard, estimator, n), _TABLE_SCHEMA
            )
            materialize_to_parquet(estimates, _table_folder(folder, n, wave))
        cleanup()

    corpus.vocabulary.words.write.parquet(f"{folder}/vocabulary")
    settings = {
        "layout": asdict(layout),
        "discounts": estimator.discounts.tolist(),
        "word_counts": [word_counts.counts.tolist(), word_counts.sizes.tolist()],
    }
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings))).write.text(
        f"{folder}/settings"
    )
    return KatzModel.load(spark, folder)


def _table_folder(folder: str, order: int, wave: int) -> str:
    return f"{folder}/ngrams/order={order}/wave={wave}"


def _counts_of_counts(
    counts: np.ndarray, max_discounted: int, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(
        counts.clip(max=max_discounted + 2), weights, max_discounted + 3
    )[:-1]


def _iter_wave_ngrams(
    block: pa.RecordBatch, layout: ShardLayout, wave: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's n-grams for this wave, with the text index of each, in cache-sized chunks."""
    n_texts = 0
    for ids, offsets in iter_block_ids(block):
        # Downcast, since division is many times faster on narrow integer types.
        ids = ids.astype(np.min_scalar_type(ids.max(initial=layout.waves)))
        positions = np.flatnonzero(
            np.roll(ids - ids // layout.waves * layout.waves == wave, 1)
        )
        yield tables.extract_ngrams(
            ids, positions, layout.order
        ), n_texts + offsets_to_row_indices(np.searchsorted(positions, offsets))
        n_texts += len(offsets) - 1


def _emit_ngrams(
    layout: ShardLayout, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_single_row_batches(batches):
        is_training = block["trains"].flatten().to_numpy(zero_copy_only=False)
        rows = np.concatenate(
            [
                stack_columns(*ngrams.T, is_training[text_idx])
                for ngrams, text_idx in _iter_wave_ngrams(block, layout, wave)
            ]
        )
        ngram_counts = tables.sum_ngram_counts(iter([rows]))
        yield pack(layout.shard_of(ngram_counts), ngram_counts)


def _count_shard(
    layout: ShardLayout, max_discounted: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts as packets sharded by context. The first of each order has this shard's counts of counts."""
    for order, rows in tables.counts_by_order(
        tables.sum_ngram_counts(unpack_in_chunks(parts, layout.order + 1))
    ):
        packets = pack(layout.shard_of(rows[:, 1:order]), rows)
        histogram = pa.array(
            [
                _counts_of_counts(rows[:, order], max_discounted),
                *[None] * (len(packets) - 1),
            ]
        )
        yield packets.append_column(
            "order", pa.repeat(np.int32(order), len(packets))
        ).append_column("tally", histogram)


def _estimate_shard(
    estimator: Estimator, order: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packets = pa.concat_batches(list(parts))
    rows = unpack(packets, order + 2)
    payload = tables.table_to_bytes(estimator.estimate(order, rows))
    yield pa.record_batch(
        {
            "shard": packets["shard"][:1],
            "tokens": [rows[:, order].sum()],
            "payload": [payload],
        }
    )


def _emit_tokens(
    layout: ShardLayout, wave: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packets with one row per token in this wave: its document's serial number and its n-gram."""
    for block in iter_single_row_batches(batches):
        base_serial = block["block"][0].as_py() * BLOCK_TEXTS
        tokens = np.concatenate(
            [
                stack_columns(base_serial + text_idx, *ngrams.T)
                for ngrams, text_idx in _iter_wave_ngrams(block, layout, wave)
            ]
        )
        yield pack(layout.shard_of(tokens[:, 2:]), tokens, gaps=True)


def _score_shard(
    layout: ShardLayout,
    estimator: Estimator,
    order: int,
    parts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document scores keyed by block, and the tokens that back off to a lower order."""
    first_batch, table = next(parts), None
    if not first_batch["size"][0].is_valid:
        first_batch, table = first_batch[1:], tables.ShardTable(
            first_batch["payload"][0].as_buffer()
        )
    for tokens in unpack_in_chunks(chain([first_batch], parts), order + 1, gaps=True):
        unseen_idx, log_scores = (
            table.look_up(tokens[:, 1:])
            if table
            else (np.arange(len(tokens)), np.zeros(len(tokens)))
        )
        backoff_tokens = take_rows(tokens[:, :-1], unseen_idx)
        if order == 2:
            log_scores[unseen_idx] += estimator.unigram_log10(backoff_tokens[:, 1])
        else:
            yield _with_backoff_flag(
                pack(layout.shard_of(backoff_tokens[:, 2:]), backoff_tokens, gaps=True),
                backs_off=True,
            )
        starts = find_run_offsets([tokens[:, 0]])[:-1]
        serials = tokens[starts, 0]
        sums = np.add.reduceat(np.rint(log_scores / _LOG_UNIT).astype(np.int64), starts)
        yield _with_backoff_flag(
            pack(
                serials // BLOCK_TEXTS,
                stack_columns(serials, zigzag_encode(sums)),
                gaps=True,
            ),
            backs_off=False,
        )


def _with_backoff_flag(packets: pa.RecordBatch, backs_off: bool) -> pa.RecordBatch:
    return packets.append_column("backs_off", pa.repeat(backs_off, len(packets)))


def _sum_terms(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, n_texts = np.zeros(BLOCK_TEXTS, np.int64), 0
    for terms in unpack_in_chunks(parts, 2, gaps=True):
        base_serial = terms[0, 0] // BLOCK_TEXTS * BLOCK_TEXTS
        np.add.at(sums, terms[:, 0] - base_serial, zigzag_decode(terms[:, 1]))
        n_texts = max(n_texts, terms[:, 0].max() - base_serial + 1)
    yield pa.record_batch(
        {
            "serial": base_serial + np.arange(n_texts),
            "score": sums[:n_texts] * _LOG_UNIT,
        }
    )


def _score_baseline(
    words: WordCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = words.tokens + _BASELINE_PRIOR * (words.distinct_tokens + 1)
    log_probs = np.log10((words.counts + _BASELINE_PRIOR) / total)
    for block in iter_single_row_batches(batches):
        n_tokens, n_known, scores = [], [], []
        for ids, offsets in iter_block_ids(block):
            classes = words.classes_of(ids)
            n_tokens.append(np.diff(offsets))
            n_known.append(
                np.add.reduceat(
                    (words.counts > 0)[classes], offsets[:-1], dtype=np.int64
                )
            )
            scores.append(np.add.reduceat(log_probs[classes], offsets[:-1]))
        doc_ids = block["doc_ids"].flatten()
        yield pa.record_batch(
            {
                "serial": block["block"][0].as_py() * BLOCK_TEXTS
                + np.arange(len(doc_ids)),
                "doc_id": doc_ids,
                "n_tokens": np.concatenate(n_tokens),
                "n_known": np.concatenate(n_known),
                "base_score": np.concatenate(scores),
            }
        )
