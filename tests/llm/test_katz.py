"""Test the sharded Katz backoff model against a reference implementation."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import katz, vocabulary
from orderlake.llm.katz import KatzModel, ShardLayout, fit_katz
from orderlake.llm.katz_tables import (
    RESERVED_MASS,
    ShardTable,
    sum_ngram_counts,
    good_turing_discounts,
    sort_rows,
    table_to_bytes,
)
from orderlake.llm.vocabulary import BOUNDARY, WordCounts, iter_block_ids, encode_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    with_clashing_columns,
)

START, END, UNKNOWN = "start", "end", "unknown"


def ngrams(text, order):
    tokens = [START] * (order - 1) + (text or "").encode().lower().split() + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for gram in (
            gram
            for text in texts
            for n in range(1, order + 1)
            for gram in ngrams(text, n)
        ):
            self.after[gram[:-1]][gram[-1]] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, counts in self.after.items()
            for count in counts.values()
        )
        self.discounts = [
            good_turing_discounts(
                np.array([count_of_counts[n, count] for count in range(7)])
            )
            for n in range(order)
        ]
        self.chance, self.backoff = cache(self.chance), cache(self.backoff)

    def chance(self, context, token):
        counts = self.after.get(context, {})
        if token in counts:
            return (
                self.discounts[len(context)][min(counts[token], 6)]
                * counts[token]
                / sum(counts.values())
            )
        return self.backoff(context) * (
            self.chance(context[1:], token) if context else 1
        )

    def backoff(self, context):
        counts = self.after.get(context, {})
        remaining_mass = 1 - sum(self.chance(context, token) for token in counts)
        return (
            remaining_mass
            / (1 - sum(self.chance(context[1:], token) for token in counts))
            if context
            else remaining_mass
        )

    def score(self, text):
        return sum(
            math.log10(self.chance(gram[:-1], gram[-1]))
            for gram in ngrams(text, self.order)
        )


def zipf_texts(seed, n_texts):
    rng = random.Random(seed)
    lengths = (rng.randint(1, 60) for _ in range(n_texts))
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(length))
        for length in lengths
    ]


def test_discounted_mass_equals_singleton_count():
    count_of_counts = np.array([0, 2000, 500, 200, 100, 60, 40])
    discounts = good_turing_discounts(count_of_counts)
    assert (
        discounts[1] == pytest.approx((2 * 500 / 2000 - 0.12) / 0.88)
        and discounts[6] == 1 - RESERVED_MASS
    )
    assert sum(
        count_of_counts[r] * r * (1 - discounts[r]) for r in range(1, 6)
    ) == pytest.approx(count_of_counts[1])
    assert good_turing_discounts(np.zeros(7))[1:3].tolist() == [0.5, 0.75]


def test_every_distribution_sums_to_one():
    model = ReferenceKatz([*zipf_texts(1, 100), "a b " * 50], 3)
    for context in [
        *list(model.after)[::20],
        (b"b", b"a"),
        (UNKNOWN, b"w1"),
        (UNKNOWN, UNKNOWN),
    ]:
        assert sum(
            model.chance(context, token) for token in [*model.after[()], UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "waves"), [(2, 1), (3, 2), (4, 1)])
def test_scores_match_reference_model(spark, tmp_path, order, waves):
    texts = [
        *zipf_texts(2, 300),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "w1 w2 " * 100_000,
        *["the same line again"] * 40,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    corpus = encode_corpus(
        with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows)),
        trains=F.col("doc_id") % 3 > 0,
    )
    scores = fit_katz(corpus, str(tmp_path), order, waves=waves).score(corpus).collect()

    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id and doc_id % 3], order
    )
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert row.score == pytest.approx(
            reference.score(dict(rows)[row.doc_id]), abs=1e-6 * row.n_tokens
        )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    train_texts = ["a b c", "a b d", "b c"]
    test_texts = ["a b c d", "x y", ""]
    corpus = encode_corpus(make_df(spark, TEXT_SCHEMA, enumerate(train_texts)))
    fit_katz(corpus, str(tmp_path), waves=1)
    with pytest.raises(FileExistsError):
        fit_katz(corpus, str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    scores_df = model.score(
        encode_corpus(
            make_df(spark, TEXT_SCHEMA, enumerate(test_texts)),
            vocabulary=model.vocabulary,
        )
    )
    expected = [ReferenceKatz(train_texts, 3).score(text) for text in test_texts]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


@pytest.mark.parametrize(
    "sizes",
    [[1, 1], [1, 1, 2**16 - 2], [1, 1, 2**16 - 2, 5], [1, 1, 9, 70_000, 1, 90_000]],
)
def test_word_count_lookup_for_common_and_rare_ids(sizes):
    counts = np.arange(len(sizes))[::-1]
    assert np.array_equal(
        WordCounts(counts, np.array(sizes)).of(np.arange(sum(sizes))),
        np.repeat(counts, sizes),
    )


def make_block(texts, first_id=2):
    [tokenized] = vocabulary._tokenize_blocks(
        [
            pa.record_batch(
                {
                    "doc_id": range(len(texts)),
                    "text": texts,
                    "trains": [True] * len(texts),
                }
            )
        ]
    )
    entries = [
        (local_id << vocabulary._ID_BITS) + first_id + local_id
        for local_id in range(len(tokenized["words"][0]))
    ]
    joined = (
        tokenized.drop_columns("words")
        .append_column("words", [len(entries)])
        .append_column("entries", [entries])
    )
    return next(vocabulary._map_to_global_ids([joined.append_column("block", [0])]))


def test_emit_tokens_does_not_materialize_all_block_ids():
    block = make_block([" ".join(f"w{number}" for number in range(999))] * 2000)
    n_tokens = 2_000_000
    tracemalloc.start()
    try:
        [packets] = katz._emit_tokens(
            ShardLayout(order=3, waves=20, shards=8), 0, [block]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(packets["size"].to_pylist()) == n_tokens // 20
    assert peak_bytes < 8 * n_tokens


@pytest.mark.parametrize("first_id", [2, 2**15 - 1, 2**16 - 1, 2**32 - 1])
def test_block_ids_round_trip_across_integer_widths(first_id):
    [(ids, offsets)] = iter_block_ids(make_block(["a b a", None, "c"], first_id))
    assert ids.tolist() == [
        first_id,
        first_id + 1,
        first_id,
        BOUNDARY,
        BOUNDARY,
        first_id + 2,
        BOUNDARY,
    ]
    assert offsets.tolist() == [0, 4, 5, 7]


@pytest.mark.parametrize("step", [1, 2**17, 2**30])
def test_ngram_count_sort_and_lookup_match_counter(step):
    grams, lookup_keys = np.random.default_rng(3).integers(0, 40, (2, 50_000, 3)) * step
    expected = Counter(map(tuple, grams.tolist()))
    chunks = np.array_split(np.column_stack([grams, np.ones(len(grams), np.int64)]), 7)
    rows = sort_rows(sum_ngram_counts(iter(chunks)), [1, 2, 0])
    assert rows.tolist() == [
        [*gram, expected[gram]]
        for gram in sorted(expected, key=lambda gram: (gram[1:], gram[0]))
    ]

    columns = [
        *rows.T[:3],
        rows[:, 3].astype(np.float32),
        -rows[:, 1].astype(np.float32),
    ]
    table = pa.table(
        columns, names=["id_0", "id_1", "id_2", "log10_probability", "log10_backoff"]
    )
    unseen, log_scores = ShardTable(pa.py_buffer(table_to_bytes(table))).look_up(
        lookup_keys
    )
    assert lookup_keys[unseen].tolist() == [
        gram for gram in lookup_keys.tolist() if tuple(gram) not in expected
    ]
    assert log_scores.tolist() == [
        expected.get(tuple(gram), -gram[1]) for gram in lookup_keys.tolist()
    ]
