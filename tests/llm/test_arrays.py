"""Tests for tokenization, varint encoding and packet serialization."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.arrays import from_varints, to_varints
from orderlake.llm.packets import pack, task_count, unpack
from orderlake.llm.words import NON_ALPHANUMERIC, WHITESPACE, hash_words, split_words
from orderlake.session import with_settings

PATTERNS = {
    WHITESPACE: rb"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(
    st.lists(st.none() | st.text("aZ9É_ \n\x00 -🙂")), st.sampled_from(list(PATTERNS))
)
def test_split_words_matches_regex(texts, separators):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    for text, (start, stop) in zip(texts, pairwise(actual.bounds), strict=True):
        matches = list(re.finditer(PATTERNS[separators], (text or "").encode().lower()))
        assert actual.values[start:stop].to_pylist() == [match[0] for match in matches]
        assert actual.starts[start:stop].tolist() == [
            match.start() for match in matches
        ]


@property_test_settings
@given(
    st.lists(st.text("ab\x00", min_size=1, max_size=20)), st.sampled_from([None, 4, 8])
)
def test_hashes_match_iff_word_prefixes_match(words, max_bytes):
    hashes = hash_words(pa.array(words, pa.string()), max_bytes).tolist()
    prefixes = [word[:max_bytes] for word in words]
    assert len(set(hashes)) == len(set(prefixes)) == len(set(zip(hashes, prefixes)))


@property_test_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    assert from_varints(to_varints(np.array(values, np.int64))[0]).tolist() == values


def test_pack_groups_by_shard_and_preserves_order():
    rng = np.random.default_rng(1)
    for size, n_shards in ((0, 1), (1, 1), (50_000, 3), (50_000, 100_000)):
        tuples = rng.integers(0, 2**40, (size, 3)) >> rng.integers(0, 40, (size, 3))
        shards = rng.integers(0, n_shards, size)
        packets = pack(shards, tuples)
        order = np.argsort(shards, kind="stable")
        assert np.array_equal(unpack(packets, 3), tuples[order])
        assert np.array_equal(
            np.repeat(packets["shard"], packets["size"]), shards[order]
        )


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 2**62 - 1), st.integers(0, 2**63 - 1)
        )
    ),
    st.booleans(),
)
def test_unpack_decodes_concatenated_batches(rows, delta_encode):
    rows = np.array(rows, np.int64).reshape(-1, 3)
    batches = [rows % 100, rows, rows[:0], rows % 20_000]
    packets = pa.concat_batches(
        [pack(batch[:, 0], batch[:, 1:], delta_encode) for batch in batches]
    )
    expected = [
        row[1:]
        for batch in batches
        for row in sorted(batch.tolist(), key=lambda row: row[0])
    ]
    assert unpack(packets, 2, delta_encode).tolist() == expected


def test_task_count_coalesces_shards_above_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    with with_settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(100 * cores)},
    ):
        task_counts = [
            task_count(spark, n_shards)
            for n_shards in (0, 1, cores, 40 * cores, 4000 * cores)
        ]
    assert task_counts == [1, 1, cores, 10 * cores, 100 * cores]
