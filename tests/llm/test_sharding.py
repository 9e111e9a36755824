"""Tests for shard balance, row positions and rebalancing."""

import random
from collections import Counter, defaultdict

import pytest

from orderlake.llm.sharding import ShardMapStore, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    has_clashing_columns,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = [f"{n} " + "é" * rng.randint(0, 300) for n in range(4000)]
    texts += (
        ["one text, a third of all rows " * 10] * 2000
        + ["a small group"] * 9
        + EDGE_CASE_TEXTS
        + ["long " * 10_000]
    )
    return with_clashing_columns(
        make_df(spark, TEXT_SCHEMA, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    )


def imbalance(rows):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_with_contiguous_positions_under_skew(
    spark, documents, tmp_path
):
    assigned = assign_shards(
        documents, ShardMapStore(spark, str(tmp_path)).rebalance(documents, 16)
    ).collect()
    assert (
        len(assigned) == documents.count()
        and has_clashing_columns(assigned)
        and imbalance(assigned) < 1.02
    )
    positions_by_shard = defaultdict(list)
    for row in assigned:
        positions_by_shard[row.shard].append(row.position)
    assert sorted(positions_by_shard) == list(range(16))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len({row.shard for row in assigned if row.text == "a small group"}) == 1


def test_rebalance_minimizes_slot_moves_and_retains_all_versions(
    spark, documents, tmp_path
):
    store = ShardMapStore(spark, str(tmp_path))
    initial, unchanged, scaled_up, scaled_down = (
        store.rebalance(documents, num_shards) for num_shards in (8, 8, 9, 4)
    )
    assert [store.read(version) for version in range(1, 6)] == [
        initial,
        unchanged,
        scaled_up,
        scaled_down,
        None,
    ]
    assert unchanged.shard_of_slot == initial.shard_of_slot
    assert {
        new
        for old, new in zip(initial.shard_of_slot, scaled_up.shard_of_slot)
        if new != old
    } == {8}
    assert all(
        imbalance(assign_shards(documents, shard_map).collect()) < 1.02
        for shard_map in (scaled_up, scaled_down)
    )

    (tmp_path / "version=5").mkdir()
    assert store.read() == scaled_down and store.rebalance(documents, 4).version == 6


def test_write_shards_preserves_all_documents(spark, documents, tmp_path):
    texts_df = documents.select("doc_id", "text")
    write_shards(
        texts_df,
        ShardMapStore(spark, f"{tmp_path}/map").rebalance(texts_df, 3),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(written_df.select("doc_id", "text").collect()) == Counter(
        texts_df.collect()
    )
    assert written_df.select("shard").distinct().count() == 3
