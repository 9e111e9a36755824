"""Test the generic DataFrame operators against simple reference implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.copies import find_redundant_rows
from orderlake.operators.joins import (
    BLOOM_FILTER_WORDS,
    filter_by_keys,
    skew_safe_join,
    join_lookup_tables,
    filter_by_key_range,
)
from orderlake.operators.keys import with_surrogate_key
from orderlake.operators.ordered import with_previous_value, with_row_number
from orderlake.session import with_settings
from orderlake.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    executed_plan,
    make_df,
    collect_sorted_rows,
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a few have a null key."""
    return spark.range(6000).withColumn(
        "key", F.expr("CASE WHEN id < 3000 THEN 0 WHEN id > 3010 THEN id div 7 END")
    )


@pytest.fixture
def names(spark):
    return spark.range(0, 900, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, names, how):
    with with_settings(spark, NO_BROADCAST):
        result = skew_safe_join(skewed, names, ["key"], how, ["id"], rows_per_salt=5)
        expected = skewed.join(names, "key", how)
        assert result.columns == expected.columns
        assert_same_rows(result, expected)


@pytest.mark.parametrize("hot_key", ["key", "nullif(key, 0)"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, names, hot_key
):
    with with_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = skew_safe_join(
            skewed.withColumn("key", F.expr(hot_key)),
            names,
            ["key"],
            "left",
            ["id"],
            rows_per_salt=20,
        )
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 6000 / 4


def test_join_with_small_lookup_table_avoids_shuffle(skewed, names):
    assert "hashpartitioning" not in executed_plan(
        skew_safe_join(skewed, names, ["key"], "left", ["id"])
    )


@pytest.mark.parametrize("most_keys", [1, 4, 10**6])
def test_joining_hot_and_cold_keys_separately_matches_plain_joins(
    spark, skewed, names, most_keys
):
    df = skewed.withColumn("side", F.col("id") % 3)
    side_lookup = spark.range(2).selectExpr("id AS side", "-id AS sign")
    with with_settings(spark, NO_BROADCAST):
        result = join_lookup_tables(
            df, {("key",): names, ("side",): side_lookup}, ["id"], most_keys
        )
        expected = df.join(names, "key", "left").join(side_lookup, "side", "left")
        assert_same_rows(result.select(expected.columns), expected)


def test_hot_key_rows_are_not_shuffled_with_large_lookup_table(spark, skewed, names):
    with with_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined = join_lookup_tables(
            skewed.withColumn("task", F.spark_partition_id()),
            {("key",): names},
            ["id"],
            most_keys=4,
        )
        partition_ids = collect_sorted_rows(
            joined.select("key", "task", F.spark_partition_id())
        )
    assert [before == after for key, before, after in partition_ids if key == 0] == [
        True
    ] * 3000


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("settings", "words"),
    [({}, BLOOM_FILTER_WORDS), (NO_BROADCAST, BLOOM_FILTER_WORDS), (NO_BROADCAST, 16)],
)
def test_filter_by_keys_matches_plain_join(spark, skewed, how, settings, words):
    keys = make_df(spark, "key int", zip([None, 0, *range(-10, 900, 2)]))
    with with_settings(spark, settings):
        result = filter_by_keys(skewed, keys, how, words=words)
        expected = skewed.join(keys, "key", how)
        assert result.dtypes == expected.dtypes
        assert_same_rows(result, expected)


def test_key_range_filter_is_pushed_down_to_scan(skewed, names):
    in_range = filter_by_key_range(
        materialize(skewed), names.select("key").filter("key BETWEEN 500 AND 503")
    )
    assert "GreaterThanOrEqual(key,500), LessThanOrEqual(key,502)" in executed_plan(
        in_range
    )


@pytest.mark.parametrize("slots", [1, 7, 2**40])
def test_surrogate_keys_are_unique_and_independent_of_partitioning(names, slots):
    first, second = (
        collect_sorted_rows(
            with_surrogate_key(df.select("name"), ["name"], "id", first=10, slots=slots)
        )
        for df in (names.coalesce(1), names.orderBy(F.desc("name")).repartition(5))
    )
    assert first == second
    assert len({key for _, key in first}) == 450
    assert 10 <= min(key for _, key in first) <= max(key for _, key in first) < 2**53


def test_surrogate_keys_are_stable_when_rows_are_added(names):
    subset_rows, all_rows = (
        collect_sorted_rows(with_surrogate_key(df, ["name"], "id"))
        for df in (names.filter("key > 500"), names)
    )
    assert set(subset_rows) < set(all_rows)


@pytest.mark.parametrize("stretch", [1, 50, 10**6])
def test_row_number_and_lag_match_native_window_functions(spark, stretch):
    df = spark.range(-300, 300).selectExpr(
        "hash(id) % 3 AS team", "id * abs(id) AS place", "hash(id) AS score"
    )
    window = Window.partitionBy("team").orderBy("place")
    numbered = with_row_number(df, "team", "place", "number", stretch)
    assert_same_rows(numbered, df.withColumn("number", F.row_number().over(window)))
    lagged = with_previous_value(df, "team", "place", "score", "before", stretch)
    assert_same_rows(lagged, df.withColumn("before", F.lag("score").over(window)))


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST])
def test_finds_all_redundant_rows_in_large_duplicate_group(spark, overrides):
    df = spark.range(60_000).withColumn("content", F.greatest("id", F.lit(29_999)))
    with with_settings(spark, overrides):
        summary = (
            find_redundant_rows(df, "content", ["id"])
            .groupBy("original", "copies")
            .agg(F.count("*"), F.min("id"))
        )
        assert_same_rows(summary, [(0, 30_000, 29_999, 1)])


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *[(1999, leaf) for leaf in range(1500, 1999)],
        *[(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)],
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )
