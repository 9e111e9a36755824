"""Join helpers that handle large lookup tables and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.logic import any_of
from orderlake.session import shuffle_partitions
from orderlake.sources.scratch import materialize

BROADCAST_SETTING = "spark.orderlake.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 16 * 2**20

ROWS_PER_SALT = 10_000
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 16
# Caps the number of hot keys that are broadcast. Any other key holds less than 1 / MAX_HOT_KEYS
# of the rows and is still joined, through a regular shuffle.
MAX_HOT_KEYS = 100_000

# Minimum size of a broadcast row, regardless of key length.
_MIN_KEY_BYTES = 16
# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at five million keys.
BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class JoinKeys:
    """A single-column DataFrame of join keys, with statistics cached for reuse across filters."""

    rows: DataFrame

    @classmethod
    def of(cls, keys: DataFrame | JoinKeys) -> JoinKeys:
        """Wrap a DataFrame, or return an existing instance with any cached statistics intact."""
        return keys if isinstance(keys, cls) else cls(keys)

    @cached_property
    def extent(self) -> Row:
        """The minimum key (`least`), maximum key (`greatest`) and broadcast size (`bytes`); all null if empty."""
        (key_col,) = self.rows.columns
        key_bytes = F.greatest(
            F.octet_length(F.col(key_col).cast("string")), F.lit(_MIN_KEY_BYTES)
        )
        agg_exprs = (
            F.min(key_col).alias("least"),
            F.max(key_col).alias("greatest"),
            F.sum(key_bytes).alias("bytes"),
        )
        return self.rows.agg(*agg_exprs).first()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the underlying files, is within the broadcast limit."""
    limit = _broadcast_limit(df.sparkSession)
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def filter_by_key_range(df: DataFrame, keys: DataFrame | JoinKeys) -> DataFrame:
    """Filter `df` to the min/max range of `keys`, whose single column must also exist in `df`.

    Unlike a join, this filter is pushed down to the scan. If keys increase over time, older files are skipped.
    """
    keys = JoinKeys.of(keys)
    (key_col,) = keys.rows.columns
    return df.filter(F.col(key_col).between(keys.extent.least, keys.extent.greatest))


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame | JoinKeys,
    how: str,
    id_cols: Sequence[str] = (),
    words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Run a `left_semi` or `left_anti` join against single-column `keys`, avoiding a shuffle of unmatched rows.

    Keys within the broadcast limit are broadcast. Their size is measured, since Spark's estimate ignores filters.
    For larger key sets, a Bloom filter is broadcast and only candidate matches reach the exact join.
    If many rows can share a key, `id_cols` must distinguish them so that they can be salted across tasks.
    """
    join_keys = JoinKeys.of(keys)
    keys = join_keys.rows
    size_bytes = join_keys.extent.bytes
    (key_col,) = keys.columns
    if (size_bytes or 0) <= _broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(keys), key_col, how)

    # Cast to a common type, since equal values of different types can hash differently.
    key_hash = F.xxhash64(
        F.col(key_col).cast(df.select(key_col).union(keys).schema[0].dataType)
    )
    bit_masks = [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _hash_bit_group(key_hash, n)
        )
        for n in range(_BITS_PER_KEY)
    ]
    bloom_cols = {
        "_word": F.pmod(key_hash, F.lit(words)),
        "_bits": reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
    }
    bloom_filter = (
        keys.withColumns(bloom_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed_df = df.withColumns(bloom_cols).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.isnotnull(key_col) & F.col("_set").bitwiseAND(
        F.col("_bits")
    ).eqNullSafe(F.col("_bits"))

    candidates = probed_df.filter(might_match).drop(*bloom_cols, "_set")
    joined_df = (
        skew_safe_join(candidates, keys, [key_col], how, id_cols)
        if id_cols
        else candidates.join(keys.hint("merge"), key_col, how)
    )
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(
            probed_df.filter(~might_match).drop(*bloom_cols, "_set")
        )
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    id_cols: Sequence[str],
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run `df.join(lookup_df, on, how)` with hot keys spread across tasks. Supports inner, left, semi and anti joins.

    If `lookup_df` fits the broadcast limit, it is broadcast and `df` is not shuffled. Otherwise both sides
    are shuffled: rows with hot keys are salted by `id_cols`, and their lookup rows are replicated per salt.
    A key's salt count is proportional to its share of the tasks, capped at one salt per `rows_per_salt` rows.

    Pass `key_counts` (the `on` columns and `count`) to avoid counting `df` when a cheaper source exists.
    """
    spark, on = df.sparkSession, list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)

    counts = df.groupBy(on).count() if key_counts is None else key_counts
    salts_needed = F.least(
        F.col("count") / rows_per_salt,
        F.col("_share") * _SALTS_PER_TASK * shuffle_partitions(spark),
    )
    hot_keys = _most_frequent_keys(counts.filter(F.col("count") > rows_per_salt), on)
    hot_keys = hot_keys.select(*on, F.ceil(salts_needed).alias("_salts"))
    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*id_cols)
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(any_of(map(F.isnull, on)), row_hash).otherwise(
        F.pmod(row_hash, n_salts)
    )
    salted_df = df.join(F.broadcast(hot_keys), on, "left").withColumn("_salt", salt)
    salted_lookup_df = lookup_df.join(F.broadcast(hot_keys), on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(salted_lookup_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def join_lookup_tables(
    df: DataFrame,
    lookup_tables: Mapping[tuple[str, ...], DataFrame],
    id_cols: Sequence[str],
    most_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join `df` to several lookup tables, each keyed in the mapping by its unique key columns.

    Dimensions exceed the broadcast limit because of a long tail of rarely used keys, such as misspelt names.
    Rows with only hot keys are therefore broadcast-joined to the hot-key subset of each table. Only the
    remaining rows are shuffled, by `skew_safe_join`. If any table is large, `df` is scanned more than once.
    """
    hot_keys = {
        on: _most_frequent_keys(df.groupBy(*on).count(), on, most_keys)
        for on, lookup_df in lookup_tables.items()
        if not fits_broadcast(lookup_df)
    }
    flagged_df = df.withColumn("_common", F.lit(True))
    for on, keys in hot_keys.items():
        flagged_df = flagged_df.join(F.broadcast(keys.drop("count")), list(on), "left")
        flagged_df = flagged_df.withColumn(
            "_common", F.col("_common") & F.isnotnull("_share")
        ).drop("_share")

    hot_df = flagged_df.filter("_common").drop("_common")
    for on, lookup_df in lookup_tables.items():
        broadcast_df = (
            lookup_df.join(F.broadcast(hot_keys[on]), list(on), "left_semi")
            if on in hot_keys
            else lookup_df
        )
        hot_df = hot_df.join(F.broadcast(broadcast_df), list(on), "left")
    if not hot_keys:
        return hot_df

    long_tail_df = flagged_df.filter("NOT _common").drop("_common")
    for on, lookup_df in lookup_tables.items():
        long_tail_df = skew_safe_join(
            long_tail_df, lookup_df, on, "left", id_cols, hot_keys.get(on)
        )
    return hot_df.unionByName(long_tail_df)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_MAX_BYTES)))


def _hash_bit_group(key_hash: Column, group_index: int) -> Column:
    """Extract a 6-bit group (0-63) from a hash, indexed from the most significant bits."""
    return (
        F.shiftrightunsigned(key_hash, 58 - 6 * group_index).bitwiseAND(63).cast("int")
    )


def _most_frequent_keys(
    counts: DataFrame, on: Sequence[str], most_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Return the keys that hold at least `1 / most_keys` of the rows, with their `count` and `_share`."""
    shares = counts.select(
        *on,
        "count",
        (F.col("count") / counts.agg(F.sum("count")).scalar()).alias("_share"),
    )
    return materialize(shares.filter(F.col("_share") >= 1 / most_keys))
