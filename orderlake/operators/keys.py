"""Unique, deterministic surrogate keys, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Large enough that hash collisions are rare, small enough that keys do not lose precision in tools
# that store numbers as doubles.
DEFAULT_HASH_SLOTS = 2**40


def with_surrogate_key(
    df: DataFrame,
    natural_key: Sequence[str],
    output_col: str,
    first: int = 1,
    slots: int = DEFAULT_HASH_SLOTS,
) -> DataFrame:
    """Add a surrogate key of at least `first` to each row. `df` must be unique on `natural_key`.

    Each natural key is hashed to a slot and ranked by value within it, so surrogate keys are unique and
    independent of row order and partitioning. With many slots, a key is stable across inserts and deletes
    unless they affect its slot; with few slots, the keys are nearly contiguous.
    """
    slot = F.pmod(F.xxhash64(*natural_key), F.lit(slots))
    rank = (
        F.row_number()
        .over(Window.partitionBy(slot).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(output_col, rank * slots + slot + first)
