"""Exact duplicate detection that scales even when one duplicate group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize


def find_duplicate_rows(
    df: DataFrame, content_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return all rows whose `content_col` value occurs more than once. The input is scanned twice.

    Adds `copies`, the size of the duplicate group; `original`, the group's minimum id (a struct if there
    are several `id_cols`); and `is_original`. Groups are aggregated, never collected into a single task.
    """
    row_id: Column = F.col(id_cols[0]) if len(id_cols) == 1 else F.struct(*id_cols)
    duplicate_groups = materialize(
        df.groupBy(content_col)
        .agg(F.min(row_id).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    group_sizes = duplicate_groups.select(content_col, F.col("copies").alias("count"))
    duplicates_df = skew_safe_join(
        df, duplicate_groups, [content_col], "inner", id_cols, key_counts=group_sizes
    )
    return duplicates_df.withColumn("is_original", row_id == F.col("original"))


def find_redundant_rows(
    df: DataFrame, content_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return the rows from `find_duplicate_rows`, excluding the original of each group."""
    return (
        find_duplicate_rows(df, content_col, id_cols)
        .filter(~F.col("is_original"))
        .drop("is_original")
    )
