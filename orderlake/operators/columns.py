"""Helpers for columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from re-evaluating them.

    Predicate pushdown inlines a projection's expressions into the filter. Spark cannot do that
    through a generator, so the columns are produced by one that yields exactly one row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_struct = F.struct(
        *[column.alias(name) for name, column in columns.items()]
    )
    return df.select(*passthrough_cols, F.inline(F.array(computed_struct)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions; otherwise avoid the shuffle."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )
