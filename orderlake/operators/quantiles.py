"""Exact integer quantiles, computed from a histogram instead of sorting the raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count: Column
) -> DataFrame:
    """Add the cumulative and total counts used by `quantile` to a histogram with one row per group and value."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return histogram.withColumns(
        {
            "_at_or_below": F.sum(count).over(cumulative_window),
            "_all": F.sum(count).over(group_window),
        }
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative count reaches `percent` of the group total."""
    return F.min(
        F.when(F.col("_at_or_below") * 100 >= F.col("_all") * percent, F.col(value_col))
    )
