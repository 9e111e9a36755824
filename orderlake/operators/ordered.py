"""Ordered window operations that avoid sorting an entire group in one task.

Rows are bucketed by position range. One window runs within each bucket, and a second window over one
summary row per bucket carries values forward from earlier buckets. The input is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BUCKET_SIZE = 2**16


def with_row_number(
    df: DataFrame,
    group_col: str,
    order_col: str,
    output_col: str,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by the integer `order_col`, which may have gaps."""
    bucketed_df = _with_position_bucket(df, order_col, bucket_size)
    bucket_counts = bucketed_df.groupBy(group_col, "_stretch").count()
    bucket_offset = F.coalesce(
        F.sum("count").over(_preceding_rows_window([group_col], "_stretch")), F.lit(0)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_stretch").orderBy(order_col)
    )
    joined_df = _join_carry_values(bucketed_df, bucket_counts, group_col, bucket_offset)
    return joined_df.withColumn(output_col, F.col("_carried") + local_row_number).drop(
        "_stretch", "_carried"
    )


def with_previous_value(
    df: DataFrame,
    group_col: str,
    order_col: str,
    value_col: str,
    output_col: str,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Lag the non-null `value_col` within each group, ordered by the integer `order_col`; null for the first row."""
    bucketed_df = _with_position_bucket(df, order_col, bucket_size)
    last_values = bucketed_df.groupBy(group_col, "_stretch").agg(
        F.max_by(value_col, order_col).alias(value_col)
    )
    carry_expr = F.lag(value_col).over(
        Window.partitionBy(group_col).orderBy("_stretch")
    )
    local_lag = F.lag(value_col).over(
        Window.partitionBy(group_col, "_stretch").orderBy(order_col)
    )
    joined_df = _join_carry_values(bucketed_df, last_values, group_col, carry_expr)
    return joined_df.withColumn(output_col, F.coalesce(local_lag, "_carried")).drop(
        "_stretch", "_carried"
    )


def _with_position_bucket(df: DataFrame, order_col: str, bucket_size: int) -> DataFrame:
    return df.withColumn("_stretch", F.expr(f"{order_col} div {bucket_size:d}"))


def _preceding_rows_window(group_cols: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carry_values(
    bucketed_df: DataFrame, summary_df: DataFrame, group_col: str, carry_expr: Column
) -> DataFrame:
    carry_df = summary_df.select(group_col, "_stretch", carry_expr.alias("_carried"))
    return bucketed_df.join(carry_df.hint("shuffle_hash"), [group_col, "_stretch"])
