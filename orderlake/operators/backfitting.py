"""Backfitting to decompose an outcome into the additive effects of categorical factors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize


def backfit(
    df: DataFrame, factors: Sequence[str], outcome_col: str, sweeps: int
) -> DataFrame:
    """Return the `count`, `mean` and `adjusted_mean` of non-null outcomes per `factor` and level (`member`).

    The input is scanned once and materialised as one row per combination of levels. Each sweep updates
    the factors in turn, setting each level's effect to its mean partial residual given the other factors.
    An update writes only that factor's small effects table. One level may cover most of the rows, so
    they are aggregated rather than collected into a single task.
    """
    observed_df = df.filter(F.isnotnull(outcome_col))
    grouped_df = materialize(
        observed_df.groupBy(*factors).agg(
            F.count("*").alias("count"), F.sum(outcome_col).alias("total")
        )
    )
    global_mean = grouped_df.agg(
        F.coalesce(F.sum("total") / F.sum("count"), F.lit(0.0))
    ).first()[0]
    agg_exprs = [
        F.sum("count").alias("count"),
        (F.sum("total") / F.sum("count")).alias("mean"),
        F.expr("sum(total - count * explained) / sum(count)").alias("effect"),
    ]

    effects: dict[str, DataFrame] = {}
    for factor in [*factors] * sweeps:
        fitted_df = grouped_df.withColumn("explained", F.lit(global_mean))
        for other in sorted(effects.keys() - {factor}):
            fitted_df = skew_safe_join(
                fitted_df,
                effects[other].select(other, "effect"),
                [other],
                "inner",
                factors,
            )
            fitted_df = fitted_df.selectExpr(
                *grouped_df.columns, "explained + effect AS explained"
            )
        effects[factor] = materialize(fitted_df.groupBy(factor).agg(*agg_exprs))

    metric_cols = [
        "count",
        "mean",
        (F.col("effect") + global_mean).alias("adjusted_mean"),
    ]
    factor_dfs = [
        effects[f].select(
            F.lit(f).alias("factor"), F.col(f).alias("member"), *metric_cols
        )
        for f in factors
    ]
    return reduce(DataFrame.union, factor_dfs)
