"""Corpus sampling that matches target token shares for source, language and topic simultaneously.

Tokens are summed per cell, which is a combination of column values. Iterative proportional fitting (Deming and
Stephan, 1940) then finds one factor per value, and a document's sampling rate is the product of its values' factors.
Only built-in functions are used and no table is collected to the driver, so columns may have any cardinality.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.logic import any_of
from orderlake.llm.frames import wrap_rows, unwrap_rows
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

# Substrings used to infer a text's topic, for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright"),
    "technical": ("://", "="),
    "contact": ("@",),
    "listing": ("|",),
    "promotion": ("!!", "$"),
}
# The factor of a value that cannot reach its target grows with every iteration; this cap keeps the products finite.
_MAX_FACTOR = 1e30


@dataclass(frozen=True)
class Marginal:
    """The target distribution of tokens over the values of `column`. Null is treated as "".

    `shares` are relative weights, and unlisted values get no tokens. If omitted, each value is weighted by its
    token count raised to `exponent`: 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.shares is not None and (
            not self.shares or min(self.shares.values()) < 0
        ):
            raise ValueError(
                f"The shares of {self.column} must name a value, and none may be negative."
            )

    def weight(self, value: Column, n_tokens: Column) -> Column:
        """Return the relative weight of a value with the given token count."""
        if self.shares is None:
            return F.pow(n_tokens, self.exponent)
        shares = F.map_from_arrays(
            F.lit(list(self.shares)),
            F.lit([float(share) for share in self.shares.values()]),
        )
        return F.coalesce(F.try_element_at(shares, value), F.lit(0.0))


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings: the target `marginals`, and the `budget` as a fraction of the corpus's tokens.

    `max_copies` caps the expected copies per document. Fitting stops when the error, as a fraction of the token
    budget, is within `tolerance`, when it plateaus, or after `max_sweeps` iterations; the last two log a warning.
    """

    marginals: Sequence[Marginal]
    budget: float = 0.5
    max_copies: float = 1.0
    tolerance: float = 1e-3
    max_sweeps: int = 50
    seed: int = 0


# Rebalances sources and, to a lesser degree, languages, while preserving the topic distribution.
BALANCED_MIX = MixConfig(
    (
        Marginal("source", exponent=0.5),
        Marginal("lang", exponent=0.7),
        Marginal("topic"),
    )
)


def classify_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or `general` if none matches."""
    topics = [
        F.when(any_of(map(text.contains, keywords)), topic)
        for topic, keywords in topic_keywords.items()
    ]
    return F.coalesce(*topics, F.lit("general"))


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def calibrate(
    documents: DataFrame,
    config: MixConfig = BALANCED_MIX,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Add `rate` (expected number of copies) and `copies` (sampled number of copies) to each row of `documents`.

    `n_tokens` defaults to the word count of `text`. Sampling hashes the seed and `doc_id`, or the text if the id is
    null, so duplicate rows get the same result and reruns are deterministic. A document with no tokens gets its
    cell's rate, and a value with no tokens gets a rate of 0. A value with too few tokens for its target is included
    in full. Existing `rate` and `copies` columns are replaced.
    """
    keys = {
        f"value_{n}": F.coalesce(F.col(m.column).cast("string"), F.lit(""))
        for n, m in enumerate(config.marginals)
    }
    n_tokens = (
        word_count(F.col("text"))
        if n_tokens is None
        else F.coalesce(n_tokens, F.lit(0))
    )
    sample_hash = F.xxhash64(
        F.lit(config.seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    wrapped = wrap_rows(
        documents,
        **keys,
        tokens=n_tokens,
        draw=F.shiftrightunsigned(sample_hash, 11) / 2**53,
    )

    cells = materialize(
        wrapped.groupBy(*keys).agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("count")
        )
    )
    rates = materialize(_rake(cells, list(keys), config).select(*keys, "rate"))
    joined = skew_safe_join(
        wrapped, rates, list(keys), "left", ["draw"], key_counts=cells
    )
    return unwrap_rows(
        joined.withColumn("copies", F.ceil(F.col("rate") - F.col("draw")).cast("int")),
        "rate",
        "copies",
    )


def sample_mix(
    documents: DataFrame,
    config: MixConfig = BALANCED_MIX,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return each row of `documents`, unchanged, once per copy sampled by `calibrate`."""
    required_cols = dict.fromkeys(
        ["doc_id", "text", *(marginal.column for marginal in config.marginals)]
    )
    n_tokens = word_count(F.col("text")) if n_tokens is None else n_tokens
    wrapped = wrap_rows(
        documents, **{name: F.col(name) for name in required_cols}, n_tokens=n_tokens
    )
    calibrated = calibrate(wrapped, config, F.col("n_tokens"))
    return unwrap_rows(
        calibrated.select("row", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _rake(cells: DataFrame, keys: list[str], config: MixConfig) -> DataFrame:
    """Fit a sampling `rate` for each cell. Cells are materialized once; each step rewrites one column's factors.

    Join keys are hashed, because a lookup table takes far less memory with integer keys than with strings.
    """
    budget = config.budget * (cells.agg(F.sum("tokens")).first()[0] or 0)
    factors = {
        key: _compute_targets(cells, key, marginal, budget)
        for key, marginal in zip(keys, config.marginals)
    }
    hashed_cells = wrap_rows(
        cells, tokens=F.col("tokens"), **{key: F.xxhash64(key) for key in keys}
    )

    def compute_rates() -> DataFrame:
        df = hashed_cells.withColumn("rate", F.lit(float(config.budget)))
        for key, table in factors.items():
            df = skew_safe_join(
                df, table.select(key, "factor"), [key], "inner", keys, key_counts=table
            )
            df = df.withColumn("rate", F.col("rate") * F.col("factor")).drop("factor")
        return df.withColumn("rate", F.least("rate", F.lit(float(config.max_copies))))

    error = math.inf
    for _ in range(config.max_sweeps):
        for key in keys:
            totals = (
                compute_rates()
                .groupBy(key)
                .agg(F.sum(F.col("tokens") * F.col("rate")).alias("reached"))
            )
            factor = F.col("factor") * F.coalesce(
                F.try_divide("target", "reached"), F.lit(1.0)
            )
            table = factors[key].drop("reached").join(totals, key)
            factors[key] = materialize(
                table.withColumn("factor", F.least(factor, F.lit(_MAX_FACTOR)))
            )
        abs_error = (
            reduce(DataFrame.union, factors.values())
            .agg(F.expr("sum(abs(target - reached))"))
            .first()[0]
        )
        prev_error = error
        error = abs_error / budget if budget else 0.0
        if error <= config.tolerance or abs(prev_error - error) < config.tolerance / 10:
            break
    if error > config.tolerance:
        _LOG.warning(
            "The marginals miss their targets by %.1f%% of the sample's tokens.",
            100 * error,
        )
    return unwrap_rows(compute_rates(), "rate")


def _compute_targets(
    cells: DataFrame, key: str, marginal: Marginal, budget: float
) -> DataFrame:
    """Return the hash of each `key` value with its cell `count`, token `target` and initial `factor`."""
    totals = cells.groupBy(key).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("count")
    )
    weight = F.when(
        F.col("tokens") > 0, marginal.weight(F.col(key), F.col("tokens"))
    ).otherwise(0.0)
    target = weight * budget / (totals.agg(F.sum(weight)).first()[0] or 1.0)
    hashed_key = F.xxhash64(key).alias(key)
    return materialize(
        totals.select(
            hashed_key,
            "count",
            target.alias("target"),
            F.signum(target).alias("factor"),
        )
    )
