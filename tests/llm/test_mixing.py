"""Test mixture sampling and compare raking (iterative proportional fitting) with a NumPy reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.mixing import (
    Marginal,
    MixConfig,
    calibrate,
    sample_mix,
    classify_topic,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    has_clashing_columns,
    with_clashing_columns,
)

SCHEMA = f"{TEXT_SCHEMA}, source string, lang string, topic string"
TARGETS = {"source": [0.3, 0.3, 0.4], "lang": [0.5, 0.5], "topic": [0.6, 0.4]}
MARGINALS = [
    Marginal(name, {str(n): share for n, share in enumerate(shares)})
    for name, shares in TARGETS.items()
]


def correlated_rows():
    rng = random.Random(1)
    for n in range(9000):
        source = rng.choice([0, 0, 0, 1, 2])
        lang = int(rng.random() < 0.2 + 0.2 * source)
        topic = int(rng.random() < 0.5 - 0.1 * source)
        yield n, "word " * rng.randint(1, 10 + 10 * source), str(source), str(
            lang
        ), str(topic)


def test_rates_match_reference_and_sample_matches_marginals(spark):
    rows = list(correlated_rows())
    token_counts = np.zeros((3, 2, 2))
    for _, text, *cell in rows:
        token_counts[tuple(map(int, cell))] += len(text.split())
    fitted = token_counts.copy()
    for axis, shares in [*enumerate(TARGETS.values())] * 100:
        fitted_view = np.moveaxis(fitted, axis, 2)
        fitted_view *= (
            0.25 * token_counts.sum() * np.array(shares) / fitted_view.sum(axis=(0, 1))
        )

    sampled_counts = np.zeros_like(token_counts)
    for row in calibrate(
        make_df(spark, SCHEMA, rows), MixConfig(MARGINALS, budget=0.25)
    ).collect():
        cell = int(row.source), int(row.lang), int(row.topic)
        assert row.rate == pytest.approx(fitted[cell] / token_counts[cell], rel=1e-3)
        sampled_counts[cell] += row.copies * len(row.text.split())
    for axis, shares in enumerate(TARGETS.values()):
        assert np.moveaxis(sampled_counts, axis, 2).sum(
            axis=(0, 1)
        ) / fitted.sum() == pytest.approx(shares, abs=0.03)


def test_upsamples_rare_values_to_max_copies_and_excludes_unlisted_values(spark):
    rows = [
        (n, "a b", "scarce" if n < 10 else "other" if n < 50 else "plenty", "en", "x")
        for n in range(1000)
    ]
    marginals = [Marginal("source", {"scarce": 1, "plenty": 1})]
    for max_copies in (1, 3):
        sample = sample_mix(
            make_df(spark, SCHEMA, rows), MixConfig(marginals, max_copies=max_copies)
        ).collect()
        source_counts = Counter(row.source for row in sample)
        assert source_counts == {
            "scarce": 10 * max_copies,
            "plenty": pytest.approx(250, abs=45),
        }


def test_identity_mix_preserves_edge_case_rows(spark):
    rows = [
        (n, text, None, "en", "x")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (None, "no id", "s", None, None),
        (50, "twice", "s", "de", "x"),
        (50, "twice", "s", "de", "x"),
    ]
    identity_config = MixConfig([Marginal(name) for name in TARGETS], budget=1)
    sample = sample_mix(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), identity_config
    ).collect()
    assert Counter(row[:5] for row in sample) == Counter(rows) and has_clashing_columns(
        sample
    )


def test_classify_topic_uses_first_matching_rule(spark):
    topics = {
        "See the License | more": "legal",
        "a | b": "listing",
        "prose": "general",
        None: "general",
    }
    assert (
        dict(
            make_df(spark, "text string", zip(topics))
            .select("text", classify_topic(F.col("text")))
            .collect()
        )
        == topics
    )
