"""Tests for the toxicity classifier's held-out performance and identity-term bias."""

import random

import pyarrow as pa

from orderlake.llm.datasets import LABELS
from orderlake.llm.queries import toxicity_scores
from orderlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    has_clashing_columns,
    with_clashing_columns,
    words,
)
from tests.support import sample_dir

LABEL_SCHEMA = "doc_id bigint, toxic int"


def biased_corpus(spark):
    """Build a synthetic corpus where one identity term appears only in toxic comments, sometimes as the only signal."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay" if is_toxic and doc_id % 8 else rng.choice(["straight", "tall"])
        )
        descriptor = "nitwits" if is_toxic and doc_id % 16 != 4 else "here"
        rows.append(
            (
                doc_id,
                f"Those {identity_term} people are {descriptor}. {' '.join(words(rng, 20, 50))}",
                int(is_toxic),
            )
        )
    return make_df(spark, TEXT_SCHEMA, [row[:2] for row in rows]), make_df(
        spark, LABEL_SCHEMA, [row[::2] for row in rows]
    )


def test_held_out_recall_and_precision(spark):
    data_dir = sample_dir("sf0.1")
    scored = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(LABELS.read(spark, data_dir), "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in scored)
    assert true_positives / sum(row.toxic for row in scored) > 0.8
    assert true_positives / sum(row.predicted for row in scored) > 0.95


def test_counterfactual_pairing_reduces_bias_and_still_flags_insults(spark):
    texts = pa.array(
        [
            "Those gay people are here.",
            "Those straight people are here.",
            "Those gay people are nitwits.",
        ]
    )
    baseline, paired = (
        fit_toxicity(*biased_corpus(spark), TrainingConfig(pairing=p)).probabilities(
            texts
        )
        for p in (0, 1)
    )
    assert baseline[0] > 0.5 > paired[0]
    assert paired[0] - paired[1] < (baseline[0] - baseline[1]) / 4
    assert paired[2] > 0.9


def test_handles_edge_case_rows(spark):
    documents_df, labels_df = biased_corpus(spark)
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "no id"),
        (1000, None),
        (2000, "calm " * 300_000 + "nitwits"),
    ]
    edge_cases = with_clashing_columns(make_df(spark, TEXT_SCHEMA, edge_cases))
    edge_case_labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1000, 0), (1000, 0), (1001, None), (None, 1), (1005, 0), (5000, 1)],
    )
    model = fit_toxicity(
        with_clashing_columns(documents_df).union(edge_cases),
        labels_df.union(edge_case_labels_df),
    )
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(edge_cases, model).collect()
    )
    non_toxic = drop_toxic(edge_cases, model).collect()
    assert (
        len(non_toxic) == edge_cases.count() - 1
        and 2000 not in {row.doc_id for row in non_toxic}
        and has_clashing_columns(non_toxic)
    )


def test_drops_no_documents_when_labels_are_empty(spark):
    documents_df, labels_df = biased_corpus(spark)
    assert (
        drop_toxic(documents_df, fit_toxicity(documents_df, labels_df.limit(0))).count()
        == documents_df.count()
    )
