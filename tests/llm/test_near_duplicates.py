"""Test SetSketch and check near-duplicate clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import near_duplicates, setsketch
from orderlake.llm.arrays import splitmix64
from orderlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from orderlake.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    make_df,
    has_clashing_columns,
    connected_components,
    with_clashing_columns,
    words,
)
from tests.support import NO_BROADCAST


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def sketch_range(start, stop):
    return setsketch.sketch(
        splitmix64(np.arange(start, stop)), np.array([0, stop - start]), 256
    )[0]


def replace_random_tokens(rng, tokens, n_edits):
    edit_positions = set(rng.sample(range(len(tokens)), n_edits))
    return [
        words(rng, 1)[0] if n in edit_positions else token
        for n, token in enumerate(tokens)
    ]


def edge_case_corpus():
    """Build clusters above and below the Jaccard threshold, a transitive chain, a shared passage and boundary pairs."""
    rng = random.Random(5)
    tight_base, loose_base, passage, chain = (
        words(rng, length) for length in (150, 150, 60, 400)
    )
    texts = [replace_random_tokens(rng, tight_base, 1) for _ in range(120)] + [
        tight_base
    ] * 60
    texts += [
        replace_random_tokens(rng, loose_base, rng.randint(2, 6)) for _ in range(120)
    ]
    texts += [passage + words(rng, rng.randint(6, 40)) for _ in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 300, 12)]
    for full_doc in (words(rng, 44) for _ in range(20)):
        texts += [full_doc, full_doc[:34], full_doc[11:]]
    long_doc = words(rng, 200_000)
    texts = [" ".join(tokens) for tokens in [*texts, long_doc, long_doc[:160_000]]]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two\nTHREE",
        "one two three",
        "one two three four",
    ]
    rng.shuffle(texts)
    return [(7 * n - 100, text) for n, text in enumerate(texts)]


def test_merged_sketches_equal_sketch_of_union():
    assert np.array_equal(
        setsketch.merge(sketch_range(0, 700), sketch_range(300, 2000)),
        sketch_range(0, 2000),
    )


def test_joint_estimator_is_unbiased_with_lower_variance_than_register_matching():
    joint_estimates, match_rates = [], []
    for start in range(0, 200_000, 1000):
        pair = np.stack(
            [sketch_range(start, start + 1000), sketch_range(start, start + 750)]
        )
        joint_estimates.append(
            setsketch.estimate_similarities(pair, np.array([1000, 750]))[0, 1]
        )
        match_rates.append(np.mean(pair[0] == pair[1]))
    assert np.mean(joint_estimates) == pytest.approx(0.75, abs=0.01) and np.mean(
        match_rates
    ) == pytest.approx(0.75, abs=0.01)
    assert (
        np.std(joint_estimates)
        < np.std(match_rates)
        == pytest.approx(np.sqrt(0.75 * 0.25 / 256), rel=0.2)
    )


def test_shingles_are_distinct_within_a_text():
    _, offsets = setsketch.shingle_sets(
        pa.array(["a a a a a a a", None, "a b", "a b c d e f"]), 5
    )
    assert np.diff(offsets).tolist() == [1, 0, 1, 2]


@pytest.mark.parametrize(("block_sets", "session"), [(256, {}), (8, NO_BROADCAST)])
def test_components_match_brute_force(spark, monkeypatch, block_sets, session):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", block_sets)
    rows = edge_case_corpus()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 4 * overlap >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in connected_components(shingle_sets, edges).items()
    ]
    with with_settings(spark, session):
        assert (
            sorted(
                map(
                    tuple,
                    find_near_duplicates(make_df(spark, TEXT_SCHEMA, rows)).collect(),
                )
            )
            == expected
        )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(1), 50))
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, "other"),
        (6, None),
        (7, None),
        (None, text),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_df(spark, TEXT_SCHEMA, rows))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        0,
        3,
        5,
        6,
        7,
    ] and has_clashing_columns(deduplicated)
