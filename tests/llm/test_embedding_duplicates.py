"""Test spherical cap filters and embedding deduplication against brute-force search."""

from itertools import product

import numpy as np
import pytest

from orderlake.llm.cap_filters import ProductCode, design_codes, normalize_rows
from orderlake.llm.embedding_duplicates import find_embedding_duplicates
from orderlake.session import with_settings
from tests.llm.support import make_df, connected_components, with_clashing_columns
from tests.support import NO_BROADCAST

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def vectors_at_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decode_returns_exactly_the_directions_within_cap():
    code = ProductCode.random(64, 900, seed=4)
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(500, 64)))
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(*(codebook.T for codebook in code.books))
        ]
    )
    assert np.allclose(np.linalg.norm(directions, axis=1), 1, atol=1e-5)
    assert set(zip(*code.decode(vectors))) == set(
        zip(*np.nonzero(vectors @ directions.T >= code.height))
    )


@pytest.mark.parametrize(
    ("dimensions", "n_vectors"), [(3, 100), (64, 5000), (200, 10**7)]
)
def test_pairs_at_the_threshold_share_a_filter(dimensions, n_vectors):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(1000, dimensions)))
    neighbors = vectors_at_cosine(rng, vectors, 0.98)
    matched_rows = set()
    for code in design_codes(dimensions, n_vectors, 0.98, 1e-4):
        matched_rows |= {
            row
            for row, _ in set(zip(*code.decode(vectors)))
            & set(zip(*code.decode(neighbors)))
        }
    assert len(matched_rows) >= 998


@pytest.mark.parametrize(("block_size", "session"), [(1024, {}), (32, NO_BROADCAST)])
def test_embedding_duplicates_match_brute_force(spark, block_size, session):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.normal(size=(150, 48)))
    clusters = [
        vectors_at_cosine(rng, np.tile(base[n], (200, 1)), cosine)
        for n, cosine in ((0, 0.99), (2, 0.9999))
    ]
    above_threshold = vectors_at_cosine(rng, base[:30], 0.9801)
    below_threshold = vectors_at_cosine(rng, base[30:60], 0.9799)
    vectors = np.concatenate(
        [
            base,
            *clusters,
            above_threshold,
            below_threshold,
            1e200 * base[60:70],
            np.repeat(base[1:2], 50, axis=0),
        ]
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]

    rows = [
        (n, vector.tolist(), int(label))
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    with with_settings(spark, session):
        actual = find_embedding_duplicates(
            make_df(spark, VECTOR_SCHEMA, rows), miss_rate=1e-7, block_size=block_size
        ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    duplicates = [(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (31, [2.0, 0.1], 1)]
    actual = find_embedding_duplicates(
        with_clashing_columns(make_df(spark, VECTOR_SCHEMA, rows + duplicates))
    ).collect()
    expected = (
        [(row[0], 0, row[0], True) for row in rows]
        + [(30, 2, 30, True)] * 2
        + [(31, 2, 30, False)]
    )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
