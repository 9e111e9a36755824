"""Spherical-cap filters from random product codes.

See Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching with Applications to Lattice
Sieving" (2016). A filter is a direction, and a unit vector passes it when their inner product is at least the cap
height. The directions are the Cartesian product of a few small codebooks, so the filters that a vector passes
can be enumerated without evaluating the others.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from orderlake.llm.arrays import concat_ranges

# Lower-dimensional vectors are embedded in this many dimensions, where caps are wide enough to contain close pairs.
_MIN_DIMENSIONS = 64
_MAX_CODEWORDS = 1024
# With this many filters per vector in each code, unrelated vectors rarely collide.
_FILTERS_PER_VECTOR = 20
_PROBE_PAIRS = 2000


@dataclass(frozen=True)
class ProductCode:
    """A product of mutually orthogonal codebooks, each stored as a matrix with one codeword per column."""

    books: tuple[np.ndarray, ...]
    height: float

    @classmethod
    def random(cls, dimensions: int, n_filters: int, seed: int) -> ProductCode:
        """Generate a random code with at least `n_filters` filters, of which a vector passes one on average."""
        rng = np.random.default_rng(seed)
        n_codebooks = max(2, math.ceil(math.log(n_filters, _MAX_CODEWORDS)))
        n_codewords = math.ceil(n_filters ** (1 / n_codebooks))
        code_dim = max(dimensions, _MIN_DIMENSIONS)
        rotation = np.linalg.qr(rng.normal(size=(code_dim, code_dim)))[0][:dimensions]
        codebooks = [
            basis
            @ normalize_rows(rng.normal(size=(n_codewords, basis.shape[1]))).T
            / math.sqrt(n_codebooks)
            for basis in np.array_split(rotation, n_codebooks, axis=1)
        ]
        return cls(
            tuple(cb.astype(np.float32) for cb in codebooks),
            _cap_height(code_dim, n_codewords**-n_codebooks),
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode unit vectors, returning (row indices, filter ids) for every filter passed.

        A vector's slack is the sum of its best score in each codebook minus the cap height. Candidates are
        extended one codebook at a time, using only codewords whose score deficit fits in the remaining slack.
        """
        scores = [vectors.astype(np.float32) @ codebook for codebook in self.books]
        max_scores = [score.max(axis=1) for score in scores]
        slack = sum(max_scores) - self.height
        rows = np.flatnonzero(slack >= 0)
        filters, remaining = np.zeros(len(rows), np.int64), slack[rows]
        for score, best in zip(scores, max_scores):
            candidate_rows, candidates = np.divmod(
                np.flatnonzero(score >= (best - slack)[:, None]), score.shape[1]
            )
            offsets = np.searchsorted(candidate_rows, np.arange(len(vectors) + 1))
            n_candidates = np.diff(offsets)[rows]
            codewords = candidates[concat_ranges(offsets[rows], n_candidates)]
            rows, filters, remaining = (
                np.repeat(values, n_candidates) for values in (rows, filters, remaining)
            )
            filters, remaining = filters * score.shape[1] + codewords, remaining - (
                best[rows] - score[rows, codewords]
            )
            rows, filters, remaining = (
                values[remaining >= 0] for values in (rows, filters, remaining)
            )
        return rows, filters


def design_codes(
    dimensions: int, n_vectors: int, cosine: float, miss_rate: float
) -> list[ProductCode]:
    """Build enough independent codes that a pair with similarity `cosine` is missed with probability `miss_rate`.

    The recall of a single code is estimated on random pairs. Codes are randomly rotated, so it holds for any data.
    """
    n_filters = max(_FILTERS_PER_VECTOR * n_vectors, _MAX_CODEWORDS)
    code_dim = max(dimensions, _MIN_DIMENSIONS)
    anchors, noise = np.random.default_rng(0).normal(size=(2, _PROBE_PAIRS, code_dim))
    anchors = normalize_rows(anchors)
    noise = normalize_rows(
        noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
    )
    probe_code = ProductCode.random(code_dim, n_filters, seed=1)
    postings = [
        set(zip(*probe_code.decode(x)))
        for x in (anchors, cosine * anchors + math.sqrt(1 - cosine**2) * noise)
    ]
    n_collisions = len({row for row, _ in postings[0] & postings[1]})
    if not n_collisions:
        raise ValueError(f"A cosine of {cosine} is too low to be found by filters.")
    n_codes = math.ceil(
        math.log(miss_rate) / math.log1p(-n_collisions / (_PROBE_PAIRS + 1))
    )
    return [
        ProductCode.random(dimensions, n_filters, seed)
        for seed in range(1, n_codes + 1)
    ]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the inner-product threshold of a cap that covers `area_fraction` of the unit sphere."""
    angles = np.linspace(0, math.pi, 20_001)
    cumulative_area = np.cumsum(np.sin(angles) ** (dimensions - 2))
    return math.cos(
        angles[np.searchsorted(cumulative_area, area_fraction * cumulative_area[-1])]
    )
