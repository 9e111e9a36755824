"""Shingle sets and their SetSketches (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Register i of a set is floor(1 - log_b(x)), clipped to 16 bits, where x is the minimum of its elements' i-th
exponentially distributed hash values. Two sets' registers match with a probability close to their Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from orderlake.llm.words import WHITESPACE, hash_words, split_words, text_chunk_slices

# The paper's base and rate for 16-bit registers.
BASE, RATE = 1.001, 20.0
REGISTER_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct word shingles, and the per-text offsets into them.

    A text with fewer than `shingle_size` words has one shingle, and a text without words has none.
    """
    hashes = [np.empty(0, np.uint64)]
    counts = [np.empty(0, np.int64)]
    for chunk in text_chunk_slices(texts):
        words = split_words(texts[chunk], WHITESPACE)
        lengths = np.diff(words.bounds)
        # Zero-pad every text so that short texts still produce a full shingle.
        starts = sizes_to_offsets(lengths + shingle_size)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hash_words(words.values)
        window_hashes = padded
        for shift in range(1, shingle_size):
            window_hashes = splitmix64(window_hashes[:-1]) + padded[shift:]

        offsets = sizes_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))
        shingles = splitmix64(
            window_hashes[concat_ranges(starts[:-1], np.diff(offsets))]
        )
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        unique_indices = find_run_offsets([offsets_to_row_indices(offsets), shingles])[
            :-1
        ]
        hashes.append(shingles[unique_indices])
        counts.append(np.diff(np.searchsorted(unique_indices, offsets)))
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts))


def sketch(hashes: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of SetSketch registers per set. Empty sets get all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.empty((n_registers, len(non_empty)), np.uint32)
    values = np.empty_like(low)
    for register, multiplier in enumerate(
        splitmix64(np.arange(n_registers)).astype(np.uint32) | 1
    ):
        np.multiply(low, multiplier, out=values)
        values += high
        np.minimum.reduceat(values, starts, out=min_hashes[register])
    # The uniform-to-exponential transform is monotonic, so it only needs to be applied to the minimum.
    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    registers = np.zeros((len(offsets) - 1, n_registers), REGISTER_DTYPE)
    registers[non_empty] = np.floor(1 - np.log(exponential) / math.log(BASE)).clip(
        0, np.iinfo(REGISTER_DTYPE).max
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_similarities(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimate the pairwise Jaccard similarities of non-empty sets by maximum likelihood.

    Uses the joint likelihood of the greater, smaller and equal register counts given both set sizes, which is more
    accurate than counting only equal registers. For a base this close to 1, the maximum has a closed form.
    """
    n_registers = registers.shape[1]
    frac_greater = (
        np.stack(
            [
                np.add.reduce(row > registers, axis=1, dtype=np.uint16)
                for row in registers
            ]
        )
        / n_registers
    )
    relative_size = sizes[:, None] / (sizes[:, None] + sizes)
    term = relative_size**2 * (1 - frac_greater)
    product = relative_size * relative_size.T
    return (
        term
        + term.T
        - np.sqrt((term - term.T) ** 2 + 4 * frac_greater * frac_greater.T * product**2)
    ) / (2 * product)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets are candidates if all `size` registers match in any of the `bands` bands."""

    bands: int
    size: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> Banding:
        """Choose banding parameters for a Jaccard similarity threshold.

        Pairs at the threshold match in each band about 20% of the time, with enough bands to meet
        `false_negative_rate`.
        """
        band_size = max(n for n in range(1, 17) if n == 1 or threshold**n >= 0.2)
        match_prob = threshold**band_size
        return cls(
            (
                1
                if match_prob == 1
                else math.ceil(math.log(false_negative_rate) / math.log1p(-match_prob))
            ),
            band_size,
        )

    @property
    def n_registers(self) -> int:
        """The number of registers in the sketch."""
        return self.bands * self.size
