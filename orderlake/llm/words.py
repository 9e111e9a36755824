"""Split Arrow arrays of texts into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from orderlake.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    flatten_strings,
    chunk_slices,
    concat_ranges,
    splitmix64,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, with ASCII letters lowercased.

    The words of text `i` are `values[bounds[i]:bounds[i + 1]]`. `starts` holds each word's byte offset within its text.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray


def text_chunk_slices(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[slice]:
    """Return slices that group whole texts into chunks of about `target_bytes`, to limit memory use per task."""
    return chunk_slices(flatten_strings(texts)[1], target_bytes)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into words on the ASCII `separators`. A null text has no words."""
    data, text_offsets = flatten_strings(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1

    values = unflatten_strings(
        raw.translate(bytes(range(256)).lower(), separators),
        sizes_to_offsets(ends - starts),
    )
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        values, offsets, starts - np.repeat(text_offsets[:-1], np.diff(offsets))
    )


def hash_words(words: pa.Array, max_bytes: int | None = None) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each non-empty word, or of its first `max_bytes` bytes."""
    data, word_offsets = flatten_strings(words)
    sizes = np.diff(word_offsets).clip(max=max_bytes)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        # Shift out the bytes that belong to the next word.
        blocks = uint64_windows[starts] << (64 - 8 * remaining_bytes).clip(0).view(
            np.uint64
        )
        return splitmix64(blocks) * (2 * remaining_bytes + 1).view(np.uint64)

    hashes = hash_blocks(word_offsets[:-1], sizes)
    long_word_indices = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_word_indices] - 1) >> 3
    word_indices = np.repeat(long_word_indices, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            word_offsets[word_indices] + offsets, sizes[word_indices] - offsets
        ),
    )
    return hashes
