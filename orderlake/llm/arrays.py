"""NumPy helpers for ragged arrays, represented as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Most varints fit in this many bytes.
_TYPICAL_VARINT_BYTES = 3


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = sizes
    return np.cumsum(offsets, out=offsets)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for every (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stack_columns(*columns: np.ndarray) -> np.ndarray:
    """Stack columns into a column-major matrix, since NumPy is fastest on contiguous columns."""
    return np.stack(columns, dtype=np.int64).T


def take_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select rows from a column-major matrix (see `stack_columns`), preserving its layout."""
    result = np.empty((len(indices), matrix.shape[1]), matrix.dtype, order="F")
    for column, target in zip(matrix.T, result.T):
        column.take(indices, out=target, mode="wrap")
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets([sorted_values])[:-1]]


def chunk_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `max_values` values. An oversized row gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, which is bijective."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    _, offsets_buffer, data_buffer = (
        binary := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Zero-copy inverse of `flatten_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints (seven bits per byte) and return the bytes and offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += (values >= 1 << bits).view(np.uint8)
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1] + _TYPICAL_VARINT_BYTES, np.uint8)
    low_bits = values.astype(np.uint32)
    # Write in reverse byte order so that bytes written past the end of a short varint get overwritten.
    for n in reversed(range(_TYPICAL_VARINT_BYTES)):
        data[n:][offsets[:-1]] = (low_bits >> 7 * n).astype(np.uint8) | (
            sizes > n + 1
        ).view(np.uint8) * 128
    if len(long_indices := np.flatnonzero(sizes > _TYPICAL_VARINT_BYTES)):
        tail_data, tail_offsets = to_varints(
            values[long_indices] >> 7 * _TYPICAL_VARINT_BYTES
        )
        data[
            concat_ranges(
                offsets[long_indices] + _TYPICAL_VARINT_BYTES, np.diff(tail_offsets)
            )
        ] = tail_data
    return data[: offsets[-1]], offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the LEB128 varints written by `to_varints`."""
    padded = np.concatenate(
        [np.zeros(1, np.uint8), data, np.zeros(_TYPICAL_VARINT_BYTES, np.uint8)]
    )
    starts = np.flatnonzero(padded[: len(data)] < 128)
    # Speculatively decode a typical-length varint at every offset, which is faster than gathering the bytes first.
    payloads = (padded[1:] & 127).astype(np.int32)
    continuation_bits = (padded[1:] & 128).astype(np.int32)
    prefixes = payloads
    for n in range(1, _TYPICAL_VARINT_BYTES):
        prefixes = payloads[:-n] + continuation_bits[:-n] * prefixes[1:]
    values = prefixes.take(starts).astype(np.int64)
    sizes = np.diff(starts, append=len(data))
    long_indices = np.flatnonzero(sizes > _TYPICAL_VARINT_BYTES)
    bytes_read = _TYPICAL_VARINT_BYTES
    while len(long_indices):
        values[long_indices] |= (
            prefixes[starts[long_indices] + bytes_read].astype(np.int64)
            << 7 * bytes_read
        )
        bytes_read += _TYPICAL_VARINT_BYTES
        long_indices = long_indices[sizes[long_indices] > bytes_read]
    return values
