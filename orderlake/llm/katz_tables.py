"""Per-shard operations of a Katz backoff model: n-gram counting, probability estimation and lookup.

An n-gram is a row of token ids in reverse order: the predicted token first, then its context from nearest to farthest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.llm.arrays import stack_columns, find_run_offsets, splitmix64, take_rows
from orderlake.llm.vocabulary import BOUNDARY, WordCounts

# Katz leaves large counts undiscounted. Reserve this fraction of them anyway, so that every context can back off.
RESERVED_MASS = 1e-3


def good_turing_discounts(histogram: np.ndarray) -> np.ndarray:
    """Return the Katz discount for each count up to k, followed by one for all larger counts.

    `histogram[r]` is the number of n-grams that occur r times, for r <= k + 1. Where it is too irregular to give a
    discount between 0 and 1, absolute discounting by 0.5 is used instead.
    """
    counts = np.arange(1, len(histogram) - 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (len(histogram) - 1) * histogram[-1] / histogram[1]
        discounts = (
            (counts + 1) * histogram[2:] / (counts * histogram[1:-1]) - correction
        ) / (1 - correction)
    discounts = np.where(
        (discounts > 0) & (discounts < 1) & (correction < 1),
        discounts,
        1 - 0.5 / counts,
    )
    return np.concatenate([[0], discounts, [1]]).clip(max=1 - RESERVED_MASS)


@dataclass(frozen=True)
class Estimator:
    """Corpus-wide statistics needed by every shard: the word counts, and `discounts[n - 1]` for each order n."""

    words: WordCounts
    discounts: np.ndarray

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of this order."""
        return self.discounts[order - 1].take(counts, mode="clip") * counts

    def unigram_log10(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram log10 probabilities, the last backoff level. Unknown tokens get the leftover mass."""
        probs = self.discounted(1, self.words.counts) / max(self.words.tokens, 1)
        probs[self.words.counts == 0] = 1 - probs @ self.words.sizes
        return np.log10(probs)[self.words.classes_of(ids)]

    def estimate(self, order: int, rows: np.ndarray) -> pa.Table:
        """Build the table of log probabilities and backoff weights from `rows` that cover complete contexts.

        Each row holds an n-gram, its count and the count of its lower-order suffix. A context's backoff weight is
        its leftover probability mass, divided by the mass that the lower-order context assigns to all tokens not
        seen after this one. This normalizes the distribution to 1.
        """
        rows = sort_rows(rows, [*range(1, order), 0])
        counts = rows[:, order]
        suffix_counts = rows[:, order + 1]
        if order == 2:
            suffix_counts = self.words.of(rows[:, 0])
            suffix_totals = self.words.tokens
        elif order == 3:
            suffix_totals = self.words.of(rows[:, 1])
        else:
            suffix_totals = _sum_over_runs(
                find_run_offsets(rows.T[1 : order - 1]), counts
            )
        context_offsets = find_run_offsets(rows.T[1:order])
        probs = self.discounted(order, counts) / _sum_over_runs(context_offsets, counts)
        suffix_probs = self.discounted(order - 1, suffix_counts) / suffix_totals
        leftover, suffix_leftover = (
            1 - np.add.reduceat(values, context_offsets[:-1])
            for values in (probs, suffix_probs)
        )
        log_backoffs = np.repeat(
            np.log10(leftover / suffix_leftover), np.diff(context_offsets)
        )
        id_type = np.int32 if self.words.sizes.sum() < 2**31 else np.int64
        id_columns = {f"id_{lag}": rows[:, lag].astype(id_type) for lag in range(order)}
        log_columns = {
            "log10_probability": np.log10(probs),
            "log10_backoff": log_backoffs,
        }
        return pa.table(
            id_columns
            | {name: values.astype(np.float32) for name, values in log_columns.items()}
        )


def extract_ngrams(ids: np.ndarray, positions: np.ndarray, order: int) -> np.ndarray:
    """Extract the n-grams ending at `positions` in concatenated texts, padding each text's start with `BOUNDARY`."""
    ngrams = np.empty((len(positions), order), np.int64, order="F")
    for lag in range(order):
        ngrams[:, lag] = ids.take(positions - lag, mode="wrap")
        if lag > 1:
            ngrams[ngrams[:, lag - 1] == BOUNDARY, lag] = BOUNDARY
    return ngrams


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row to 64 bits as a dot product with random odd multipliers. The high bits are the best mixed."""
    return np.einsum(
        "ij,j->i",
        rows.view(np.uint64),
        splitmix64(np.arange(rows.shape[1])) | np.uint64(1),
    )


def sort_rows(rows: np.ndarray, columns: list[int]) -> np.ndarray:
    """Return the rows sorted by `columns`.

    Packing the row index into the sort key is much faster than an indirect sort. Each pass packs as many
    columns as fit into a key, starting from the last.
    """
    index_bits = len(rows).bit_length()
    value_bits = int(rows.max(initial=1)).bit_length()
    columns_per_pass = (64 - index_bits) // value_bits
    permutation = None
    for stop in range(len(columns), 0, -columns_per_pass):
        keys = np.zeros(len(rows), np.uint64)
        for column in columns[:stop][-columns_per_pass:]:
            keys <<= value_bits
            keys |= rows.view(np.uint64)[:, column]
        keys = keys if permutation is None else keys.take(permutation)
        keys <<= index_bits
        keys |= np.arange(len(rows), dtype=np.uint64)
        keys.sort()
        keys &= (1 << index_bits) - 1
        permutation = (
            keys.view(np.int64)
            if permutation is None
            else permutation.take(keys.view(np.int64))
        )
    return take_rows(rows, permutation)


def sum_ngram_counts(chunks: Iterator[np.ndarray]) -> np.ndarray:
    """Sum the last column per distinct n-gram, dropping zero totals. Buffers at most about twice the result size."""
    buffer: list[np.ndarray] = []
    for chunk in chunks:
        if len(buffer) > 1 and sum(map(len, buffer[1:])) >= len(buffer[0]):
            buffer = [sum_ngram_counts(iter([np.concatenate(buffer)]))]
        buffer.append(chunk)
    rows = buffer[0] if len(buffer) == 1 else np.concatenate(buffer)
    _, sums = _sum_by_representative(rows[:, :-1], rows[:, -1])
    nonzero_idx = np.flatnonzero(sums > 0)
    merged = take_rows(rows, nonzero_idx)
    merged[:, -1] = sums.take(nonzero_idx)
    return merged


def counts_by_order(ngram_counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Roll up `sum_ngram_counts` output into rows of n-gram, count and suffix count for each order from 2."""
    max_order, suffix_counts = ngram_counts.shape[1] - 1, np.zeros(
        len(ngram_counts), np.int64
    )
    for order in range(2, max_order):
        representatives, sums = _sum_by_representative(
            ngram_counts[:, :order], ngram_counts[:, -1]
        )
        nonzero_idx = np.flatnonzero(sums > 0)
        yield order, stack_columns(
            *(
                column.take(nonzero_idx)
                for column in (*ngram_counts.T[:order], sums, suffix_counts)
            )
        )
        suffix_counts = sums.take(representatives)
    yield max_order, stack_columns(*ngram_counts.T, suffix_counts)


def table_to_bytes(table: pa.Table) -> bytes:
    """Serialize a shard's table to Parquet. The repetitive log columns compress best without byte stream split."""
    sink = pa.BufferOutputStream()
    id_columns = table.column_names[:-2]
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=id_columns,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


class ShardTable:
    """An in-memory lookup table for one shard of one n-gram order."""

    def __init__(self, payload: pa.Buffer) -> None:
        table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
        *ids, self._log_chances, backoffs = (
            column.to_numpy() for column in table.columns
        )
        ngrams = stack_columns(*ids)
        context_starts = find_run_offsets(ids[1:])[:-1]
        self._grams = _HashIndex(hash_rows(ngrams))
        self._contexts = _HashIndex(hash_rows(take_rows(ngrams[:, 1:], context_starts)))
        # The last entry is a sentinel for unseen contexts, which have no backoff penalty.
        self._log_backoffs = np.append(backoffs[context_starts], 0)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of unseen n-grams, and each n-gram's log probability (log backoff weight if unseen)."""
        indices = self._grams.places(hash_rows(ngrams))
        unseen_idx = np.flatnonzero(indices < 0)
        log_scores = self._log_chances.take(indices).astype(np.float64)
        log_scores[unseen_idx] = self._log_backoffs[
            self._contexts.places(hash_rows(take_rows(ngrams[:, 1:], unseen_idx)))
        ]
        return unseen_idx, log_scores


class _HashIndex:
    """A hash index built without sorting. Each hash maps to one slot; collisions go into a smaller overflow index.

    Equal hashes share one representative. `leaders` holds the index of each hash's representative.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._bits = len(hashes).bit_length() + 1
        slots = self._slots_of(hashes)
        self._holders = np.full(
            1 << self._bits, -1, np.min_scalar_type(-1 - len(hashes))
        )
        self._holders[slots] = np.arange(len(hashes), dtype=self._holders.dtype)
        self.leaders = self._holders.take(slots).astype(np.int64)
        self._losers = np.flatnonzero(hashes.take(self.leaders) != hashes)
        self._rest = None
        if len(self._losers):
            self._rest = _HashIndex(splitmix64(hashes[self._losers]))
            self.leaders[self._losers] = self._losers[self._rest.leaders]

    def places(self, query_hashes: np.ndarray) -> np.ndarray:
        """Return the position of each query hash among the indexed hashes, or -1 if it is not found."""
        indices = self._holders.take(self._slots_of(query_hashes)).astype(np.int64)
        collisions = np.flatnonzero(
            (self._hashes.take(indices) != query_hashes) & (indices >= 0)
        )
        overflow_idx = (
            self._rest.places(splitmix64(query_hashes[collisions]))
            if self._rest
            else -1
        )
        indices[collisions] = np.append(self._losers, -1)[overflow_idx]
        return indices

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        # Remix first: the high bits may have been used for sharding, in which case they barely vary.
        slots = hashes * np.uint64(0x9E3779B97F4A7C15)
        slots >>= 64 - self._bits
        return slots.view(np.int64)


def _sum_by_representative(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal n-grams. Return each row's representative index, and group totals at those indices (0 elsewhere)."""
    representatives = _HashIndex(hash_rows(ngrams)).leaders
    sums = np.zeros(len(ngrams), np.int64)
    np.add.at(sums, representatives, counts)
    return representatives, sums


def _sum_over_runs(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the sum of the run that contains it."""
    return np.repeat(np.add.reduceat(values, offsets[:-1]), np.diff(offsets))
