"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id. Order 0 tracks id frequencies within the block. Orders 1 and 2 store the id that
last followed the previous one and two ids, respectively. An id's probability is their weighted sum, and the weights
adapt to how well each order has predicted in the same mixing context. All state is reset for every block.

Blocks are independent, so coding is vectorized across them: each block is a lane of the numpy arrays, and each step
codes one id per lane. The arithmetic is exact, so decoding depends on neither the machine nor the rest of the batch.

Block layout: a preamble, a header, the distinct ids as delta-encoded varints, and the range-coded stream in
big-endian 3-byte words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from orderlake.llm.arrays import sizes_to_offsets, distinct, from_varints, to_varints

MAX_BLOCK_IDS = 4096

# The preamble (`_SEAL`) holds the magic bytes and a CRC-32 of the rest of the block. The header holds a CRC-32 of
# the ids as little-endian 32-bit integers, the id count, the distinct id count, and the byte length of the deltas.
_MAGIC = b"CMR1"
_SEAL, _HEADER = "<4sI", "<IHHH"

# Probabilities are fixed-point, scaled by 2^22. The range stays below 2^52, where dividing doubles is still exact.
_PROBABILITY_BITS = 22
_WORD_BITS = 24
_FLOOR_BITS = 28
_FULL_RANGE = 1 << (_FLOOR_BITS + _WORD_BITS)
# The minimum lets the order-1 and order-2 weights recover. The maximum leaves at least one unit per order-0 count.
_MIN_WEIGHT = 1 << 13
_MAX_WEIGHT = (1 << _PROBABILITY_BITS) - 2 * _MIN_WEIGHT - 4 * MAX_BLOCK_IDS
# Update the weights on every fifth id, with a learning rate of 1/16.
_LEARNING_INTERVAL, _LEARNING_SHIFT = 5, 4
_PAIR_SLOTS = 1024
# The two low bits of a stored prediction hold its state: empty (0), new (1), or correct last time (2).
# A mixing context is the order-1 state, plus 4 times the order-2 state, plus 16 if both predict the same id.
_MIXING_CONTEXTS = np.arange(32, dtype=np.int32)
# Per-symbol record: the cumulative count of smaller symbols, its own count, and its most recent successor.
_RECORD_DTYPE = np.dtype(
    {"names": ["below", "count", "follower"], "formats": [np.int16] * 3, "itemsize": 8}
)
# Pad the rows: symbols are read column-wise, and a power-of-two stride would map every row to the same cache set.
_ROW_LENGTH = MAX_BLOCK_IDS + 32
# Small enough for a batch's counts to fit in the CPU cache.
_LANE_BATCH_SIZE = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to `MAX_BLOCK_IDS` ids each."""
    block_order = sorted(range(len(blocks)), key=lambda index: -len(blocks[index]))
    sizes = np.array([len(blocks[index]) for index in block_order])
    if not 0 < sizes[-1] <= sizes[0] <= MAX_BLOCK_IDS:
        raise ValueError(f"A block must have from 1 to {MAX_BLOCK_IDS} ids.")
    alphabets = [distinct(blocks[index]) for index in block_order]
    model = _MixtureModel(alphabets)
    symbols = np.zeros((len(block_order), _ROW_LENGTH), np.int16)
    id_to_symbol = np.zeros(
        max(int(alphabet[-1]) for alphabet in alphabets) + 1, np.int16
    )
    for lane, (index, alphabet) in enumerate(zip(block_order, alphabets)):
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols[lane, : sizes[lane]] = id_to_symbol.take(blocks[index])

    # Each id emits at most one word, and the final flush emits two.
    offsets = sizes_to_offsets(sizes + 2)
    words = np.zeros(offsets[-1], np.uint32)
    cursors = offsets[:-1].copy()
    lows = np.zeros(len(block_order), np.int64)
    width = np.full(len(block_order), _FULL_RANGE)
    for n_active, steps in _iter_phases(model, sizes, symbols):
        low, width = lows[:n_active], width[:n_active]
        for symbol in np.ascontiguousarray(symbols[:n_active, steps].T):
            model.predict()
            cum_freq, freq = model.observe(symbol)
            width >>= _PROBABILITY_BITS
            low += width * cum_freq
            width *= freq
            renorm_lanes = (width < 1 << _FLOOR_BITS).nonzero()[0]
            renorm_low = low[renorm_lanes]
            position = cursors[renorm_lanes]
            words[position] = renorm_low >> _FLOOR_BITS
            low[renorm_lanes] = (renorm_low & ((1 << _FLOOR_BITS) - 1)) << _WORD_BITS
            width[renorm_lanes] <<= _WORD_BITS
            cursors[renorm_lanes] = position + 1

    # Flush two more words to identify a point inside the final range.
    point = (lows >> (_FLOOR_BITS - _WORD_BITS)) + 1
    words[cursors], words[cursors + 1] = point >> _WORD_BITS, point & (
        (1 << _WORD_BITS) - 1
    )
    encoded = dict(
        zip(
            block_order,
            _serialize_blocks(
                [blocks[index] for index in block_order],
                alphabets,
                words,
                offsets[:-1],
                cursors + 2,
            ),
        )
    )
    return [encoded[index] for index in range(len(blocks))]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block into its ids. Raises `CorruptBlockError` if any block is corrupt."""
    parsed = sorted(
        ((*_parse_block(block), index) for index, block in enumerate(blocks)),
        key=lambda block: -block[0],
    )
    sizes, checksums, n_symbols, deltas, streams, block_order = zip(*parsed)
    alphabets = np.split(
        from_varints(np.frombuffer(b"".join(deltas), np.uint8)),
        np.cumsum(n_symbols)[:-1],
    )
    alphabets = [lane_deltas.cumsum(dtype="<u4") for lane_deltas in alphabets]
    model = _MixtureModel(alphabets)
    symbols = np.zeros((len(block_order), _ROW_LENGTH), np.int16)

    # The range is four bits wider than two words, so every word is read at a 4-bit offset.
    data = bytes(3).join([*streams, b"\0"])
    words = (np.ndarray(len(data) // 3, ">u4", data, strides=(3,)) >> 4) & (
        (1 << _WORD_BITS) - 1
    )
    code = np.array(
        [int.from_bytes(stream[:7].ljust(7, b"\0"), "big") >> 4 for stream in streams]
    )
    cursors = sizes_to_offsets([len(stream) // 3 + 1 for stream in streams])[:-1] + 2
    width = np.full(len(block_order), _FULL_RANGE)
    for n_active, steps in _iter_phases(model, np.array(sizes), symbols):
        code, width = code[:n_active], width[:n_active]
        decoded = np.empty((steps.stop - steps.start, n_active), np.int16)
        for symbol in decoded:
            model.predict()
            width >>= _PROBABILITY_BITS
            symbol[:] = model.symbol_at((code / width).astype(np.int32))
            cum_freq, freq = model.observe(symbol)
            code -= width * cum_freq
            width *= freq
            renorm_lanes = (width < 1 << _FLOOR_BITS).nonzero()[0]
            position = cursors[renorm_lanes]
            code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words[position]
            width[renorm_lanes] <<= _WORD_BITS
            cursors[renorm_lanes] = position + 1
        symbols[:n_active, steps] = decoded.T

    ids = {
        index: alphabets[lane].take(symbols[lane, : sizes[lane]])
        for lane, index in enumerate(block_order)
    }
    if any(
        zlib.crc32(ids[index]) != checksum
        for index, checksum in zip(block_order, checksums)
    ):
        raise CorruptBlockError("A block decoded to other ids than were written.")
    return [ids[index] for index in range(len(blocks))]


class _MixtureModel:
    """Context-mixing model state for all lanes. A symbol is an id's index in its lane's alphabet.

    Table lookups dominate the runtime, so each symbol's state is stored in a single record for cache locality.
    """

    def __init__(self, alphabets: Sequence[np.ndarray]) -> None:
        lanes = np.arange(len(alphabets))
        self._totals = np.array([len(alphabet) for alphabet in alphabets])
        self._bounds = sizes_to_offsets(self._totals)
        self._first_record = self._record = self._bounds[:-1]
        self._first_slot = self._slot = lanes * _PAIR_SLOTS
        self._lanes = lanes
        self._last = self._follower = np.zeros(len(lanes), np.int16)
        self._steps = 0

        self._records = np.zeros(self._bounds[-1], _RECORD_DTYPE)
        self._records["count"] = 1
        self._symbol_of_record = np.concatenate(
            [np.arange(len(alphabet), dtype=np.int16) for alphabet in alphabets]
        )
        self._pair_followers = np.zeros(len(lanes) * _PAIR_SLOTS, np.int16)
        # Only a few mixing contexts are common, so store all lanes' weights for each context contiguously.
        self._weights_1 = np.repeat(
            (_MIXING_CONTEXTS & 3) * (_MAX_WEIGHT >> 4), len(lanes)
        )
        self._weights_2 = np.repeat(
            (_MIXING_CONTEXTS >> 2 & 3) * (_MAX_WEIGHT >> 4), len(lanes)
        )

    def count(self, symbols: np.ndarray) -> None:
        """Update the order-0 counts of the first `len(symbols)` lanes, given one row of symbols per lane."""
        for lane in range(0, len(symbols), _LANE_BATCH_SIZE):
            rows = symbols[lane : lane + _LANE_BATCH_SIZE]
            offsets = self._bounds[lane : lane + len(rows) + 1]
            records = self._records[offsets[0] : offsets[-1]]
            starts = offsets[:-1] - offsets[0]
            counts = (
                np.bincount((rows + starts[:, None]).ravel(), minlength=len(records))
                + records["count"]
            )
            cum_counts = sizes_to_offsets(counts)[:-1]
            records["count"], records["below"] = counts, cum_counts - np.repeat(
                cum_counts[starts], np.diff(offsets)
            )
        self._totals[: len(symbols)] += symbols.shape[1]
        self._first_count = sizes_to_offsets(self._totals)[:-1]
        self._per_count = ((1 << 20) // self._totals).astype(np.int32)
        self._symbol_of_count = None

    def keep(self, n_lanes: int) -> None:
        """Keep only the first `n_lanes` lanes active."""
        self._first_record, self._record = (
            self._first_record[:n_lanes],
            self._record[:n_lanes],
        )
        self._first_slot, self._slot = self._first_slot[:n_lanes], self._slot[:n_lanes]
        self._first_count, self._per_count = (
            self._first_count[:n_lanes],
            self._per_count[:n_lanes],
        )
        self._last, self._follower = self._last[:n_lanes], self._follower[:n_lanes]
        self._lanes = self._lanes[:n_lanes]

    def predict(self) -> None:
        """Compute the next symbol's distribution: two predictions, their weights, and the weight per order-0 count."""
        entry_1 = self._follower
        entry_2 = self._pair_followers.take(self._slot)
        self._guess_1, self._guess_2 = entry_1 >> 2, entry_2 >> 2
        agreement = (self._guess_1 == self._guess_2) * np.int16(16)
        self._situation = ((entry_1 & 3) | ((entry_2 & 3) << 2) | agreement) * np.intp(
            len(self._totals)
        ) + self._lanes
        self._weight_1, self._weight_2 = self._weights_1.take(
            self._situation
        ), self._weights_2.take(self._situation)
        # Divide the remaining probability mass by the total count, rounding down and staying within 32 bits.
        self._weight_0 = (
            (((1 << _PROBABILITY_BITS) - self._weight_1 - self._weight_2) >> 12)
            * self._per_count
        ) >> 8

    def symbol_at(self, point: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains `point`.

        Subtracts the extra weight of the two predictions, then looks up the result in the order-0 table.
        """
        if self._symbol_of_count is None:
            self._symbol_of_count = np.repeat(
                self._symbol_of_record, self._records["count"]
            )
        swapped = self._guess_2 < self._guess_1
        offset_1 = (
            point - self._start_in_order_0(self._guess_1) - self._weight_2 * swapped
        )
        offset_2 = (
            point - self._start_in_order_0(self._guess_2) - self._weight_1 * ~swapped
        )
        point -= np.minimum(np.maximum(offset_1, 0), self._weight_1) + np.minimum(
            np.maximum(offset_2, 0), self._weight_2
        )
        return self._symbol_of_count.take(
            self._first_count + (point / self._weight_0).astype(np.int32)
        )

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the symbol's interval, and update the models with the symbol."""
        hit_1 = symbol == self._guess_1
        hit_2 = symbol == self._guess_2
        new_entry = (symbol << 2) + 1
        self._records["follower"][self._record] = new_entry + hit_1
        self._pair_followers[self._slot] = new_entry + hit_2
        self._slot = self._first_slot + (
            (self._last * 633 + symbol) & (_PAIR_SLOTS - 1)
        )
        self._record = self._first_record + symbol
        record = self._records.take(self._record)
        self._last, self._follower = symbol, record["follower"].copy()

        weight_1 = self._weight_1
        weight_2 = self._weight_2
        mass_1 = weight_1 * hit_1
        mass_2 = weight_2 * hit_2
        freq = self._weight_0 * record["count"] + mass_1 + mass_2
        self._steps += 1
        if self._steps % _LEARNING_INTERVAL == 0:
            # Online expectation maximization: move each weight towards its order's share of the symbol's probability.
            scale = ((_MAX_WEIGHT << 8) / freq).astype(np.int32)
            for weights, weight, mass in (
                (self._weights_1, weight_1, mass_1),
                (self._weights_2, weight_2, mass_2),
            ):
                weights[self._situation] = weight + (
                    ((mass * scale >> 8) + _MIN_WEIGHT - weight) >> _LEARNING_SHIFT
                )
        extra_cum_freq = weight_1 * (self._guess_1 < symbol) + weight_2 * (
            self._guess_2 < symbol
        )
        return self._weight_0 * record["below"] + extra_cum_freq, freq

    def _start_in_order_0(self, symbol: np.ndarray) -> np.ndarray:
        return self._weight_0 * self._records.take(self._first_record + symbol)["below"]


def _iter_phases(
    model: _MixtureModel, sizes: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Yield (active lane count, step slice) for each phase in which the active lanes and order-0 counts are fixed.

    Lanes must be sorted by descending length. Rebuilding the order-0 cumulative counts takes a pass over every
    alphabet, so it only happens when the number of coded symbols doubles.
    """
    rebuild_steps = {0, *(2**power for power in range(6, MAX_BLOCK_IDS.bit_length()))}
    start = last_rebuild = 0
    for stop in sorted(
        stop for stop in rebuild_steps | set(sizes.tolist()) if 0 < stop <= sizes[0]
    ):
        n_active = np.count_nonzero(sizes > start)
        if start in rebuild_steps:
            model.count(symbols[:n_active, last_rebuild:start])
            last_rebuild = start
        model.keep(n_active)
        yield n_active, slice(start, stop)
        start = stop


def _serialize_blocks(
    blocks: list[np.ndarray],
    alphabets: list[np.ndarray],
    words: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Iterator[bytes]:
    """Yield each block's bytes: preamble, header, delta-encoded alphabet and range-coded stream."""
    offsets = sizes_to_offsets([len(alphabet) for alphabet in alphabets])
    all_ids = np.concatenate(alphabets)
    deltas = np.diff(all_ids, prepend=0)
    deltas[offsets[:-1]] = all_ids[offsets[:-1]]
    deltas, delta_offsets = to_varints(deltas)
    for lane, (ids, alphabet) in enumerate(zip(blocks, alphabets)):
        lane_deltas = deltas[
            delta_offsets[offsets[lane]] : delta_offsets[offsets[lane + 1]]
        ]
        lane_words = words[starts[lane] : stops[lane]]
        # Propagate carries: a word's 25th bit carries into the previous word.
        while (carries := lane_words >> _WORD_BITS).any():
            lane_words &= (1 << _WORD_BITS) - 1
            lane_words[:-1] += carries[1:]
        stream = (
            lane_words.astype(">u4")
            .view([("unused", "V1"), ("word", "V3")])["word"]
            .tobytes()
        )
        header = struct.pack(
            _HEADER,
            zlib.crc32(ids.astype("<u4")),
            len(ids),
            len(alphabet),
            len(lane_deltas),
        )
        body = header + lane_deltas.tobytes() + stream
        yield struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body


def _parse_block(block: bytes) -> tuple[int, int, int, bytes, bytes]:
    """Validate a block and return its id count, id checksum, alphabet size, alphabet deltas and range-coded stream."""
    body = block[struct.calcsize(_SEAL) :]
    if not block.startswith(struct.pack(_SEAL, _MAGIC, zlib.crc32(body))):
        raise CorruptBlockError("A block of token ids is damaged.")
    checksum, size, n_symbols, n_delta_bytes = struct.unpack_from(_HEADER, body)
    payload = body[struct.calcsize(_HEADER) :]
    return size, checksum, n_symbols, payload[:n_delta_bytes], payload[n_delta_bytes:]
