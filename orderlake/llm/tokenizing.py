"""Token ids of whole texts from a `tokenizers` file, with each distinct word encoded only once where that is exact."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from orderlake.llm.arrays import (
    sizes_to_offsets,
    unflatten_strings,
    flatten_strings,
    concat_ranges,
)
from orderlake.llm.words import hash_words

# A remembered piece is known by its hash, and its ids lie in a pool. When that is full, all is forgotten.
_CACHE_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
)
_POOL_IDS = 2**23
# The table of pieces starts small, and grows to keep a slot for every two ids in the pool.
_FIRST_SLOTS, _MOST_SLOTS = 2**10, 2**22
_PIECES_PER_STRING = 32
_BLANKS, _CLOSING_MARKS = b" \n", b".,;:!?)*%&$#"


class TextEncoder:
    """Gives the ids that `Tokenizer.encode(text, add_special_tokens=False)` gives, never truncated or padded.

    A plain byte-level tokenizer always ends a token where white space begins, and between a letter and a closing
    mark. Texts are cut there, and the ids of the pieces are remembered. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = np.zeros(_FIRST_SLOTS, _CACHE_ENTRY_DTYPE)
        self._pool = np.empty(_POOL_IDS, np.int32)
        self._pool_used = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none for a null one."""
        if not self._can_cut:
            encodings = (
                self._tokenizer.encode(text or "", add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )
        data, text_bounds = flatten_strings(texts)
        if self._pool_used + len(data) > len(self._pool):
            self._known[:], self._pool, self._pool_used = (
                0,
                np.empty(max(_POOL_IDS, len(data)), np.int32),
                0,
            )
        cuts = _find_split_offsets(data, text_bounds)
        found = self._look_up(unflatten_strings(data, cuts))
        bounds = sizes_to_offsets(found["size"])[np.searchsorted(cuts, text_bounds)]
        return pa.ListArray.from_arrays(
            bounds, self._pool.take(concat_ranges(found["start"], found["size"]))
        )

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Where the pool has the ids of each piece. Unknown ones are encoded, and take over their slots."""
        hashes = hash_words(pieces)
        found = self._known.take(self._slots(hashes))
        unknown = np.flatnonzero(found["hash"] != hashes)
        new_hashes, firsts, places = np.unique(
            hashes[unknown], return_index=True, return_inverse=True
        )
        ids, bounds = self._encode_pieces(pieces.take(unknown[firsts]))
        new = np.rec.fromarrays(
            [new_hashes, self._pool_used + bounds[:-1], np.diff(bounds)],
            _CACHE_ENTRY_DTYPE,
        )
        self._pool[self._pool_used : self._pool_used + len(ids)] = ids
        self._pool_used += len(ids)
        self._grow_table()
        self._known[self._slots(new_hashes)], found[unknown] = new, new[places]
        return found

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self._known).bit_length())).view(np.int64)

    def _grow_table(self) -> None:
        slots = min(1 << (self._pool_used // 2).bit_length(), _MOST_SLOTS)
        if slots > len(self._known):
            pieces = self._known.compress(self._known["size"] > 0)
            self._known = np.zeros(slots, _CACHE_ENTRY_DTYPE)
            self._known[self._slots(pieces["hash"])] = pieces

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Every string costs the tokenizer a toll, so pieces are joined wherever it would cut them apart again."""
        data, bounds = flatten_strings(pieces)
        apart = ~np.isin(bounds, _find_split_offsets(data, []))
        apart[::_PIECES_PER_STRING] = True
        strings = (
            unflatten_strings(data, bounds[apart]).cast(pa.large_string()).to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """How much text each id of a byte-level tokenizer stands for. Its vocabulary writes a byte as one character."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    cut_before = set(_BLANKS + _CLOSING_MARKS)
    added_tokens_stay_whole = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or cut_before & set(token["content"].encode())
        for token in settings.get("added_tokens", ())
    )
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (splitter["add_prefix_space"] or settings.get("normalizer"))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and added_tokens_stay_whole
    )


def _find_split_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """The bounds of the pieces. Leaving a cut out is always safe."""
    raw = data.tobytes()

    def among(members: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(code in members for code in range(256))), bool
        )

    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = among(_BLANKS)[1:] & (data[:-1] > ord(" "))
    # The character before must not be white space beyond ASCII, all of which starts with one of these bytes.
    cuts[2:-1] &= data[:-2] != 0xC2
    cuts[3:-1] &= ~among(b"\xe1\xe2\xe3")[:-3]
    cuts[1:-1] |= (
        among(_CLOSING_MARKS)[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)
