"""Generalised suffix automaton: the minimal automaton that recognises every substring of a set of sequences.

Built online as in Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
It has at most two states per token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches a token stream against the windows of the indexed sequences.

    The windows of `sequences[i]` are its n-grams of `window_sizes[i]` tokens.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        # For each state, the windows that are suffixes of its substrings, as (size, sequence ids) sorted by size.
        self._windows: list[tuple[tuple[int, tuple[int, ...]], ...]] = [()] * len(
            self._link
        )
        windows_by_state = self._windows_by_state(sequences, window_sizes)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            state_windows = sorted(
                (size, tuple(ids))
                for size, ids in windows_by_state.get(state, {}).items()
            )
            self._windows[state] = self._windows[self._link[state]] + tuple(
                state_windows
            )

    def matches(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, int, tuple[int, ...]]]:
        """Yield (end offset, window size, longest match ending there, sequence ids) for each window occurrence."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        windows = self._windows
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(token, _ROOT)
            match_length = 0 if state == _ROOT else match_length + 1
            for size, sequence_ids in windows[state]:
                if size <= match_length:
                    yield end, size, match_length, sequence_ids

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._solid_move(last_state, token)
        new_state = self._add_state({}, _ROOT, self._length[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_move(state, token)
        return new_state

    def _solid_move(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1

    def _windows_by_state(
        self, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> dict[int, dict[int, set[int]]]:
        windows: dict[int, dict[int, set[int]]] = {}
        for sequence_id, (sequence, size) in enumerate(
            zip(sequences, window_sizes, strict=True)
        ):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._moves[state][token]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if end >= size:
                    windows.setdefault(state, {}).setdefault(size, set()).add(
                        sequence_id
                    )
        return windows
