"""Linear-time byte-pair encoding (BPE) without a merge loop (based on van Antwerpen and Neubeck, 2024).

A token sequence is a text's BPE encoding if and only if every adjacent pair is *compatible*:
encoding their concatenation yields the same two tokens. Each prefix of a text therefore has exactly
one valid last token: the one that ends there and is compatible with the last token of the preceding
prefix. An Aho-Corasick automaton finds the tokens ending at each byte, the compatible one is stored
in a dynamic programming table, and the encoding is recovered by backtracking through the table.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

NO_TOKEN = -1

# Segments up to this many bytes are vectorized, one byte per step. The rare longer ones are encoded individually.
LOCKSTEP_BYTES = 96

CACHE_BITS = 20


class MergeVocabulary:
    """Vocabulary of a BPE model that merges adjacent symbols by the rank of their concatenation, leftmost first.

    ``ids`` and ``ranks`` describe the regular tokens; ``byte_ids`` are the 256 byte-fallback tokens
    for unknown characters. All ids are below ``n_ids``, which serves as the start-of-sequence sentinel.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, float],
        byte_ids: Sequence[int],
        n_ids: int,
    ):
        self.ranks = dict(ranks)
        self.byte_ids = np.array(byte_ids, np.int32)
        self.start = n_ids
        self.histories = {
            ids[text]: history for text in ids if (history := self._history(text))
        }
        tokens = {
            text.encode(): token
            for text, token in ids.items()
            if token in self.histories
        }

        def find_longest_suffix(text: bytes) -> int:
            return next(
                (
                    tokens[text[pos:]]
                    for pos in range(len(text))
                    if text[pos:] in tokens
                ),
                NO_TOKEN,
            )

        # The automaton has one state per token prefix. Suffix links chain its matches from longest to shortest.
        self.prefixes = sorted(
            {text[:stop] for text in tokens for stop in range(len(text) + 1)}
        )
        self.states = {prefix: state for state, prefix in enumerate(self.prefixes)}
        self.longest_match = np.array(
            [find_longest_suffix(prefix) for prefix in self.prefixes]
        )
        self.shorter_match = np.full(n_ids, NO_TOKEN)
        self.sizes = np.ones(n_ids, np.int64)
        self.shorter_match[list(tokens.values())] = [
            find_longest_suffix(text[1:]) for text in tokens
        ]
        self.sizes[list(tokens.values())] = [len(text) for text in tokens]

    def advance(self, state: int, byte: int) -> int:
        """Return the next automaton state: the longest suffix of the input so far that is a token prefix."""
        text = self.prefixes[state] + bytes((byte,))
        while text not in self.states:
            text = text[1:]
        return self.states[text]

    def compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority."""
        if left not in self.histories:
            return True
        left_history = iter(self.histories[left])
        right_history = iter(self.histories[right])
        (left_rank, _, tail), (right_rank, head, _) = next(left_history), next(
            right_history
        )
        while True:
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, head, _ = next(right_history)
            elif left_rank < math.inf:
                left_rank, _, tail = next(left_history)
            else:
                return True

    def _history(self, text: str) -> list[tuple[float, str, str]] | None:
        """Return (next merge rank, first symbol, last symbol) per merge step, or None if the token is unreachable."""
        symbols, history = list(text), []
        while len(symbols) > 1:
            rank, pos = min(
                (self.ranks.get(a + b, math.inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == math.inf:
                return None
            history.append((rank, symbols[0], symbols[-1]))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*history, (math.inf, text, text)]


class PrefixTableEncoder:
    """BPE encoder that memoizes state transitions and compatibility checks in fixed-size caches."""

    def __init__(self, vocabulary: MergeVocabulary):
        self.vocabulary = vocabulary
        self.advance = _CachedFunction(vocabulary.advance)
        self.compatible = _CachedFunction(vocabulary.compatible)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the non-empty UTF-8 segments between ``offsets``, and per-segment id offsets."""
        last_token = self.vocabulary.byte_ids[data]
        is_token_end = np.zeros(len(data), bool)
        starts, stops = offsets[:-1], offsets[1:]
        is_short = stops - starts <= LOCKSTEP_BYTES
        self._fill_together(data, starts[is_short], stops[is_short], last_token)
        self._trace_together(
            starts[is_short], stops[is_short], last_token, is_token_end
        )
        for segment in map(slice, starts[~is_short], stops[~is_short]):
            self._fill_and_trace_one(
                data[segment], last_token[segment], is_token_end[segment]
            )
        ends = np.flatnonzero(is_token_end)
        return last_token[ends], np.searchsorted(ends, offsets)

    def _fill_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        last_token: np.ndarray,
    ) -> None:
        vocabulary = self.vocabulary
        lengths = (stops - starts).astype(np.int16)
        starts_by_length = starts[np.argsort(-lengths, kind="stable")]
        states = np.zeros(len(starts), np.int64)
        for step, n_active in enumerate(
            len(starts) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            pos = starts_by_length[:n_active] + step
            states = self.advance.of_all(states[:n_active], data[pos])
            token = vocabulary.longest_match[states]
            pending = np.flatnonzero(token != NO_TOKEN)
            while pending.size:
                pos, token = pos[pending], token[pending]
                last_token[pos] = token
                size = vocabulary.sizes[token]
                prev_token = np.where(
                    size > step, vocabulary.start, last_token[pos - size]
                )
                pending = np.flatnonzero(self.compatible.of_all(prev_token, token) == 0)
                token = vocabulary.shorter_match[token]

    def _trace_together(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        last_token: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        pos = stops - 1
        while pos.size:
            ends[pos] = True
            pos = pos - self.vocabulary.sizes[last_token[pos]]
            pending = np.flatnonzero(pos >= starts)
            pos, starts = pos[pending], starts[pending]

    def _fill_and_trace_one(
        self, data: np.ndarray, last_token: np.ndarray, ends: np.ndarray
    ) -> None:
        vocabulary = self.vocabulary
        advance = self.advance.of_one
        compatible = self.compatible.of_one
        longest = vocabulary.longest_match.data
        shorter = vocabulary.shorter_match.data
        sizes = vocabulary.sizes.data
        table, state = last_token.data, 0
        for pos, byte in enumerate(data.data):
            state = advance(state, byte)
            if (token := longest[state]) != NO_TOKEN:
                while sizes[token] <= pos and not compatible(
                    table[pos - sizes[token]], token
                ):
                    token = shorter[token]
                table[pos] = token
        pos = len(data) - 1
        while pos >= 0:
            ends[pos] = True
            pos -= sizes[table[pos]]


class _CachedFunction:
    """Bounded memoization for a function of two integers below 2**31, with scalar and vectorized lookups."""

    def __init__(self, function: Callable[[int, int], int]):
        self.function = function
        self.of_one = lru_cache(maxsize=1 << 16)(function)
        self.keys = np.full(1 << CACHE_BITS, -1)
        self.values = np.zeros(1 << CACHE_BITS, np.int32)

    def of_all(self, first_args: np.ndarray, second_args: np.ndarray) -> np.ndarray:
        keys = first_args.astype(np.int64) << 32 | second_args
        slots = self._slots(keys)
        values = self.values[slots]
        misses = np.flatnonzero(self.keys[slots] != keys)
        if misses.size:
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_values = np.array(
                [self.function(*divmod(key, 1 << 32)) for key in new_keys.tolist()],
                np.int32,
            )
            values[misses] = new_values[inverse]
            new_slots, first_indices = np.unique(
                self._slots(new_keys), return_index=True
            )
            self.keys[new_slots], self.values[new_slots] = (
                new_keys[first_indices],
                new_values[first_indices],
            )
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        """Map keys to cache slots with Fibonacci hashing: the top bits of key * (2**64 / golden ratio)."""
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - CACHE_BITS)
        ).view(np.int64)
