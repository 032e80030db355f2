"""Byte-pair encoding (BPE) as a finite-state transducer, and UTF-8 decoding as a state machine.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This yields a
nondeterministic transducer that tracks candidate tokenizations and prunes each at its first invalid
pair. It is determinized by subset construction with delayed output: a state is the set of remaining
candidates, and a token is emitted once all of them agree on it. The vocabulary bounds this delay.
The full automaton would be huge, so arcs are built lazily on first use.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Mapping
from functools import lru_cache
from math import inf

# A candidate tokenization: completed tokens not yet emitted, and the bytes of the partial token.
Guess = tuple[tuple[bytes, ...], bytes]


class _State(dict):
    """Maps a byte to the emitted ids and the next state. ``final`` is emitted at end of input."""

    __slots__ = ("final", "guesses")


class MergeTransducer:
    """Encodes bytes to token ids, packed as little-endian unsigned 32-bit integers.

    Args:
        ranks: The rank of each token, which is also its id. Must include every single byte.
        max_states: State cache limit. When exceeded, all states are evicted and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 120_000):
        self._ranks = ranks
        self._max_states = max_states
        self._prefixes = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._may_follow = lru_cache(max_states)(self._stay_apart)
        self._states: dict[tuple[Guess, ...], _State] = {}
        self._start = self._state((((), b""),))

    def encode(self, data: bytes) -> bytes:
        state, ids = self._start, bytearray()
        for byte in data:
            emitted, state = state.get(byte) or self._add_arc(state, byte)
            ids += emitted
        return bytes(ids + state.final)

    def longest_lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any cached state."""
        return max(
            sum(map(len, pending)) + len(partial)
            for (pending, partial), *_ in self._states
        )

    def _add_arc(self, state: _State, byte: int) -> tuple[bytes, _State]:
        candidates, symbol = [], bytes([byte])
        for pending, partial in state.guesses:
            partial += symbol
            if partial in self._prefixes:
                candidates.append((pending, partial))
            if partial in self._ranks and self._may_follow(*pending[-1:], partial):
                candidates.append(((*pending, partial), b""))
        common_prefix = []
        for tokens in zip(*(pending for pending, _ in candidates)):
            if tokens.count(tokens[0]) < len(tokens):
                break
            common_prefix.append(tokens[0])
        target = self._state(
            tuple(
                (pending[len(common_prefix) :], partial)
                for pending, partial in candidates
            )
        )
        state[byte] = arc = self._pack(common_prefix), target
        return arc

    def _state(self, candidates: tuple[Guess, ...]) -> _State:
        state = self._states.get(candidates)
        if state is None:
            if len(self._states) >= self._max_states:
                for evicted in (self._start, *self._states.values()):
                    evicted.clear()
                self._states.clear()
            state = self._states[candidates] = _State()
            state.guesses = candidates
            state.final = self._pack(
                next(pending for pending, partial in candidates if not partial)
            )
        return state

    def _pack(self, tokens: Iterable[bytes]) -> bytes:
        ids = [self._ranks[token] for token in tokens]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stay_apart(self, *tokens: bytes) -> bool:
        """Check whether merging these tokens' bytes, lowest rank first, reproduces the tokens."""
        get_rank = self._ranks.get
        joined = b"".join(tokens)
        parts = [joined[i : i + 1] for i in range(len(joined))]
        pair_ranks = [
            get_rank(left + right, inf) for left, right in zip(parts, parts[1:])
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return tuple(parts) == tokens


def _next_utf8_state(remaining: int, byte: int) -> int:
    """Return the number of UTF-8 continuation bytes still expected after consuming ``byte``."""
    if 0x80 <= byte < 0xC0:
        return max(remaining - 1, 0)
    return (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte < 0xF5 else 0


class Utf8StreamDecoder:
    """Incrementally decodes byte chunks, buffering a partial character until it is complete.

    Invalid UTF-8 is replaced with U+FFFD, exactly as when decoding the whole input at once.
    """

    _LONGEST_CHARACTER = 4

    def __init__(self):
        self._missing = 0
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        remaining = self._missing
        n_buffered = len(self._held)
        # The state depends only on the last character, so only the chunk's tail needs scanning.
        for byte in chunk[-self._LONGEST_CHARACTER :]:
            remaining = _next_utf8_state(remaining, byte)
            n_buffered = 0 if not remaining else 1 if byte >= 0xC0 else n_buffered + 1
        data = self._held + chunk
        n_complete = len(data) - n_buffered
        self._missing, self._held = remaining, data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        buffered, self._missing, self._held = self._held, 0, b""
        return buffered.decode(errors="replace")
