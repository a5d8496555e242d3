"""A Shift-And automaton that matches many glob patterns at once (Baeza-Yates and Gonnet, 1992).

Each pattern compiles to a sequence of states, one bit each, and the sequences are packed into 64-bit words.
Each step advances all active states and retains those where a ``*`` self-loop consumes the symbol:

    state = (state << 1) & enters[symbol]  |  state & stays[symbol]
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tractweave.llm.arrays import flatten_bytes

# Terminates each field of an input. This byte never occurs in UTF-8, and no wildcard matches it.
FIELD_END = 0xFF

_ANY_BYTE = frozenset(range(FIELD_END))
_CONTINUATION = frozenset(range(0x80, 0xC0))
_GLOB_ITEM = re.compile(r"\[(!?)([^\]]+)\]|\\?(.)", re.DOTALL)
_STATE_WORDS = 1 << 15


def escape(literal: str) -> str:
    return re.sub(r"[*?\[\\]", r"\\\g<0>", literal)


class WildcardAutomaton:
    """Multi-pattern matcher with one glob per field in each pattern.

    Globs support ``*``, ``?``, ASCII character classes such as ``[a-f]`` or ``[!/]``, and ``\\`` escapes.
    """

    def __init__(self, patterns: Sequence[Sequence[str]]):
        compiled_patterns = [_compile_pattern(globs) for globs in patterns]
        self.last_bits = (
            np.cumsum([len(states) for states in compiled_patterns], dtype=np.int64) - 1
        )
        self.n_words = int(self.last_bits.max(initial=0)) // 64 + 1
        self.enters, self.stays = np.zeros((2, 256, self.n_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, self.n_words), np.uint64)
        bit = 0
        for states in compiled_patterns:
            for position, (entry_bytes, loop_bytes) in enumerate(states):
                word, mask = bit // 64, np.uint64(1 << bit % 64)
                self.enters[list(entry_bytes), word] |= mask
                self.stays[list(loop_bytes), word] |= mask
                self.initial[word] |= mask * (position == 0)
                self.accepting[word] |= mask * (position == len(states) - 1)
                bit += 1

    def first_match(self, inputs: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each input, or -1 if none does."""
        data, offsets = flatten_bytes(inputs)
        lengths = np.diff(offsets)
        matches = np.full(len(inputs), -1, np.int32)
        longest_first = np.argsort(-lengths)
        batch_size = _STATE_WORDS // self.n_words + 1
        for start in range(0, len(inputs), batch_size):
            batch = longest_first[start : start + batch_size]
            accepted = self._run(data, offsets[batch], lengths[batch]) & self.accepting
            bits = np.unpackbits(
                accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
            )
            matches[batch] = np.where(
                accepted.any(axis=1),
                np.searchsorted(self.last_bits, bits.argmax(axis=1)),
                -1,
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final states. Inputs must be sorted longest first, so the unfinished ones always form a prefix."""
        states = np.tile(self.initial, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbols = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.stays[symbols]
            state |= shifted & self.enters[symbols]
        return states


def _compile_pattern(
    globs: Sequence[str],
) -> list[tuple[frozenset[int], frozenset[int]]]:
    """Compile a pattern into states, each a pair of its incoming transition bytes and its self-loop bytes."""
    empty: frozenset[int] = frozenset()
    states = [(empty, empty)]
    for glob in globs:
        for token in _GLOB_ITEM.finditer(glob):
            negated, members, literal = token.groups()
            if token[0] == "*":
                states[-1] = states[-1][0], _ANY_BYTE
            elif token[0] == "?" or negated:
                states.append(
                    (
                        _ANY_BYTE
                        - _CONTINUATION
                        - _parse_character_class(members or ""),
                        _CONTINUATION,
                    )
                )
            elif members:
                states.append((_parse_character_class(members), empty))
            else:
                states.extend((frozenset([byte]), empty) for byte in literal.encode())
        states.append((frozenset([FIELD_END]), empty))
    return states


def _parse_character_class(members: str) -> frozenset[int]:
    if not members.isascii():
        raise ValueError(f"A set can only list ASCII characters: [{members}]")
    ranges = re.findall(r"(.)(?:-(.))?", members, re.DOTALL)
    return frozenset(
        code for low, high in ranges for code in range(ord(low), ord(high or low) + 1)
    )
