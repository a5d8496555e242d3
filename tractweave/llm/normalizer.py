"""SentencePiece text normalization that tracks the source offset of every output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tractweave.llm.arrays import concat_ranges

SPACE = ord(" ")
WORD_MARK = "\u2581"

# Protobuf field numbers in a SentencePiece model file.
TRAINER_SPEC, NORMALIZER_SPEC = 2, 3
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]


def parse_submessage(message: bytes, wanted: int) -> dict[int, int | bytes]:
    """Parse the nested message in field ``wanted``. If it occurs more than once, later values override earlier ones."""
    return dict(
        iter_protobuf_fields(
            b"".join(
                value
                for number, value in iter_protobuf_fields(message)
                if number == wanted
            )
        )
    )


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, then their null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.values = units & 0x7FFFFFFF
        self.jumps = (units >> 10) << ((units & 0x200) >> 6)
        self.ends_key = units & 0x100 > 0
        self.replacements = np.frombuffer(compiled[4 + trie_bytes :], np.uint8)
        self.terminators = np.flatnonzero(self.replacements == 0)

    def rewrite(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply longest-prefix replacements.

        Returns the rewritten bytes, the source offset of each byte, and the source offsets of deleted matches.
        """
        offsets = np.arange(len(data), dtype=np.int32)
        offsets[data & 0xC0 == 0x80] = 0
        starts, lengths, replacement_offsets = self._matches(data)
        if not len(starts):
            return data, np.maximum.accumulate(offsets), starts
        tail_indices = concat_ranges(starts + 1, lengths - 1)
        copy_from = np.arange(len(data))
        n_written = np.ones(len(data), np.int64)
        offsets[tail_indices] = n_written[tail_indices] = 0
        copy_from[starts] = len(data) + replacement_offsets
        n_written[starts] = (
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets
        )
        gather_indices = concat_ranges(copy_from, n_written)
        replacement_bytes = self.replacements.take(
            gather_indices - len(data), mode="clip"
        )
        text = np.where(
            gather_indices < len(data),
            data.take(gather_indices, mode="clip"),
            replacement_bytes,
        )
        return (
            text,
            np.repeat(np.maximum.accumulate(offsets), n_written),
            starts[n_written[starts] == 0],
        )

    def _matches(self, data: np.ndarray) -> np.ndarray:
        """Return the start, length and replacement offset of each match.

        The trie traversal is vectorized over all character positions.
        """
        if not len(self.labels):
            return np.empty((3, 0), np.int64)
        lengths, replacement_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self.jumps[0])
        depth = 0
        while len(starts):
            byte = data.take(starts + depth, mode="clip")
            is_active = (
                (self.labels[nodes ^ byte] == byte)
                & (starts + depth < len(data))
                & (byte > 0)
            )
            starts = starts[is_active]
            children = (nodes ^ byte)[is_active]
            depth = depth + 1
            nodes = children ^ self.jumps[children]
            is_match = self.ends_key[children]
            lengths[starts[is_match]], replacement_offsets[starts[is_match]] = (
                depth,
                self.values[nodes[is_match]],
            )
        match_starts, last_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= last_end:
                match_starts.append(start)
                last_end = start + lengths[start]
        return np.array(
            [match_starts, lengths[match_starts], replacement_offsets[match_starts]],
            np.int64,
        )


@dataclass(frozen=True)
class Normalizer:
    characters: CharacterMap
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def of_model(cls, model: bytes) -> "Normalizer":
        spec = parse_submessage(model, NORMALIZER_SPEC)
        characters = CharacterMap(spec.get(_CHARACTER_MAP, b""))
        return cls(
            characters,
            bool(spec.get(_DUMMY_PREFIX, 1)),
            bool(spec.get(_SQUEEZE_SPACES, 1)),
        )

    def align(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized bytes and their source offsets, including a final end offset.

        Word boundary markers are represented as spaces.
        """
        text, offsets, deleted_offsets = self.characters.rewrite(data)
        if self.squeeze_spaces:
            is_space = text == SPACE
            keep_mask = ~(is_space & np.append(True, is_space[:-1]))
            text = text[keep_mask]
            offsets = offsets[keep_mask]
        offsets = np.append(offsets, np.int32(len(data)))
        if self.dummy_prefix and len(data):
            text = np.append(np.uint8(SPACE), text)
            offsets = np.insert(offsets, 0, deleted_offsets.min(initial=offsets[0]))
        if (marker := WORD_MARK.encode()) in text.tobytes():
            marker_starts = np.flatnonzero(
                (text[:-2] == marker[0])
                & (text[1:-1] == marker[1])
                & (text[2:] == marker[2])
            )
            text = text.copy()
            continuation_indices = np.append(marker_starts + 1, marker_starts + 2)
            text[marker_starts] = SPACE
            text = np.delete(text, continuation_indices)
            offsets = np.delete(offsets, continuation_indices)
        length = len(text.tobytes().rstrip(b" ")) if self.squeeze_spaces else len(text)
        return text[:length], offsets[: length + 1]
