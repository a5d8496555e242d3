"""Per-task cache of tokenized words. Subword merging is slow, and most words in a corpus are repeats."""

import os
from abc import ABC, abstractmethod
from itertools import repeat
from pathlib import Path

import numpy as np

from tractweave.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges

MAX_CACHED_IDS = 2_500_000


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache(ABC):
    """Cache of token ids per word, for text split at boundaries that no token can span.

    ``widths`` holds the byte length of each token, which is used to find where each word's ids end.
    """

    def __init__(self, widths: np.ndarray):
        self.widths = widths
        self.clear()

    @abstractmethod
    def encode_words(self, words: list[bytes]) -> np.ndarray:
        """Return the concatenated token ids of all the words."""

    def clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ids, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def lookup(
        self, data: np.ndarray, is_word_start: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts starting at ``offsets`` in ``data``, and each text's offset into them."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        slots = self._find(words.dictionary.to_numpy(zero_copy_only=False))[
            words.indices.to_numpy()
        ]
        starts = self.offsets[slots]
        counts = self.offsets[slots + 1] - starts
        return (
            self.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)],
        )

    def _find(self, words: np.ndarray) -> np.ndarray:
        if len(self.ids) > MAX_CACHED_IDS:
            self.clear()
        slots = np.fromiter(
            map(self.slots.get, words.tolist(), repeat(-1)), np.int64, len(words)
        )
        if uncached := words[slots < 0].tolist():
            ids = self.encode_words(uncached)
            ends = np.searchsorted(
                lengths_to_offsets(self.widths[ids]),
                np.cumsum(list(map(len, uncached))),
            )
            slots[slots < 0] = new_slots = np.arange(len(uncached)) + len(self.slots)
            self.slots.update(zip(uncached, new_slots.tolist()))
            self.offsets = np.append(self.offsets, len(self.ids) + ends)
            self.ids = np.append(self.ids, ids)
        return slots
