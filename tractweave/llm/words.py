"""Dictionary-encoded words and sliding word windows (n-grams) for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractweave.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)


class Words(NamedTuple):
    """The ``vocabulary`` index of every word, concatenated across texts, and the word count of each text."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_empty = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    counts = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[non_empty], minlength=len(texts)
    )
    return Words(ids[non_empty], counts, encoded.dictionary)


class WordWindows:
    """Sliding windows of ``width`` words. With ``pad``, a shorter text with any words is padded to one window."""

    def __init__(self, words: Words, width: int, pad: bool = False):
        padding = np.maximum(width - words.counts, 0) * (words.counts > 0) * pad
        self.width = width
        self.n_ids = len(words.vocabulary) + 1
        self.ids = np.insert(
            words.ids, np.repeat(np.cumsum(words.counts), padding), self.n_ids - 1
        )
        self.counts = np.maximum(words.counts + padding - width + 1, 0)
        self.starts = concat_ranges(
            lengths_to_offsets(words.counts + padding)[:-1], self.counts
        )

    def keys(self, per_text: bool) -> np.ndarray:
        """Return a collision-free integer key for each window's word sequence.

        With ``per_text``, keys are scoped to each text and increase from one text to the next.
        """
        keys = lengths_to_row_indices(self.counts) * per_text
        bound = len(self.counts) if per_text else 1
        for offset in range(self.width):
            if bound * self.n_ids >= 1 << 63:
                distinct_keys, keys = np.unique(keys, return_inverse=True)
                bound = len(distinct_keys)
            keys = keys * self.n_ids + self.ids[self.starts + offset]
            bound = bound * self.n_ids
        return keys
