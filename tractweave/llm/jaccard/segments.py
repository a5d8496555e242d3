"""Shingle hashing, size bands and per-segment signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tractweave.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    runs,
    iter_row_slices,
)
from tractweave.llm.words import WordWindows, split_words


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two sets of ``width``-word shingles match if their Jaccard similarity is at least ``percent``."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "Expected a percentage from 1 to 100 and at least one word per shingle"
            )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> shift) * np.uint64(factor)
    return (mixed ^ mixed >> 31).view(np.int64)


def pack_by_destination(
    name: str, destinations: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack values into one row of arrays per destination, avoiding the overhead of a Spark row per signature."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts, lengths = runs(destinations[order])
    list_columns = {
        column: to_list_array(values[order], lengths_to_offsets(lengths))
        for column, values in columns.items()
    }
    return {name: pa.array(destinations[order[starts]], pa.int64()), **list_columns}


class Segments:
    """The shingle sets of a batch of texts, hash-partitioned into segments.

    Band ``b`` covers the set sizes with bit length ``b``. A text has an *entry* in its own band and in every
    higher band that could contain a match, along with its ``max_difference`` from a match in that band. A band
    has 25% more segments than the maximum difference between its sets, so frequent segments can be skipped.
    A *slot* is one segment of one entry. Its signature is the sum of its shingle hashes, so deleting a shingle
    is a subtraction.
    """

    def __init__(self, texts: pa.Array, similarity: Similarity):
        chunks = [
            _hash_shingles(texts[row_slice], similarity.width)
            for row_slice in iter_row_slices(texts)
        ]
        hashes, self.sizes = (np.concatenate(column) for column in zip(*chunks))
        min_band = _size_band(self.sizes)
        max_band = _size_band(similarity.largest_partner(self.sizes))
        n_entries = (max_band - min_band + 1) * (self.sizes > 0)

        self.text_of_entry = lengths_to_row_indices(n_entries)
        band = concat_ranges(min_band, n_entries)
        size = self.sizes[self.text_of_entry]
        band_max_size = (1 << band) - 1
        self.max_difference = similarity.max_difference(
            size, np.minimum(similarity.largest_partner(size), band_max_size)
        )
        self.n_slots = (
            similarity.max_difference(band_max_size, band_max_size) * 5 // 4 + 8
        )
        self.entry_of_slot = lengths_to_row_indices(self.n_slots)

        self.shingles = hashes[
            concat_ranges(lengths_to_offsets(self.sizes)[self.text_of_entry], size)
        ]
        segment = (self.shingles & 0x7FFFFFFF) * np.repeat(self.n_slots, size) >> 31
        self.slot_of_shingle = (
            np.repeat(lengths_to_offsets(self.n_slots)[:-1], size) + segment
        )
        self.fill = np.bincount(self.slot_of_shingle, minlength=len(self.entry_of_slot))
        self.signatures = splitmix64_mix(band)[self.entry_of_slot]
        np.add.at(self.signatures, self.slot_of_shingle, self.shingles)

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its slot with that shingle removed."""
        return self.signatures[self.slot_of_shingle] - self.shingles


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, concatenated in text order, and the count per text."""
    words = split_words(pc.ascii_lower(texts))
    windows = WordWindows(words, width, pad=True)
    keys = windows.keys(per_text=True)
    order = np.argsort(keys)
    distinct_idx = order[runs(keys[order])[0]]

    vocabulary_bytes = [
        *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        b"",
    ]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    )[windows.ids]
    starts = windows.starts[distinct_idx]
    hashes = np.zeros(len(distinct_idx), np.uint64)
    for offset in range(width):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[starts + offset]
    return splitmix64_mix(hashes), np.bincount(
        lengths_to_row_indices(windows.counts)[distinct_idx], minlength=len(texts)
    )
