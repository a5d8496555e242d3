"""Exact Jaccard comparison of texts within a single task.

A task receives ``seats``, a table of tile assignments: texts with their ``tile``, ``label`` and shingle set
``size``. Within each tile, the probe side (``is_visitor``) is compared with the build side (``is_resident``).
A text can be on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractweave.llm.arrays import lengths_to_offsets, lengths_to_row_indices, runs
from tractweave.llm.jaccard.segments import Similarity
from tractweave.llm.words import WordWindows, split_words
from tractweave.llm.worker_memory import returning_memory


@returning_memory
def merged_labels(seats: pa.Table, similarity: Similarity) -> pa.Table:
    """Return ``src`` to ``dst`` mappings that give each connected component the label of its most central text.

    Texts that are already in the same component are not compared.
    """
    label_pairs = []
    for tile in _iter_tiles(seats, similarity):
        _, first_idx, inverse = np.unique(
            tile.labels, return_index=True, return_inverse=True
        )
        component = first_idx[inverse]
        is_pending = tile.is_resident.copy()
        for probe_idx in np.flatnonzero(tile.is_visitor):
            is_pending[probe_idx] = False
            matches, _ = tile.partners(
                probe_idx, is_pending & (component != component[probe_idx])
            )
            if len(matches):
                to_merge = component[np.append(matches, probe_idx)]
                component[np.isin(component, to_merge)] = to_merge.min()
        label_pairs.append((tile.labels, tile.labels[component]))
    src, dst = np.concatenate(label_pairs, axis=1)
    return pa.table({"src": src, "dst": dst}).filter(src != dst)


@returning_memory
def all_links(seats: pa.Table, similarity: Similarity) -> pa.Table:
    """Return every pair of labels whose texts match, with the lower label as ``src``, and their ``similarity``."""
    edges = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for tile in _iter_tiles(seats, similarity):
        for probe_idx in np.flatnonzero(tile.is_visitor):
            label = tile.labels[probe_idx]
            matches, scores = tile.partners(
                probe_idx, tile.is_resident & (tile.labels != label)
            )
            edges.append(
                (
                    np.minimum(label, tile.labels[matches]),
                    np.maximum(label, tile.labels[matches]),
                    scores,
                )
            )
    return pa.table(
        dict(zip(("src", "dst", "similarity"), map(np.concatenate, zip(*edges))))
    )


@dataclass(frozen=True)
class _Tile:
    percent: int
    sets: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    is_visitor: np.ndarray
    is_resident: np.ndarray

    def partners(
        self, text_idx: int, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the texts in ``candidate_mask`` that match ``text_idx``."""
        candidates = np.flatnonzero(candidate_mask)
        intersection = np.bitwise_count(
            self.sets[candidates] & self.sets[text_idx]
        ).sum(axis=1, dtype=np.int64)
        union = self.sizes[candidates] + self.sizes[text_idx] - intersection
        is_match = 100 * intersection >= self.percent * union
        return candidates[is_match], intersection[is_match] / union[is_match]


def _iter_tiles(seats: pa.Table, similarity: Similarity) -> Iterator[_Tile]:
    seats = seats.sort_by([(name, "ascending") for name in ("tile", "rank", "node")])
    windows = WordWindows(
        split_words(pc.ascii_lower(seats["text"].combine_chunks())),
        similarity.width,
        pad=True,
    )
    shingles = windows.keys(per_text=False)
    offsets = lengths_to_offsets(windows.counts)
    columns = [
        seats[name].to_numpy()
        for name in ("label", "size", "is_visitor", "is_resident")
    ]
    for start, length in zip(*runs(seats["tile"].to_numpy())):
        tile_slice = slice(start, start + length)
        bitsets = _build_bitsets(
            shingles[offsets[tile_slice.start] : offsets[tile_slice.stop]],
            windows.counts[tile_slice],
        )
        yield _Tile(
            similarity.percent, bitsets, *(column[tile_slice] for column in columns)
        )


def _build_bitsets(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one bitset per text over the shingles that occur more than once."""
    _, inverse, occurrences = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_repeated = occurrences > 1
    bit_idx = (np.cumsum(is_repeated) - 1)[inverse[is_repeated[inverse]]]
    text_idx = lengths_to_row_indices(counts)[is_repeated[inverse]]
    bitsets = np.zeros((len(counts), is_repeated.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets.ravel(),
        text_idx * bitsets.shape[1] + bit_idx // 64,
        1 << (bit_idx % 64).astype(np.uint64),
    )
    return bitsets
