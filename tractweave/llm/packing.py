"""Pack documents into training sequences of several context lengths.

Each document is assigned to the shortest tier that fits it, so short texts avoid the attention cost of long
contexts. Tiers are packed from longest to shortest, and gaps in their windows are filled from the shorter
tiers. Windows of the same length and similar attention cost are then grouped into training steps.

The chunks of all documents are hash-partitioned into evenly sized, bounded shards that are packed independently.
Shard assignment depends only on row content, so task retries and repartitioning give the same result.
The exception is when the rows of a single id would overflow a shard: chunks are then sharded by input position.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tractweave.llm.byte_bpe import tokenize_into_chunks
from tractweave.llm.columns import with_serial_id
from tractweave.llm.worker_memory import returning_memory

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "context_length long, step_id long, device long, ids binary"
)
# Minimum row size for shard sizing, since even an empty text takes up space.
_MIN_ROW_BYTES = 16
# Each tokenization task starts with a cold word cache, so small partitions are coalesced up to about this size.
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class PackingLayout:
    """Packing settings.

    ``tiers`` lists the context lengths, longest first. Each device processes ``tiers[0]`` tokens per step.
    """

    tiers: tuple[int, ...] = (2048, 1024, 512, 256)
    devices: int = 8
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if list(self.tiers) != sorted(set(self.tiers), reverse=True) or any(
            self.tiers[0] % n for n in self.tiers
        ):
            raise ValueError("Tiers must descend, and each must divide the first")

    def windows_per_step(self, size: int) -> int:
        return self.devices * self.tiers[0] // size


class Piece(NamedTuple):
    """A slice of ``length`` tokens from a chunk, starting at offset ``skip``."""

    length: int
    chunk: int
    skip: int = 0

    def cut(self, index: int) -> tuple["Piece", "Piece"]:
        return Piece(index, self.chunk, self.skip), Piece(
            self.length - index, self.chunk, self.skip + index
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its sequence, offset, step and device.

    A document consists of its token ids followed by ``end_id``, and each token belongs to exactly one piece.
    ``ids`` stores the tokens as little-endian 32-bit integers. All sequences are exactly ``context_length`` long,
    except for at most one in the shortest tier per shard. Sequence and step ids are unique but not consecutive.

    A null or empty text yields only ``end_id``, and long texts are split as needed. Every row is packed,
    including duplicates and rows with a null id. Ties in length are broken by id. Other columns are
    ignored, and empty input produces no pieces.
    """
    n_bytes, max_duplicate_id_bytes = _measure_text_bytes(docs, id_column, text_column)
    docs = docs.coalesce(
        max(
            docs.sparkSession.sparkContext.defaultParallelism,
            n_bytes // _TASK_BYTES + 1,
        )
    )
    chunks = tokenize_into_chunks(
        docs, tokenizer_file, end_id, layout.tiers[0], id_column, text_column
    )
    shard_hash = F.xxhash64("doc_id", "start", "ids")
    if max_duplicate_id_bytes > layout.shard_bytes:
        chunks = with_serial_id(chunks)
        shard_hash = F.xxhash64("serial")
    shards = chunks.withColumn(
        "shard", F.pmod(shard_hash, F.lit(n_bytes // layout.shard_bytes + 1))
    ).groupBy("shard")
    return shards.applyInArrow(lambda table: _pack_shard(table, layout), PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    group_keys = ["sequence_id", "context_length", "step_id", "device"]
    sequences_df = pieces.groupBy(*group_keys).agg(parts.alias("parts"))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        *group_keys,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        ids.alias("ids"),
    )


def _measure_text_bytes(
    docs: DataFrame, id_column: str, text_column: str
) -> tuple[int, int]:
    """Return the total text size in bytes and the largest total for any duplicated id."""
    n_bytes = F.sum(
        F.greatest(F.octet_length(text_column), F.lit(_MIN_ROW_BYTES))
    ).alias("n_bytes")
    sizes_df = docs.groupBy(F.col(id_column).alias("id")).agg(
        n_bytes, F.count("*").alias("n_rows")
    )
    return sizes_df.selectExpr(
        "coalesce(sum(n_bytes), 0)", "coalesce(max(IF(n_rows > 1, n_bytes, 0)), 0)"
    ).first()


@returning_memory
def _pack_shard(chunks: pa.Table, layout: PackingLayout) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    sequence_id = step_id = chunks["shard"][0].as_py() << 32
    placements = []
    for size, windows in _pack_tiers(chunks["length"].to_pylist(), layout):
        for step in _balance_steps(
            windows, layout.windows_per_step(size), layout.devices
        ):
            for device, window in step:
                offset = 0
                for piece in window:
                    placements.append(
                        (*piece, sequence_id, offset, size, step_id, device)
                    )
                    offset += piece.length
                sequence_id += 1
            step_id += 1

    lengths, chunk_indices, chunk_offsets, *placement_columns = np.array(
        placements, np.int64
    ).T
    data, _ = flatten_bytes(chunks["ids"].combine_chunks())
    starts = lengths_to_offsets(chunks["length"].to_numpy())
    ids = data.view(f"<u{len(data) // starts[-1]}")[
        concat_ranges(starts[chunk_indices] + chunk_offsets, lengths)
    ].astype("<u4")
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + chunk_offsets,
            "length": lengths,
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            **dict(
                zip(
                    ("sequence_id", "offset", "context_length", "step_id", "device"),
                    placement_columns,
                )
            ),
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )


def _pack_tiers(
    lengths: list[int], layout: PackingLayout
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield each tier's context length and packed windows.

    The window count is rounded up to whole steps, capped at the number of windows the remaining tokens can fill.
    """
    pending = [Piece(length, chunk_index) for chunk_index, length in enumerate(lengths)]
    for size, next_size in zip(layout.tiers, (*layout.tiers[1:], 0)):
        pending.sort()
        while pending and pending[-1].length > size:
            for part in pending.pop().cut(size):
                insort(pending, part)
        max_full_windows, windows_per_step = _count_tokens(
            pending
        ) // size, layout.windows_per_step(size)
        tier_start = bisect_left(pending, (next_size + 1,))
        windows = sorted(
            _best_fit_decreasing(pending[tier_start:], size),
            key=_count_tokens,
            reverse=True,
        )
        windows += [[] for _ in range(-len(windows) % windows_per_step)]
        pending = sorted(
            pending[:tier_start]
            + [piece for window in windows[max_full_windows:] for piece in window]
        )
        del windows[max_full_windows:]
        for window in windows:
            _fill_window(window, size, pending)
        yield size, [*windows, pending] if pending and not next_size else windows


def _best_fit_decreasing(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Bin-pack the sorted pieces, placing each, longest first, in the fullest window that has room for it."""
    windows, gaps = [], []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return windows


def _fill_window(window: list[Piece], size: int, pending: list[Piece]) -> None:
    """Fill a window with the longest pending pieces that fit. If none fits, split the shortest to keep the others intact."""
    gap = size - _count_tokens(window)
    while gap:
        piece = pending.pop(max(bisect_left(pending, (gap + 1,)) - 1, 0))
        if piece.length > gap:
            piece, remainder = piece.cut(gap)
            pending.insert(0, remainder)
        window.append(piece)
        gap -= piece.length


def _balance_steps(
    windows: list[list[Piece]], per_step: int, devices: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group windows of similar attention cost into steps, assigning them to devices in zigzag order."""
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    device_order = [*range(devices), *reversed(range(devices))]
    for start in range(0, len(by_cost), per_step):
        yield [
            (device_order[i % len(device_order)], window)
            for i, window in enumerate(by_cost[start : start + per_step])
        ]


def _count_tokens(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)
