"""Single-pass prefilter that rules out texts that cannot have a near duplicate.

A non-empty segment that is unique to one text implies at least one difference from every other text.
A text with more unique segments than the allowed difference cannot match. The rest are flagged ``is_suspect``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import stage
from tractweave.llm.arrays import (
    flatten_lists,
    lengths_to_row_indices,
    runs,
    iter_row_slices,
)
from tractweave.llm.jaccard.segments import (
    Segments,
    Similarity,
    pack_by_destination,
    splitmix64_mix,
)
from tractweave.llm.worker_memory import returning_memory

_DOC_STATS_SCHEMA = (
    "id long, text_hash long, digest binary, size long, n_filled long, spare long"
)


def prefilter_texts(
    texts_df: DataFrame, similarity: Similarity, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Flag the texts that may have a near duplicate, given a ``doc`` key column and a ``text`` column.

    Returns two DataFrames. The first has the ``doc``, ``digest`` and shingle set ``size`` of every row. The
    second has the same columns for the first document of each distinct text that has words, plus
    ``is_suspect`` and ``loneliness``, the fraction of non-empty segments unique to that text. Each task
    compares the signatures of about ``bucket_bytes`` of text.
    """
    n_buckets = (
        texts_df.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ) // bucket_bytes + 1

    @returning_memory
    def emit_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(batch["text"], bucket_bytes):
                yield from _emit_signatures_and_stats(
                    batch[row_slice], similarity, n_buckets
                ).to_batches()

    hashed_df = texts_df.select(
        "doc.*", F.unhex(F.sha2("text", 256)).alias("digest"), "text"
    )
    # Sort to make exact duplicates adjacent and keep batches deterministic across task retries.
    hashed_df = hashed_df.sortWithinPartitions("text_hash", "id", "digest")
    signatures_df = hashed_df.mapInArrow(
        emit_signatures,
        f"bucket long, signatures array<int>, owners array<long>, {_DOC_STATS_SCHEMA}",
    )
    counts_df = stage(
        signatures_df.groupBy("bucket").applyInArrow(
            _tally, f"{_DOC_STATS_SCHEMA}, n_shared long"
        ),
        "segment-tallies",
    )

    doc_stats_df = counts_df.filter("size IS NOT NULL")
    min_aggs = (F.min(name).alias(name) for name in ("id", "size", "n_filled", "spare"))
    distinct_df = (
        doc_stats_df.filter("size > 0").groupBy("text_hash", "digest").agg(*min_aggs)
    )
    shared_counts_df = counts_df.groupBy("text_hash").agg(
        F.coalesce(F.sum("n_shared"), F.lit(0)).alias("n_shared")
    )
    doc_exprs = ["struct(id, text_hash) AS doc", "digest", "size"]
    flagged_df = distinct_df.join(shared_counts_df, "text_hash").selectExpr(
        *doc_exprs,
        "n_shared >= spare AS is_suspect",
        "greatest(1 - n_shared / n_filled, 0) AS loneliness",
    )
    return doc_stats_df.selectExpr(*doc_exprs), flagged_df


def _emit_signatures_and_stats(
    batch: pa.RecordBatch, similarity: Similarity, n_buckets: int
) -> pa.Table:
    """Return signatures packed by bucket and one stats row per document, so both go through the same shuffle."""
    text_hashes, first_idx, text_of_row = np.unique(
        batch["text_hash"].to_numpy(), return_index=True, return_inverse=True
    )
    texts = batch["text"].take(first_idx)
    chunks = [
        _non_empty_segment_signatures(texts[row_slice], similarity)
        for row_slice in iter_row_slices(texts)
    ]
    signatures, size, n_filled, min_shared = (
        np.concatenate(column) for column in zip(*chunks)
    )

    owners = np.repeat(text_hashes, n_filled)
    signatures = splitmix64_mix(_salt_frequent_signatures(signatures, owners))
    packed = pack_by_destination(
        "bucket",
        (signatures >> 32) % n_buckets,
        signatures=signatures.astype(np.int32),
        owners=owners,
    )
    doc_hashes = splitmix64_mix(
        batch["id"].fill_null(0).to_numpy() + text_hashes[text_of_row]
    )
    doc_stats = {
        "bucket": splitmix64_mix(doc_hashes + np.arange(len(batch))) % n_buckets,
        **{name: batch[name] for name in ("id", "text_hash", "digest")},
        **{
            "size": size[text_of_row],
            "n_filled": n_filled[text_of_row],
            "spare": min_shared[text_of_row],
        },
    }
    return pa.concat_tables(
        [pa.table(packed), pa.table(doc_stats)], promote_options="default"
    )


def _non_empty_segment_signatures(
    texts: pa.Array, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Return the signatures of the non-empty segments, followed by three per-text arrays.

    These are the shingle set size, the number of non-empty segments, and how many must be shared for a match.
    """
    segments = Segments(texts, similarity)
    n_filled = np.bincount(
        segments.entry_of_slot[segments.fill > 0], minlength=len(segments.n_slots)
    )
    n_filled_per_text = np.zeros(len(texts), np.int64)
    min_shared = segments.sizes.copy()
    np.add.at(n_filled_per_text, segments.text_of_entry, n_filled)
    np.minimum.at(
        min_shared, segments.text_of_entry, n_filled - segments.max_difference
    )
    return (
        segments.signatures[segments.fill > 0],
        segments.sizes,
        n_filled_per_text,
        min_shared,
    )


def _salt_frequent_signatures(signatures: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Salt frequent signatures in groups of two or three owners to avoid bucket skew.

    Every owner still counts the signature as shared. The first group is left unsalted so that it can match
    owners from other batches.
    """
    order = np.argsort(signatures)
    starts, lengths = runs(signatures[order])
    starts = starts[lengths > 3]
    lengths = lengths[lengths > 3]
    run_idx = lengths_to_row_indices(lengths)
    position_in_run = np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]
    salt_group = np.minimum(position_in_run // 2, lengths[run_idx] // 2 - 1)
    salted = signatures.copy()
    salted[order[starts[run_idx] + position_in_run]] += owners[
        order[starts[run_idx] + 2 * salt_group]
    ] * (salt_group > 0)
    return salted


@returning_memory
def _tally(bucket: pa.Table) -> pa.Table:
    """Count each text's signatures in this bucket that another text shares. Document stats rows pass through."""
    is_stats_row = bucket["size"].is_valid().to_numpy()
    signature_rows = bucket.filter(~is_stats_row)
    (signatures, _), (owners, _) = flatten_lists(
        signature_rows["signatures"]
    ), flatten_lists(signature_rows["owners"])
    order = np.argsort(signatures)
    starts, lengths = runs(signatures[order])
    owners = owners[order]
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    shared_owners = pa.table(
        {"run": lengths_to_row_indices(lengths), "owner": owners}
    ).filter(np.repeat(is_shared, lengths))
    distinct_owners = shared_owners.group_by(
        ["run", "owner"], use_threads=False
    ).aggregate([])
    shared_counts = dict(
        zip(
            ("text_hash", "n_shared"),
            np.unique(distinct_owners["owner"].to_numpy(), return_counts=True),
        )
    )
    doc_stats = bucket.filter(is_stats_row).drop_columns(
        ["bucket", "signatures", "owners"]
    )
    return pa.concat_tables(
        [doc_stats, pa.table(shared_counts)], promote_options="default"
    )
