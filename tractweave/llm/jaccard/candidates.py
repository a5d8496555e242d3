"""Candidate generation using an inverted index of segments and their one-deletion neighbourhoods.

A text probes each segment to a depth: 0 skips it, 1 finds the texts that match it exactly, and 2 also finds
those that differ by one shingle. Every match is found as long as the depths sum to more than the allowed
difference. Depths are allocated greedily, using posting list lengths as the cost.

Posting lists are never collected in one place. Each shard emits its counts per signature and receives the
global totals, so a signature shared by a third of the corpus costs only one count per shard. Posting lists of
similar length with the same most central member are merged into a *canopy*, so a pair is not generated again
for every segment. A long posting list that no text probes, such as one for boilerplate, adds no members to
its canopy.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize, stage
from tractweave.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from tractweave.llm.jaccard.segments import (
    Segments,
    Similarity,
    pack_by_destination,
    splitmix64_mix,
)
from tractweave.llm.worker_memory import returning_memory

_POSTING_STATS_SCHEMA = (
    "signature array<long>, n_whole array<int>, n_cut array<int>, leader array<long>"
)
_LONG_POSTING_LIST_SIZE = 8
_MAX_COUNT = np.iinfo(np.int32).max
# Nearly every text has an empty segment, so probe that posting list only as a last resort.
_EMPTY_SEGMENT_COST = 1e18


def find_candidates(
    prefiltered_df: DataFrame, similarity: Similarity, n_shards: int
) -> DataFrame:
    """Return ``node``, ``rank``, ``size``, ``home``, ``canopies`` and ``probed`` for each prefiltered text.

    ``canopies`` lists the canopies the text belongs to and ``probed`` those it probes. If two texts match,
    each probes a canopy that contains the other. A lower ``rank`` marks a more central text. ``home`` is the
    lowest rank among a text's candidates, so most texts in a near-duplicate group share it.
    A text with nothing to probe has no match and belongs to no canopy.
    """

    def group_by_shard():
        return prefiltered_df.withColumn(
            "shard", F.pmod(F.xxhash64("node"), F.lit(n_shards))
        ).groupBy("shard")

    shard_counts_df = group_by_shard().applyInArrow(
        lambda shard: _emit_posting_counts(shard, similarity, n_shards),
        f"bucket long, {_POSTING_STATS_SCHEMA}, shard long",
    )
    totals_df = shard_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_posting_counts, f"shard long, {_POSTING_STATS_SCHEMA}"
    )
    cogrouped = group_by_shard().cogroup(totals_df.groupBy("shard"))
    probe_df = cogrouped.applyInArrow(
        lambda shard, answers: _probe_shard(shard, answers, similarity),
        "node long, rank long, size long, home long, canopies array<long>, probed array<long>, "
        "signature long, canopy long, is_probed boolean, members array<long>",
    )
    probe_df = stage(probe_df, "candidates")
    probed_lists_df = probe_df.filter("node IS NULL").join(
        probe_df.filter("is_probed").select("signature"), "signature", "left_semi"
    )
    canopies_by_node = probed_lists_df.select(
        F.explode("members").alias("node"), "canopy"
    ).groupBy("node")
    texts_df = probe_df.filter("node IS NOT NULL").join(
        canopies_by_node.agg(F.collect_set("canopy").alias("more")), "node", "left"
    )
    canopies = F.array_union("canopies", F.coalesce("more", F.array())).alias(
        "canopies"
    )
    return materialize(
        texts_df.select("node", "rank", "size", "home", canopies, "probed")
    )


def _build_shard_index(
    shard: pa.Table, similarity: Similarity
) -> tuple[Segments, np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's segments, its distinct signatures, and the posting list index of each slot and deletion."""
    segments = Segments(shard["text"].combine_chunks(), similarity)
    signatures, list_ids = np.unique(
        np.append(segments.signatures, segments.deletions()), return_inverse=True
    )
    return segments, signatures, *np.split(list_ids, [len(segments.signatures)])


@returning_memory
def _emit_posting_counts(
    shard: pa.Table, similarity: Similarity, n_buckets: int
) -> pa.Table:
    segments, signatures, slot_list_ids, deletion_list_ids = _build_shard_index(
        shard, similarity
    )
    rank = shard["rank"].to_numpy()[segments.text_of_entry[segments.entry_of_slot]]
    min_rank = np.full(len(signatures), np.iinfo(np.int64).max)
    np.minimum.at(min_rank, slot_list_ids, rank)
    np.minimum.at(min_rank, deletion_list_ids, rank[segments.slot_of_shingle])
    n_slots, n_deletions = (
        np.bincount(ids, minlength=len(signatures)).astype(np.int32)
        for ids in (slot_list_ids, deletion_list_ids)
    )
    # With this sort order, every column except the signatures compresses to almost nothing.
    order = np.lexsort((n_deletions, n_slots, min_rank))
    stats = {
        "signature": signatures,
        "n_whole": n_slots,
        "n_cut": n_deletions,
        "leader": min_rank,
    }
    buckets = splitmix64_mix(signatures[order]) % n_buckets
    packed = pa.table(
        pack_by_destination(
            "bucket", buckets, **{name: values[order] for name, values in stats.items()}
        )
    )
    return packed.append_column("shard", pa.repeat(shard["shard"][0], len(packed)))


@returning_memory
def _aggregate_posting_counts(bucket: pa.Table) -> pa.Table:
    """Return each shard's global posting list totals, skipping lists that cannot produce a pair."""
    signatures, signatures_per_row = flatten_lists(bucket["signature"])
    order = np.argsort(signatures)
    starts, lengths = runs(signatures[order])

    def aggregate_by_signature(name: str, reducer: np.ufunc) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(
                flatten_lists(bucket[name])[0][order], starts, dtype=np.int64
            ),
            lengths,
        )

    n_slots = aggregate_by_signature("n_whole", np.add)
    n_deletions = aggregate_by_signature("n_cut", np.add)
    can_pair = (n_slots > 0) & (n_slots + n_deletions > 1)
    stats = {
        "signature": signatures[order[can_pair]],
        "n_whole": np.minimum(n_slots[can_pair], _MAX_COUNT).astype(np.int32),
        "n_cut": np.minimum(n_deletions[can_pair], _MAX_COUNT).astype(np.int32),
        "leader": aggregate_by_signature("leader", np.minimum)[can_pair],
    }
    return pa.table(
        pack_by_destination(
            "shard",
            np.repeat(bucket["shard"].to_numpy(), signatures_per_row)[order[can_pair]],
            **stats,
        )
    )


@returning_memory
def _probe_shard(
    shard: pa.Table, answers: pa.Table, similarity: Similarity
) -> pa.Table:
    """Probe the index for one shard, given the global posting list totals in ``answers``.

    Returns one row per text, with the canopies of its short posting lists, and one row per long posting
    list, with its members in this shard.
    """
    segments, signatures, slot_list_ids, deletion_list_ids = _build_shard_index(
        shard, similarity
    )
    n_slots, n_deletions, min_rank = totals = np.zeros((3, len(signatures)), np.int64)
    positions = np.searchsorted(signatures, flatten_lists(answers["signature"])[0])
    totals[:, positions] = [
        flatten_lists(answers[name])[0] for name in ("n_whole", "n_cut", "leader")
    ]

    n_equal = np.maximum(n_slots[slot_list_ids] - 1, 0)
    n_one_apart = n_deletions[slot_list_ids] + np.bincount(
        segments.slot_of_shingle, n_slots[deletion_list_ids], len(slot_list_ids)
    )
    depth = allocate_probe_depths(segments, n_equal, n_one_apart)

    slot = np.append(np.arange(len(slot_list_ids)), segments.slot_of_shingle)
    list_ids = np.append(slot_list_ids, deletion_list_ids)
    is_probed = np.append(
        (depth == 2) | (depth == 1) & (n_equal > 0),
        depth[segments.slot_of_shingle] == 2,
    )
    text_idx = segments.text_of_entry[segments.entry_of_slot[slot]]
    home = shard["rank"].to_numpy().copy()
    can_pair = n_slots[list_ids] > 0
    has_candidates = (
        np.bincount(text_idx[is_probed & can_pair], minlength=len(shard)) > 0
    )
    keep_mask = can_pair & has_candidates[text_idx]
    text_idx = text_idx[keep_mask]
    is_probed = is_probed[keep_mask]
    list_ids = list_ids[keep_mask]
    np.minimum.at(home, text_idx[is_probed], min_rank[list_ids[is_probed]])
    canopy = splitmix64_mix(min_rank) + np.frexp(n_slots + n_deletions)[1] // 3
    is_long = (n_slots > 0) & (n_slots + n_deletions >= _LONG_POSTING_LIST_SIZE)
    in_long_list = is_long[list_ids]

    text_columns = {name: shard[name] for name in ("node", "rank", "size")} | {
        "home": home
    }
    for name, mask in {"canopies": ~in_long_list, "probed": is_probed}.items():
        text_columns[name] = _distinct_per_row(
            len(shard), text_idx[mask], canopy[list_ids[mask]]
        )
    posting_columns = {
        "signature": signatures,
        "canopy": canopy,
        "is_probed": np.bincount(list_ids[is_probed], minlength=len(signatures)) > 0,
        "members": _distinct_per_row(
            len(signatures),
            list_ids[in_long_list],
            shard["node"].to_numpy()[text_idx[in_long_list]],
        ),
    }
    return pa.concat_tables(
        [pa.table(text_columns), pa.table(posting_columns).filter(is_long)],
        promote_options="default",
    )


def _distinct_per_row(
    n_rows: int, row_indices: np.ndarray, values: np.ndarray
) -> pa.Array:
    pairs = (
        pa.table({"row": row_indices, "value": values})
        .group_by(["row", "value"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by("row")
    return to_list_array(
        pairs["value"].to_numpy(),
        lengths_to_offsets(np.bincount(pairs["row"].to_numpy(), minlength=n_rows)),
    )


def allocate_probe_depths(
    segments: Segments, n_equal: np.ndarray, n_one_apart: np.ndarray
) -> np.ndarray:
    """Return each slot's probe depth, taking an entry's cheapest steps until they exceed the allowed difference.

    A slot's second step requires its first, so when the second is cheaper, both are assigned their mean cost.
    """
    first_cost = np.where(segments.fill > 0, n_equal, _EMPTY_SEGMENT_COST)
    second_cost = np.where(segments.fill > 1, n_one_apart, _EMPTY_SEGMENT_COST)
    mean_cost = (first_cost + second_cost) / 2
    costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    ).ravel()
    cost_order = np.lexsort((costs, np.repeat(segments.entry_of_slot, 2)))
    steps = cost_order[
        concat_ranges(
            2 * lengths_to_offsets(segments.n_slots)[:-1], segments.max_difference + 1
        )
    ]
    return np.bincount(steps // 2, minlength=len(first_cost))
