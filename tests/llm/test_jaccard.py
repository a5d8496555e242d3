import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    limit_task_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tractweave.llm import jobs
from tractweave.llm.columns import document_key
from tractweave.llm.jaccard import join, sieve, verify
from tractweave.llm.jaccard.candidates import allocate_probe_depths
from tractweave.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tractweave.llm.jaccard.segments import Segments, Similarity


def compute_sizes_and_similar_pairs(texts, similarity=Similarity()):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - similarity.width + 1, 1) if tokens else 0)
        shingle_sets.append(
            {tuple(tokens[start : start + similarity.width]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    similar_pairs = (
        pair
        for pair in overlaps
        if 100 * overlaps[pair] >= similarity.percent * unions[pair]
    )
    return list(map(len, shingle_sets)), [
        (*pair, overlaps[pair] / unions[pair]) for pair in similar_pairs
    ]


def brute_force_groups(texts, similarity=Similarity()):
    sizes, similar_pairs = compute_sizes_and_similar_pairs(texts, similarity)
    component_ids = list(range(len(texts)))
    for a, b, _ in similar_pairs:
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return list(zip(range(len(texts)), sizes, component_ids))


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return tokens


def make_near_duplicate_groups(rng):
    """Generate groups of varied sizes with similarities around the threshold, edit chains and a shared passage."""
    shared_passage, texts = words(rng, 60), []
    for length in (3, 6, 9, 14, 20, 33, 36, 60, 66, 70, 125, 135, 260, 500):
        base = variant = words(rng, length)
        for _ in range(rng.choice([2, 6, 25])):
            variant = apply_random_edits(rng, variant, 1 + length // 90)
            prefix = base[: rng.randint(length // 2, length)]
            texts += [
                variant,
                apply_random_edits(rng, base, rng.randint(0, 1 + length // 18)),
                prefix,
            ]
    texts += [
        shared_passage + words(rng, rng.choice([2, 7, 9, 12, 80])) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


@pytest.mark.parametrize(
    "similarity, block_shingles",
    [(Similarity(), 1 << 18), (Similarity(), 700), (Similarity(35, 2), 3000)],
)
def test_matches_brute_force(spark, monkeypatch, similarity, block_shingles):
    monkeypatch.setattr(join, "BROADCAST_ROWS", block_shingles // 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *make_near_duplicate_groups(random.Random(block_shingles)),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), similarity, block_shingles=block_shingles
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, similarity)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = list(dict.fromkeys(make_near_duplicate_groups(random.Random(1))))
    pairs_df, members_df = find_similar_pairs(
        documents(spark, [*texts, texts[0], None]), block_shingles=2000
    )
    assert sorted(pairs_df.collect()) == sorted(
        compute_sizes_and_similar_pairs(texts)[1]
    )
    assert members_df.filter("doc_id != first_id").collect() == [(len(texts), 0)]


def test_threshold_is_inclusive_at_every_size(spark):
    texts = []
    for size in range(5, 400, 5):
        for name, n_shingles in (("at", size * 4 // 5), ("below", size * 4 // 5 - 1)):
            tokens = [f"{name}{size}.{i}" for i in range(size + 4)]
            texts += [" ".join(tokens), " ".join(tokens[: n_shingles + 4]).upper()]
    rows = sorted(find_near_duplicate_groups(documents(spark, texts)).collect())
    assert [row.component_id for row in rows] == [
        doc_id - (doc_id % 4 == 1) for doc_id in range(len(texts))
    ]


def test_allocation_avoids_long_posting_lists_by_probing_short_ones_deeper():
    segments = Segments(pa.array([" ".join(map(str, range(94)))]), Similarity())
    is_cheap = (segments.fill > 1) & (np.cumsum(segments.fill > 1) <= 12)
    depths = allocate_probe_depths(
        segments, np.where(is_cheap, 0, 1000), np.ones(len(is_cheap))
    )
    # A text similar to one with 90 shingles has at most 22 additional shingles.
    assert depths.sum() == 23 and not depths[~is_cheap].any()


def test_comparison_work_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(10)
    row_counts = []
    original_compare = verify.CandidateVerifier._compare
    monkeypatch.setattr(
        verify.CandidateVerifier,
        "_compare",
        lambda *args: row_counts.append(args[1].count()) or original_compare(*args),
    )
    base = words(rng, 132)
    texts = [" ".join(apply_random_edits(rng, base, 1) + [str(i)]) for i in range(3000)]
    groups_df = find_near_duplicate_groups(documents(spark, texts), block_shingles=8000)
    assert {row.component_id for row in groups_df.collect()} == {0} and sum(
        row_counts
    ) < 3 * len(texts)


def test_heavily_duplicated_row_does_not_skew_buckets(spark, monkeypatch):
    monkeypatch.setattr(sieve, "_tally", limit_task_rows(600, sieve._tally))
    texts_df = documents(spark, 3000 * [(4, "a b")]).select(
        document_key("doc_id", "text").alias("doc"), "text"
    )
    rows_df, distinct_df = sieve.prefilter_texts(
        texts_df, Similarity(), bucket_bytes=20_000
    )
    assert (rows_df.count(), distinct_df.count()) == (3000, 1)


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    long_text = random_text(random.Random(11), 300_000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (4, "a b"),
        (4, "a b"),
        (None, "A  b"),
    ]
    rows += [(4, "other"), (None, "x"), (5, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "doc row node size digest keeper"
    )
    assignment_counts = Counter(
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    )
    assert assignment_counts == {
        (7, 3): 1,
        (3, 3): 1,
        (4, 4): 3,
        (None, 4): 1,
        (None, None): 1,
        (5, 5): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[1:3] + rows[5:]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert sorted(
        find_near_duplicate_groups(documents(spark, texts)).collect()
    ) == brute_force_groups(texts)


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = [
        row.text
        for row in jobs.read_table(spark, sf_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert sorted(jobs.near_duplicates(spark, sf_dir).collect()) == brute_force_groups(
        texts
    )
