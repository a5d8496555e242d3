import random

import duckdb
import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import limit_task_rows, with_conflicting_columns
from tractweave.llm import jobs, top_k
from tractweave.llm.top_k import quantize, search

SPARSE_VECTOR_SCHEMA = "id long, terms array<long>, weights array<long>"


def brute_force_top_k(queries, rows, k):
    def dot_product(left, right):
        return sum(
            a * b for s, a in zip(*left[1:]) for t, b in zip(*right[1:]) if s == t
        )

    for query in queries:
        top_matches = sorted(
            (-dot_product(query, row), row[0]) for row in rows if row[0] != query[0]
        )[:k]
        yield from (
            (query[0], rank, row_id, -neg_score)
            for rank, (neg_score, row_id) in enumerate(top_matches, 1)
        )


@pytest.mark.parametrize("block_postings", [60, 1 << 20])
def test_search_matches_brute_force_with_ties_and_negative_scores(
    spark, many_partitions, block_postings
):
    rng = random.Random(5)
    rows = [(row_id, [0, 1], [2, 2]) for row_id in range(0, 180, 3)]
    for row_id in set(range(180)) - {row[0] for row in rows}:
        terms = rng.choices([0, 0, 0, 1, *range(40)], k=rng.randint(0, 5))
        rows.append((row_id, terms, [rng.randint(-3, 3) for _ in terms]))
    queries = rows[::7]
    result_df = search(
        make_dataframe(spark, queries, SPARSE_VECTOR_SCHEMA),
        make_dataframe(spark, rows, SPARSE_VECTOR_SCHEMA),
        5,
        block_postings,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_quantize_rounds_down_and_drops_invalid_vectors(spark):
    vectors = [
        [0.5, 0.001, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    embeddings_df = with_conflicting_columns(
        make_dataframe(
            spark, list(enumerate(vectors)), "vec_id long, embedding array<float>"
        ),
        "id steps",
    )
    assert_same_rows(
        quantize(embeddings_df, 256), [(0, [0, 2], [128, -1]), (1, [], [])]
    )


def test_search_handles_fewer_than_k_rows_duplicates_nulls_and_overflow(spark):
    overflow_row = (1, [0, 9], [2**40, -(2**63)])
    rows = [overflow_row, (2, [0], [2**40]), (3, [0], [-1]), (3, [0], [-1])]
    rows += [(None, [0], [1]), (4, None, None), (5, [0], [None])]
    result_df = search(
        make_dataframe(spark, [overflow_row, overflow_row], SPARSE_VECTOR_SCHEMA),
        with_conflicting_columns(
            make_dataframe(spark, rows, SPARSE_VECTOR_SCHEMA), "score row_block"
        ),
        5,
    )
    assert_same_rows(
        result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**40)), (1, 3, 3, -(2**40))]
    )


def test_duplicate_rows_do_not_skew_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_search_tile", limit_task_rows(300, top_k._search_tile))
    rows = 3000 * [(7, [0], [2])] + [(row_id, [0], [row_id]) for row_id in range(5)]
    result_df = search(
        make_dataframe(spark, rows[-2:], SPARSE_VECTOR_SCHEMA),
        make_dataframe(spark, rows, SPARSE_VECTOR_SCHEMA),
        5,
        block_postings=400,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[-2:], rows, 5))


def test_search_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = make_dataframe(spark, [], SPARSE_VECTOR_SCHEMA)
    single_row_df = make_dataframe(spark, [(1, [0], [1])], SPARSE_VECTOR_SCHEMA)
    assert [
        search(*inputs, 5).count()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_job_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{data_dir}/embeddings.parquet')"
    )
    assert_same_rows(
        jobs.nearest_vectors(spark, str(data_dir)),
        connection.execute(jobs.NEAREST_VECTORS_SQL).fetchall(),
    )
