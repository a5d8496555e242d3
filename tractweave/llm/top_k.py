"""Exact top-k inner product search with term-at-a-time scoring.

Rows and queries are hash-partitioned into blocks of bounded size, and each (query block, row block) pair
forms one tile. Each tile builds an inverted index of its rows, accumulates every query's weighted postings
into a dense score array, and selects the local top k with ``np.partition``. Spark then merges the results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel
from tractweave.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_row_indices,
    runs,
)
from tractweave.llm.columns import positions, with_serial_id
from tractweave.operators.tabular import top_per_group

BLOCK_POSTINGS = 1 << 20
_LONG = np.iinfo(np.int64)


def quantize(
    vectors: DataFrame,
    scale: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize dense vectors with ``floor(scale * x)`` into sparse rows of ``id``, ``terms`` and nonzero ``weights``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    all_finite = F.forall(vector_column, lambda x: F.abs(x) < float("inf"))
    quantized = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    dense = vectors.filter(all_finite).select(
        F.col(id_column).alias("id"), quantized.alias("steps")
    )
    terms = F.zip_with(
        "steps",
        positions(F.col("steps")),
        lambda weight, term: F.when(weight != 0, term),
    )
    return dense.select(
        "id",
        F.array_compact(terms).alias("terms"),
        F.array_remove("steps", 0).alias("weights"),
    )


def search(
    queries: DataFrame, rows: DataFrame, k: int, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs have an ``id`` and equal-length integer arrays ``terms`` and ``weights``. Every row is
    scored, so one that shares no terms with the query scores 0. Ties go to the smaller id, and rows with
    the same id as the query are excluded. Scores that overflow are clamped to the 64-bit range.

    Rows with a null in any of the three columns are dropped, and other columns are ignored. Duplicate rows are
    ranked separately, and queries with the same id share one ranking. An empty input gives an empty result.
    """
    queries, rows = _filter_valid_vectors(queries), _filter_valid_vectors(rows)
    n_query_blocks, n_row_blocks = run_in_parallel(
        rows.sparkSession,
        lambda: _count_blocks(queries, block_postings, k),
        lambda: _count_blocks(rows, block_postings, 1),
    )
    n_row_blocks = max(
        n_row_blocks,
        rows.sparkSession.sparkContext.defaultParallelism // n_query_blocks,
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        block_id = F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks)).cast("int")
        return df.select(
            "*",
            block_id.alias(block_column),
            F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
                replica_column
            ),
        )

    tiled_queries = assign_tiles(
        queries.distinct(), "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    tiled_rows = assign_tiles(
        with_serial_id(rows), "row_block", n_row_blocks, "query_block", n_query_blocks
    ).drop("serial")
    tiles = tiled_queries.withColumn("is_query", F.lit(True)).unionByName(
        tiled_rows.withColumn("is_query", F.lit(False))
    )
    local_top_k = tiles.groupBy("query_block", "row_block").applyInArrow(
        lambda tile: _search_tile(tile, k), "query_id long, id long, score long"
    )
    global_top_k = top_per_group(local_top_k, ["query_id"], [F.desc("score"), "id"], k)
    return global_top_k.select(
        "query_id", F.col("rank_no").alias("rank"), "id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(id) AS id",
        *(f"CAST({c} AS array<long>) AS {c}" for c in ("terms", "weights")),
    )
    no_nulls = F.forall(F.concat("terms", "weights"), lambda value: value.isNotNull())
    return typed.filter(
        F.col("id").isNotNull() & (F.size("terms") == F.size("weights")) & no_nulls
    )


def _count_blocks(df: DataFrame, block_postings: int, row_overhead: int) -> int:
    return (
        df.agg(F.sum(F.size("terms") + row_overhead)).first()[0] or 0
    ) // block_postings + 1


class _InvertedIndex:
    """Inverted index of one row block. Posting lists longer than a quarter of the block are stored as dense columns."""

    def __init__(self, rows: pa.Table):
        (terms, lengths), (weights, _) = flatten_lists(rows["terms"]), flatten_lists(
            rows["weights"]
        )
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        weights = weights[order]
        row_indices = lengths_to_row_indices(lengths)[order]
        self.n_rows = len(rows)
        self.heaviest_row = float(
            np.bincount(row_indices, np.abs(weights, dtype=float)).max(initial=0)
        )
        self.lists: dict[int, tuple[np.ndarray | None, np.ndarray]] = {}
        for start, length in zip(*runs(terms)):
            postings = (
                row_indices[start : start + length],
                weights[start : start + length],
            )
            if 4 * length > self.n_rows:
                dense_column = np.zeros(self.n_rows, np.int64)
                np.add.at(dense_column, *postings)
                postings = None, dense_column
            self.lists[int(terms[start])] = postings

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        may_overflow = (
            max(map(abs, weights), default=0) * self.heaviest_row > _LONG.max / 2
        )
        scores = np.zeros(self.n_rows, object if may_overflow else np.int64)
        for term, weight in zip(terms, weights):
            if term in self.lists:
                row_indices, values = self.lists[term]
                products = values.astype(scores.dtype, copy=False) * weight
                if row_indices is None:
                    scores += products
                else:
                    np.add.at(scores, row_indices, products)
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    rows = tile.filter(~is_query).sort_by("id")
    index = _InvertedIndex(rows)
    ids = rows["id"].to_numpy()
    (terms, lengths), (weights, _) = flatten_lists(queries["terms"]), flatten_lists(
        queries["weights"]
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, start, length in zip(
        queries["id"].to_numpy(), lengths_to_offsets(lengths), lengths
    ):
        not_self = ids != query_id
        scores = index.scores(
            terms[start : start + length].tolist(),
            weights[start : start + length].tolist(),
        )[not_self]
        top_indices = _top_k_indices(scores, k)
        results.append(
            [
                np.full(len(top_indices), query_id),
                ids[not_self][top_indices],
                scores[top_indices],
            ]
        )
    return pa.table(
        dict(zip(("query_id", "id", "score"), np.concatenate(results, axis=1)))
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in linear time. Ties go to the lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.append(
        above_threshold, np.flatnonzero(scores == threshold)[: k - len(above_threshold)]
    )
