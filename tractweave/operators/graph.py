"""Iterative graph algorithms over ``(src, dst)`` edge lists."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize, materialize_with_metrics
from tractweave.operators.interpolation import weighted_mean
from tractweave.operators.tabular import union_all

_BATCHES_PER_MERGE = 200
_MAX_OPEN_LAYERS = 32


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of every linked ``node``. Node ids are longs; direction is ignored.

    Each task contracts a bounded range of the links, so a chain of nearby ids merges in one
    iteration regardless of its length. Only nodes shared between tasks contribute to the next,
    smaller graph. Random leaders shrink it by a constant factor per iteration in expectation
    (Bögeholz, Brand and Todor, ICDE 2020). Each component is labelled with an arbitrary member node.
    """
    levels = []
    for iteration in count():
        symmetric_links = links.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
        find_leaders = partial(_find_local_components, seed=iteration)
        leaders = materialize(
            symmetric_links.repartitionByRange("src", "dst").mapInArrow(
                find_leaders, "node long, leader long"
            )
        )
        assignments = leaders.groupBy("node").agg(
            F.min("leader").alias("component"), F.max("leader").alias("rival")
        )
        levels.append(assignments.drop("rival"))
        conflicts, metrics = materialize_with_metrics(
            assignments.filter("component != rival"), n_nodes=F.count("*")
        )
        if not metrics["n_nodes"]:
            break
        leaders_to_merge = leaders.join(conflicts, "node").filter("leader != component")
        links = leaders_to_merge.selectExpr(
            "leader AS src", "component AS dst"
        ).distinct()

    labels = levels.pop()
    for level in reversed(levels):
        merged = labels.selectExpr("node AS component", "component AS merged")
        labels = level.join(merged, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def _find_local_components(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's leader within one task's links, using union-find with path compression."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        _, first_indices, (src, dst) = np.unique(
            _hash_nodes(endpoints, seed), return_index=True, return_inverse=True
        )
        leader = np.arange(len(first_indices))
        while (leader[src] != leader[dst]).any():
            np.minimum.at(
                leader,
                np.maximum(leader[src], leader[dst]),
                np.minimum(leader[src], leader[dst]),
            )
            while (leader != leader[leader]).any():
                leader = leader[leader]
        nodes = endpoints.ravel()[first_indices]
        yield pa.record_batch({"node": nodes, "leader": nodes[leader]})


def _hash_nodes(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids bijectively, so that all tasks use the same pseudorandom node order."""
    hashes = nodes.astype(np.uint64) + np.uint64(seed)
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def propagate_values(
    df: DataFrame, links: DataFrame, node: str, value: str
) -> DataFrame:
    """Impute nulls in ``value`` by breadth-first search from the non-null rows, and add each row's ``step``.

    At each step, null rows adjacent to filled rows take their mean. Unreachable rows stay null in
    both columns. Several rows may share a ``node``; ``links`` must list both directions.
    """
    nodes = materialize(
        df.groupBy(F.col(node).alias("node")).agg(
            F.avg(value).alias("mean"),
            F.count(value).alias("weight"),
            F.count_if(F.isnull(value)).alias("gaps"),
        )
    )
    links_to_nulls = materialize(
        links.join(nodes.filter("gaps > 0").selectExpr("node AS dst", "gaps"), "dst")
    )
    frontier, levels = nodes.filter("weight > 0"), []
    for step in count(1):
        messages = links_to_nulls.join(
            frontier.selectExpr("node AS src", "mean", "weight", "false AS closed"),
            "src",
        )
        # A visited neighbour of the frontier can only have been filled in one of the last two steps.
        visited = [
            level.selectExpr("node AS dst", "true AS closed") for level in levels[-2:]
        ]
        frontier, metrics = materialize_with_metrics(
            union_all([messages, *visited])
            .groupBy(F.col("dst").alias("node"))
            .agg(
                weighted_mean("mean", "weight").alias("mean"),
                F.max("gaps").alias("weight"),
                F.max("closed").alias("closed"),
            )
            .filter("NOT closed")
            .selectExpr("node", "mean", "weight", f"{step} AS step"),
            n_nodes=F.count("*"),
        )
        levels.append(frontier)
        if not metrics["n_nodes"]:
            break
        if len(levels) > _MAX_OPEN_LAYERS:
            levels[:-2] = [materialize(union_all(levels[:-2]).repartition("node"))]

    joined = df.join(
        union_all(levels).selectExpr(f"node AS {node}", "mean", "step"), node, "left"
    )
    imputed_cols = {
        value: F.coalesce(value, "mean"),
        "step": F.expr(f"IF({value} IS NULL, step, 0)"),
    }
    return joined.withColumns(imputed_cols).select(*df.columns, "step")
