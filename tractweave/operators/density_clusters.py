"""Exact grid-based DBSCAN (Gunawan, 2013; Gan and Tao, SIGMOD 2015).

Cells are small enough that any two points in the same cell are neighbours. Points in a dense cell
are therefore core points without any distance checks, and clusters are connected components of
cells rather than of points. A *site* is a distinct ``(x, y)`` location, weighted by its point count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import find_skewed_keys, prevent_broadcast, materialize
from tractweave.operators.graph import connected_components
from tractweave.operators.grid import CELL, explode_nearby_cells, with_cell_key, metres
from tractweave.operators.proximity import bounding_box, distance
from tractweave.operators.tabular import union_all

SITES_PER_CELL = 64
_SPLIT_FACTOR = 4
_CELL_ID = "cell_x * 4294967296 + cell_y"


def density_clusters(
    points: DataFrame,
    id_col: str,
    radius: float,
    min_points: int,
    dense_threshold: int = SITES_PER_CELL,
) -> DataFrame:
    """Return the ``point_role`` (core, border or noise) and ``cluster_id`` of each point.

    A cluster's id is its lowest core point id, and a border point is assigned the lowest cluster id
    within the radius, so the result does not depend on processing order.
    """
    cell_size = radius / 1.5
    locations = points.groupBy("x", "y").agg(
        F.count("*").alias("weight"), F.min(id_col).alias("first_id")
    )
    sites = materialize(
        with_cell_key(locations, metres(cell_size))
        .withColumn("cell", F.expr(_CELL_ID))
        .drop(*CELL)
    )
    dense_cells = find_skewed_keys(sites, ["cell"], max(dense_threshold, min_points))
    sparse_sites = (
        sites if dense_cells is None else sites.join(dense_cells, "cell", "left_anti")
    )
    is_core = (F.sum("other_weight") >= min_points).alias("is_core")
    sparse_sites = materialize(
        _find_pairs_within_radius(sparse_sites, sites, radius)
        .groupBy(*sites.columns)
        .agg(is_core)
    )
    core_sites = sparse_sites.filter("is_core").drop("is_core")
    links = []
    if dense_cells is not None:
        dense_sites = sites.join(dense_cells, "cell", "left_semi")
        core_sites = core_sites.unionByName(dense_sites)
        links = _link_dense_cells(dense_sites, radius, cell_size)

    core_pairs = _find_pairs_within_radius(sparse_sites, core_sites, radius)
    reachable = materialize(
        core_pairs.select("x", "y", "is_core", "cell", "other_cell").distinct()
    )
    links.append(
        reachable.filter("is_core AND cell != other_cell").selectExpr(
            "cell AS src", "other_cell AS dst"
        )
    )
    clusters = materialize(_assign_cluster_ids(core_sites, union_all(links)))

    border_sites = reachable.filter("NOT is_core").selectExpr(
        "x", "y", "other_cell AS cell", "'border' AS point_role"
    )
    labels = (
        core_sites.selectExpr("x", "y", "cell", "'core' AS point_role")
        .unionByName(border_sites)
        .join(clusters, "cell")
        .groupBy("x", "y", "point_role")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labelled = points.join(labels, ["x", "y"], "left")
    return labelled.selectExpr(
        id_col, "coalesce(point_role, 'noise') AS point_role", "cluster_id"
    )


def _find_pairs_within_radius(
    sparse_sites: DataFrame, other_sites: DataFrame, radius: float
) -> DataFrame:
    """Return site pairs within the radius. Each of ``other_sites`` joins to a bounded number of sparse sites."""
    cell_size = metres(2 * radius)
    rename_map = {name: f"other_{name}" for name in other_sites.columns}
    candidates = with_cell_key(other_sites, cell_size).withColumnsRenamed(rename_map)
    pairs = prevent_broadcast(
        explode_nearby_cells(sparse_sites, cell_size, metres(radius))
    ).join(candidates, list(CELL))
    return pairs.filter(F.expr(distance("x - other_x", "y - other_y")) <= radius)


def _assign_cluster_ids(core_sites: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each ``cell`` that contains a core point."""
    cells = (
        core_sites.groupBy("cell")
        .agg(F.min("first_id").alias("first_id"))
        .join(
            connected_components(links).withColumnRenamed("node", "cell"),
            "cell",
            "left",
        )
        .withColumn("component", F.coalesce("component", "cell"))
    )
    cluster_ids = cells.groupBy("component").agg(F.min("first_id").alias("cluster_id"))
    return cells.join(cluster_ids, "component").select("cell", "cluster_id")


def _link_dense_cells(
    sites: DataFrame, radius: float, cell_size: float
) -> list[DataFrame]:
    """Return links between dense cells that have a pair of points within the radius.

    A pair of bounding boxes is pruned if they are too far apart, and their cells are linked if the
    boxes' sample points are within the radius. Only unresolved pairs are subdivided further.
    """
    cells = (
        with_cell_key(sites, metres(cell_size))
        .select("cell", "cell_x", "cell_y")
        .distinct()
    )
    pending = (
        cells.selectExpr("cell AS src", "struct(cell_x, cell_y) AS a")
        .selectExpr("*", "explode(sequence(a.cell_x - 2, a.cell_x + 2)) AS cell_x")
        .selectExpr("*", "explode(sequence(a.cell_y - 2, a.cell_y + 2)) AS cell_y")
        .selectExpr("src", f"{_CELL_ID} AS dst", "a", "struct(cell_x, cell_y) AS b")
        .filter("src < dst")
    )
    box_distance = distance(
        "greatest(p.west - q.east, q.west - p.east, 0D)",
        "greatest(p.south - q.north, q.south - p.north, 0D)",
    )
    sample_distance = distance("p.sample.x - q.sample.x", "p.sample.y - q.sample.y")
    parent_size, links = cell_size, []
    while True:
        boxes = (
            sites.groupBy(
                _grid_cell_key(parent_size).alias("parent"),
                _grid_cell_key(cell_size).alias("box"),
            )
            .agg(F.min(F.struct("x", "y")).alias("sample"), *bounding_box())
            .select("parent", F.struct("*"))
        )
        pairs = (
            pending.join(boxes.toDF("a", "p"), "a")
            .join(boxes.toDF("b", "q"), "b")
            .filter(F.expr(box_distance) <= radius)
        )
        pairs = materialize(
            pairs.selectExpr(
                "src", "dst", "p.box AS a", "q.box AS b", f"{sample_distance} AS apart"
            )
        )
        links.append(
            pairs.filter(F.col("apart") <= radius).select("src", "dst").distinct()
        )
        pending = pairs.join(links[-1], ["src", "dst"], "left_anti").drop("apart")
        if pending.isEmpty():
            return links
        parent_size = cell_size
        cell_size = cell_size / _SPLIT_FACTOR


def _grid_cell_key(cell_size: float) -> Column:
    return F.expr(
        f"struct(floor(x / {metres(cell_size)}) AS cell_x, floor(y / {metres(cell_size)}) AS cell_y)"
    )
