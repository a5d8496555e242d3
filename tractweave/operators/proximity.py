"""Radius counts and nearest-neighbour search that avoid all-pairs joins in dense areas.

One side is partitioned into grid cells, and dense cells are recursively subdivided into a tree of bounding
boxes. A probe point from the other side accepts or prunes a whole box where possible, and descends only
into boxes that partially overlap its search radius.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import (
    broadcast_if_small,
    find_skewed_keys,
    prevent_broadcast,
    materialize,
    materialize_with_metrics,
)
from tractweave.operators.grid import CELL, explode_nearby_cells, with_cell_key, metres
from tractweave.operators.tabular import union_all

POINTS_PER_LEAF = 24
RADII_PER_REGION = 16
_SPLIT_FACTOR = 3


def distance(dx: str, dy: str) -> str:
    """Return SQL for Euclidean distance. It is monotonic in ``|dx|`` and ``|dy|``, even after rounding."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group's points."""
    return [
        F.expr(bound)
        for bound in (
            "min(x) AS west",
            "max(x) AS east",
            "min(y) AS south",
            "max(y) AS north",
        )
    ]


def with_box_distances(df: DataFrame) -> DataFrame:
    """Add the minimum and maximum distance, ``near`` and ``far``, from ``(x, y)`` to a :func:`bounding_box`."""
    min_distance_sql = distance(
        "greatest(west - x, x - east, 0D)", "greatest(south - y, y - north, 0D)"
    )
    max_distance_sql = distance(
        "greatest(x - west, east - x)", "greatest(y - south, north - y)"
    )
    return df.selectExpr(
        "*", f"{min_distance_sql} AS near", f"{max_distance_sql} AS far"
    )


def count_within_radii(
    centres: DataFrame,
    points: DataFrame,
    member_col: str,
    radii: Sequence[float],
    by: Sequence[str] = (),
    lowest_of: Column | None = None,
    leaf_size: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Count distinct members with a point in range (``n_members``) per distinct centre ``(x, y)`` and ``radius``.

    Centres match only points with equal ``by`` columns, and zero counts are omitted. ``lowest`` is the
    minimum of ``lowest_of`` over the matched points.

    Regions with few centres need a single shuffle of the points in range. Only points near a dense
    region go through the bounding-box tree, in which case ``points`` is read twice.
    """
    by = list(by)
    radii = sorted(set(map(float, radii)))
    region_keys = [*by, *CELL]
    region_size = metres(RADII_PER_REGION * max(radii))
    centres = materialize(
        with_cell_key(centres.select(*by, "x", "y").distinct(), region_size)
    )
    points = points.select(
        *by,
        member_col,
        "x",
        "y",
        (F.lit(0) if lowest_of is None else lowest_of).alias("lowest"),
    )
    points = explode_nearby_cells(points, region_size, metres(max(radii)))
    dense_regions = find_skewed_keys(centres, region_keys, leaf_size)
    if dense_regions is None:
        return _count_in_regions(centres, points, member_col, radii, by)
    dense_regions = broadcast_if_small(dense_regions)
    sparse_dfs = (
        side.join(dense_regions, region_keys, "left_anti") for side in (centres, points)
    )
    dense_dfs = (
        side.join(dense_regions, region_keys, "left_semi") for side in (centres, points)
    )
    return _count_in_regions(*sparse_dfs, member_col, radii, by).unionByName(
        _count_in_boxes(*dense_dfs, member_col, radii, by, leaf_size)
    )


def _count_in_regions(
    centres: DataFrame,
    points: DataFrame,
    member_col: str,
    radii: list[float],
    by: list[str],
) -> DataFrame:
    """Count members with a pairwise join. Every grouping includes the region keys, so pairs are never shuffled."""
    region_keys = [*by, *CELL]
    other_points = points.withColumnsRenamed({"x": "other_x", "y": "other_y"})
    pairs = centres.join(prevent_broadcast(other_points), region_keys).withColumn(
        "radius", F.explode(F.lit(radii))
    )
    in_range = pairs.filter(f"{distance('other_x - x', 'other_y - y')} <= radius")
    # Points with a null member count once per location.
    null_member_keys = (
        F.when(F.col(member_col).isNull(), F.col(name)).alias(name)
        for name in ("other_x", "other_y")
    )
    group_cols = ["x", "y", "radius", *region_keys]
    min_lowest = F.min("lowest").alias("lowest")
    members = in_range.groupBy(*group_cols, member_col, *null_member_keys).agg(
        min_lowest
    )
    counts = members.groupBy(*group_cols).agg(
        F.count("*").alias("n_members"), min_lowest
    )
    return counts.select(*by, "x", "y", "radius", "n_members", "lowest")


def _count_in_boxes(
    centres: DataFrame,
    points: DataFrame,
    member_col: str,
    radii: list[float],
    by: list[str],
    leaf_size: int,
) -> DataFrame:
    """Count members with a bounding-box tree over the centres, avoiding a full pairwise join.

    A member is counted for a whole box as soon as the radius around one of its points covers that box. Its
    other points then descend with zero weight, so members with several points add no extra cost.
    """
    aggregates = F.sum("weight").alias("weight"), F.min("lowest").alias("lowest")
    member_locations = materialize(
        points.groupBy(*by, member_col, "x", "y").agg(aggregates[1])
    )
    # Pre-aggregate single-location members per location. The others keep their id so they can be deduplicated.
    multi_location_members = (
        member_locations.groupBy(*by, member_col)
        .count()
        .filter("count > 1")
        .select(*by, member_col, F.col(member_col).alias("roamer"))
    )
    locations = member_locations.join(
        multi_location_members, [*by, member_col], "left"
    ).groupBy(*by, "x", "y", "roamer")
    locations = locations.agg(F.count("*").alias("weight"), aggregates[1])
    probes = locations.withColumn("radius", F.explode(F.lit(radii)))
    covered_counts = []
    box_keys = [*by, *CELL, "radius"]

    def count_distinct_members(df: DataFrame, key_cols: list[str]) -> DataFrame:
        weight = (
            F.when(F.col("roamer").isNull(), F.sum("weight"))
            .otherwise(F.max("weight"))
            .alias("weight")
        )
        return (
            df.groupBy(*key_cols, "roamer")
            .agg(weight, aggregates[1])
            .groupBy(*key_cols)
            .agg(*aggregates)
        )

    def visit_level(candidates: DataFrame, box_centres: DataFrame) -> DataFrame:
        candidates = materialize(
            candidates.filter("near <= radius").selectExpr(
                *probes.columns, *CELL, "far <= radius AS covers"
            )
        )
        covered_counts.append(
            count_distinct_members(candidates.filter("covers"), box_keys).join(
                box_centres, [*by, *CELL]
            )
        )
        counted_members = (
            candidates.filter("covers AND roamer IS NOT NULL")
            .select(*box_keys, "roamer", "covers")
            .distinct()
        )
        partial_overlaps = candidates.filter("NOT covers").drop("covers")
        multi_location_probes = partial_overlaps.filter("roamer IS NOT NULL").join(
            counted_members, [*box_keys, "roamer"], "left"
        )
        multi_location_probes = multi_location_probes.withColumn(
            "weight", F.expr("IF(covers, 0, weight)")
        ).drop("covers")
        return partial_overlaps.filter("roamer IS NULL").unionByName(
            multi_location_probes
        )

    pairs = _traverse_box_tree(
        probes, centres.select(*by, "x", "y"), by, max(radii), leaf_size, visit_level
    )
    in_range = pairs.filter("distance <= radius").withColumns(
        {"x": F.col("other_x"), "y": F.col("other_y")}
    )
    group_cols = [*by, "x", "y", "radius"]
    partial_counts = union_all(
        part.select(*group_cols, "weight", "lowest")
        for part in [count_distinct_members(in_range, group_cols), *covered_counts]
    )
    return (
        partial_counts.groupBy(*group_cols)
        .agg(*aggregates)
        .withColumnRenamed("weight", "n_members")
    )


def nearest_within(
    centres: DataFrame,
    points: DataFrame,
    max_distance: float,
    leaf_size: int = POINTS_PER_LEAF,
) -> DataFrame:
    """Return the minimum distance ``nearest_m`` for each distinct centre ``(x, y)`` with a point within ``max_distance``."""

    def prune_boxes(candidates: DataFrame, _: DataFrame) -> DataFrame:
        bounded = candidates.filter(F.col("near") <= max_distance).withColumn(
            "best", F.min("far").over(Window.partitionBy("x", "y"))
        )
        return materialize(bounded.filter("near <= best").select("x", "y", *CELL))

    centres, locations = (
        side.select("x", "y").distinct() for side in (centres, points)
    )
    in_range = _traverse_box_tree(
        centres, locations, [], max_distance, leaf_size, prune_boxes
    ).filter(F.col("distance") <= max_distance)
    return in_range.groupBy("x", "y").agg(F.min("distance").alias("nearest_m"))


def _traverse_box_tree(
    probes: DataFrame,
    locations: DataFrame,
    by: list[str],
    max_distance: float,
    leaf_size: int,
    visit_level: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Pair each probe with the distinct locations in the leaf boxes it reaches, and add their ``distance``.

    ``visit_level`` receives the probes joined to the boxes of one tree level, and the locations in those
    boxes. It returns the probes that must descend into their box.
    """
    key_cols = [*by, *CELL]
    cell_size = float(max_distance)
    pairs = []
    probes = materialize(
        explode_nearby_cells(probes, metres(cell_size), metres(max_distance))
    )
    locations, boxes, max_box_count = _compute_bounding_boxes(
        with_cell_key(locations, metres(cell_size)), key_cols
    )
    while True:
        dense_boxes = boxes.filter(F.col("n_spots") > leaf_size)
        leaf_locations = locations.join(dense_boxes, key_cols, "left_anti").selectExpr(
            *key_cols, "x AS other_x", "y AS other_y"
        )
        pairs.append(probes.join(leaf_locations, key_cols))
        if max_box_count <= leaf_size:
            return union_all(pairs).withColumn(
                "distance", F.expr(distance("x - other_x", "y - other_y"))
            )
        cell_size /= _SPLIT_FACTOR
        dense_locations = (
            locations.join(dense_boxes, key_cols, "left_semi")
            .withColumn("parent", F.struct(*key_cols))
            .drop(*CELL)
        )
        locations, boxes, max_box_count = _compute_bounding_boxes(
            _assign_child_cells(dense_locations, cell_size), [*key_cols, "parent"]
        )
        candidates = (
            probes.withColumn("parent", F.struct(*key_cols))
            .drop(*key_cols)
            .join(boxes, "parent")
        )
        probes = visit_level(with_box_distances(candidates), locations)


def _assign_child_cells(locations: DataFrame, cell_size: float) -> DataFrame:
    """Assign each location to a child of its ``parent`` cell, clamped so rounding cannot put it outside the parent."""
    cell_cols = {"cell_size": F.lit(cell_size)}
    for axis in "xy":
        first_child = F.col(f"parent.cell_{axis}") * _SPLIT_FACTOR
        cell_cols[f"cell_{axis}"] = F.least(
            F.greatest(F.floor(F.col(axis) / cell_size), first_child),
            first_child + _SPLIT_FACTOR - 1,
        )
    return locations.withColumns(cell_cols)


def _compute_bounding_boxes(
    locations: DataFrame, key_cols: list[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized locations, the bounding box per key, and the maximum location count of any box."""
    locations = materialize(locations)
    boxes = locations.groupBy(*key_cols).agg(
        F.count("*").alias("n_spots"), *bounding_box()
    )
    boxes, metrics = materialize_with_metrics(boxes, most=F.max("n_spots"))
    return locations, boxes, metrics["most"] or 0
