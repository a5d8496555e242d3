"""Exact polygon intersection areas, computed as sums over edge pairs.

A polygon's area is the area below its upper edges minus the area below its lower edges. The
intersection area of two polygons is therefore a signed sum, over pairs of one edge from each, of
the area below both edges. This needs no polygon clipping and no special cases for concave shapes,
holes or multipolygons, and the sum can be partitioned freely across strips and tasks.

Layers must be indexed and contain only valid polygons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.segments import (
    edge_height_at,
    mean_positive_part,
    mean_clamped,
)
from tractweave.operators import grid
from tractweave.operators.grid import CELL, metres

_CELL_MIN_Y_SQL = "cell_y * cell_size"


def overlay(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Compute the intersection area ``shared_m2`` for every candidate pair of nearby polygons.

    ``left_cols`` and ``right_cols`` must uniquely identify each side's polygons and must not share names.
    Non-overlapping pairs get an area within rounding error of 0, so callers should apply a threshold.
    """
    group_cols = [*left_cols, *right_cols]
    strip_pairs = _find_candidate_strip_pairs(left, right, left_cols, right_cols)
    # The area below both edges is the area below the first, minus the part that lies above the
    # second. The first term cancels between the other polygon's upper and lower edges.
    area_sql = f"-sign * width * {mean_positive_part('a0 - b0', 'a1 - b1')}"
    return (
        _edge_pairs(strip_pairs, group_cols)
        .groupBy(*group_cols)
        .agg(F.expr(f"sum({area_sql}) AS shared_m2"))
    )


def overlay_by_cell(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    cell_size: float,
) -> DataFrame:
    """Compute intersection areas like :func:`overlay`, per ``cell_x`` and ``cell_y`` of a regular grid."""
    group_cols = [*left_cols, *right_cols, "cell_x", "cell_y"]
    size_sql = metres(cell_size)
    # Join the strips before exploding them by cell, so that the exploded rows are never shuffled.
    cells = (
        _find_candidate_strip_pairs(left, right, left_cols, right_cols)
        .filter("floor(greatest(strip.west, other.west) / cell_size) = cell_x")
        .selectExpr(
            *left_cols, *right_cols, "strip", "other", f"{size_sql} AS cell_size"
        )
    )
    for axis, low, high in (("x", "west", "east"), ("y", "south", "north")):
        cell_range_sql = grid.span(
            f"greatest(strip.{low}, other.{low})", f"least(strip.{high}, other.{high})"
        )
        cells = cells.selectExpr("*", f"{cell_range_sql} AS cell_{axis}")
    # The lower envelope of two edges is linear on either side of their intersection point.
    split_edges = _edge_pairs(cells, group_cols).selectExpr(
        "*",
        "IF((a0 - b0) * (a1 - b1) < 0, (a0 - b0) / ((a0 - b0) - (a1 - b1)), 0D) AS part",
        "least(a0 + part * (a1 - a0), b0 + part * (b1 - b0)) AS bend",
    )
    mean_before = mean_clamped("least(a0, b0)", "bend", size_sql)
    mean_after = mean_clamped("bend", "least(a1, b1)", size_sql)
    area_sql = f"sign * width * (part * {mean_before} + (1 - part) * {mean_after})"
    return split_edges.groupBy(*group_cols).agg(F.expr(f"sum({area_sql}) AS shared_m2"))


def cut_by_grid(
    layer: DataFrame, keep_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Compute the intersection area ``shared_m2`` of each polygon with each grid cell that its strips overlap."""
    keep_cols = [*keep_cols, "cell_x", "cell_y"]
    return (
        grid.explode_strip_edges(
            grid.polygon_cells(layer, keep_cols[:-2], metres(cell_size))
        )
        .selectExpr(
            "*",
            "greatest(e.x0, strip.west, cell_x * cell_size) AS from_x",
            "least(e.x1, strip.east, (cell_x + 1D) * cell_size) AS to_x",
        )
        .filter("from_x < to_x")
        .selectExpr(
            "*",
            f"{edge_height_at('e', 'from_x', _CELL_MIN_Y_SQL)} AS h0",
            f"{edge_height_at('e', 'to_x', _CELL_MIN_Y_SQL)} AS h1",
        )
        .groupBy(*keep_cols)
        .agg(
            F.expr(
                f"sum(-e.side * (to_x - from_x) * {mean_clamped('h0', 'h1', 'cell_size')}) AS shared_m2"
            )
        )
    )


def _find_candidate_strip_pairs(
    left: DataFrame,
    right: DataFrame,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
) -> DataFrame:
    """Find ``strip`` and ``other`` pairs with overlapping bounding boxes, using the layers' own index grids."""
    level_cols = ["left_size", "right_size"]
    left_sizes, right_sizes = (
        grid.explode_sizes_sql(grid.cell_sizes(layer)) for layer in (left, right)
    )
    left_levels = grid.coalesce_small_layer(left).selectExpr(
        "*", "own_size AS left_size", f"{right_sizes} AS right_size"
    )
    right_levels = right.selectExpr(
        "*", "own_size AS right_size", f"{left_sizes} AS left_size"
    )
    # Join each pair of polygons on the coarser of their two grids.
    left_cells = grid.polygon_cells(
        left_levels, [*left_cols, *level_cols], "greatest(left_size, right_size)"
    )
    right_cells = grid.polygon_cells(
        right_levels, [*right_cols, *level_cols], "greatest(left_size, right_size)"
    )
    strip_pairs = _join_strips(
        left_cells, right_cells.hint(grid.join_hint(right)), [*level_cols, *CELL]
    )
    # Deduplicate by keeping each strip pair only in the southernmost cell that both overlap.
    return strip_pairs.filter(
        "floor(greatest(strip.south, other.south) / cell_size) = cell_y"
    )


def _join_strips(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join each ``strip`` to every ``other`` strip in the same cell with an overlapping bounding box."""
    return (
        left.join(right.withColumnRenamed("strip", "other"), list(join_keys))
        .filter("strip.west < other.east AND other.west < strip.east")
        .filter("strip.south < other.north AND other.south < strip.north")
    )


def _edge_pairs(strip_pairs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode strip pairs into one row per edge pair and lane where the x ranges overlap by a positive ``width``.

    ``a0``, ``a1``, ``b0`` and ``b1`` are the heights of the two edges above the bottom of the
    cell, at the endpoints of that overlap.
    """
    return (
        grid.explode_strip_edges(strip_pairs)
        .selectExpr(
            "*",
            "greatest(e.x0, strip.west, other.west, cell_x * cell_size) AS west",
            "least(e.x1, strip.east, other.east, (cell_x + 1D) * cell_size) AS east",
        )
        .filter("west < east")
        .selectExpr(
            "*",
            f"explode(sequence({grid.lane_index_sql('other', 'west')}, {grid.lane_index_sql('other', 'east')})) AS k",
        )
        .selectExpr("*", "explode(other.lanes[k]) AS f")
        .filter("west < f.x1 AND f.x0 < east")
        .selectExpr(
            "*",
            f"greatest(west, f.x0, {grid.lane_border_sql('other', 'k')}) AS from_x",
            f"least(east, f.x1, {grid.lane_border_sql('other', 'k + 1')}) AS to_x",
        )
        .filter("from_x < to_x")
        .selectExpr(
            *keep_cols,
            "e.side * f.side AS sign",
            "to_x - from_x AS width",
            f"{edge_height_at('e', 'from_x', _CELL_MIN_Y_SQL)} AS a0",
            f"{edge_height_at('e', 'to_x', _CELL_MIN_Y_SQL)} AS a1",
            f"{edge_height_at('f', 'from_x', _CELL_MIN_Y_SQL)} AS b0",
            f"{edge_height_at('f', 'to_x', _CELL_MIN_Y_SQL)} AS b1",
        )
    )
