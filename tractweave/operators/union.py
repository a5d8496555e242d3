"""Compute the area and centroid of the union of a layer's polygons without constructing its geometry.

Each grid cell is split into vertical slabs at every edge endpoint and intersection. Within a slab
the edges are vertically ordered, so a running sum from south to north gives the coverage depth
(the number of overlapping polygons). Edges where the depth changes from or to zero bound the union.
A cell with many short edges is first split into vertical lanes, so an edge is only compared with
those above and below it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import prevent_broadcast, materialize
from tractweave.functions.segments import edge_height_at
from tractweave.operators.grid import (
    CELL,
    cell_sizes,
    explode_sizes_sql,
    polygon_cells,
    explode_strip_edges,
)

_ENDPOINT_COLUMNS = ("x0", "y0", "x1", "y1")
_LANE_KEY = (*CELL, "lane_west", "lane_east")
_EDGES_PER_LANE = 8


def union_centroid(layer: DataFrame) -> DataFrame:
    """Return one row with ``union_area_m2``, ``centre_x`` and ``centre_y`` for an indexed layer of valid polygons."""
    edges = prevent_broadcast(
        materialize(_explode_edges_to_lanes(materialize(_edges_by_cell(layer))))
    )
    slab_window = Window.partitionBy(*CELL, "from_x").orderBy(F.expr("h0 + h1"))
    running_window = slab_window.rowsBetween(Window.unboundedPreceding, 0)
    slab_edges = (
        _split_into_slabs(edges)
        .join(edges, list(_LANE_KEY))
        .filter("e.x0 <= from_x AND e.x1 >= to_x")
        .selectExpr(
            "*",
            f"{_clamped_height_sql('from_x')} AS h0",
            f"{_clamped_height_sql('to_x')} AS h1",
        )
        .withColumns(
            {
                "depth": F.sum("step").over(running_window),
                "coarse_depth": F.sum("coarse_step").over(running_window),
            }
        )
    )
    # Area covered by a polygon on a coarser grid is counted on that grid, so exclude it here.
    covered_below = "depth - step > 0 AND coarse_depth - coarse_step <= 0"
    covered_above = "depth > 0 AND coarse_depth <= 0"
    trapezoids = slab_edges.selectExpr(
        "*", f"(int({covered_below}) - int({covered_above})) * (to_x - from_x) AS width"
    )
    moments = trapezoids.selectExpr("*", "width * (h0 + h1) / 2 AS area").selectExpr(
        "area",
        "area * from_x + width * (to_x - from_x) * (h0 + 2 * h1) / 6 AS moment_x",
        "area * (cell_y + 1D) * cell_size + width * (h0 * h0 + h0 * h1 + h1 * h1) / 6 AS moment_y",
    )
    return moments.selectExpr(
        "coalesce(sum(area), 0D) AS union_area_m2",
        "try_divide(sum(moment_x), sum(area)) AS centre_x",
        "try_divide(sum(moment_y), sum(area)) AS centre_y",
    )


def _clamped_height_sql(x: str) -> str:
    """Build SQL for an edge's height at ``x``, clamped to its cell.

    Height is relative to the cell's northern boundary, so edges north of the cell contribute nothing.
    """
    return f"least(greatest({edge_height_at('e', x, '(cell_y + 1D) * cell_size')}, -cell_size), 0D)"


def _edges_by_cell(layer: DataFrame) -> DataFrame:
    """Return the edges ``e`` in or south of each cell, with the change in depth across each as ``step``.

    Identical edges are merged: shared borders cancel out, and duplicate polygons collapse into one.
    """
    native_cells = polygon_cells(layer, [])
    strips = native_cells.withColumn("is_coarse", F.lit(False))
    if len(cell_sizes(layer)) > 1:
        parents = (
            native_cells.select(*CELL)
            .distinct()
            .selectExpr("*", f"{explode_sizes_sql(cell_sizes(layer))} AS parent_size")
            .filter("parent_size > cell_size")
            .selectExpr(
                "*",
                *(
                    f"floor((cell_{axis} + 0.5) * cell_size / parent_size) AS parent_{axis}"
                    for axis in "xy"
                ),
            )
        )
        parent_key = dict(zip(CELL, ("parent_size", "parent_x", "parent_y")))
        coarse = parents.join(
            prevent_broadcast(native_cells.withColumnsRenamed(parent_key)),
            list(parent_key.values()),
        )
        strips = strips.unionByName(
            coarse.select(*native_cells.columns, F.lit(True).alias("is_coarse"))
        )
    return (
        explode_strip_edges(strips)
        .select(*CELL, "is_coarse", "e.*")
        .filter("x0 < x1 AND least(y0, y1) < (cell_y + 1D) * cell_size")
        .groupBy(*CELL, *_ENDPOINT_COLUMNS)
        .agg(
            F.expr("sum(IF(is_coarse, 0, side))").alias("step"),
            F.expr("sum(IF(is_coarse, side, 0))").alias("coarse_step"),
        )
        .filter("step != 0 OR coarse_step != 0")
        .select(*CELL, F.struct(*_ENDPOINT_COLUMNS).alias("e"), "step", "coarse_step")
    )


def _explode_edges_to_lanes(edges: DataFrame) -> DataFrame:
    """Explode each edge to one row per lane it overlaps. Lanes are at least as wide as the cell's average edge."""
    west = "greatest(e.x0, cell_x * cell_size)"
    east = "least(e.x1, (cell_x + 1D) * cell_size)"
    overlapping_edges = edges.filter(f"{west} < {east}")
    target_width = f"greatest(avg({east} - {west}), (max({east}) - min({west})) * {_EDGES_PER_LANE} / count(*), 1e-3)"
    widths = overlapping_edges.groupBy(*CELL).agg(
        F.expr(f"least(pow(2, ceil(log2({target_width}))), cell_size) AS width")
    )
    lane_sql = (
        f"explode(sequence(floor({west} / width), ceil({east} / width) - 1)) AS lane"
    )
    exploded = overlapping_edges.join(widths, list(CELL)).selectExpr("*", lane_sql)
    return exploded.selectExpr(
        *edges.columns, "lane * width AS lane_west", "(lane + 1) * width AS lane_east"
    )


def _split_into_slabs(edges: DataFrame) -> DataFrame:
    """Split each lane into intervals ``from_x`` to ``to_x`` in which no edge ends, crosses another or exits the cell."""
    exit_x_sql = "e.x0 + (e.x1 - e.x0) * try_divide((cell_y + {}D) * cell_size - e.y0, e.y1 - e.y0)"
    endpoints = edges.selectExpr(
        "*",
        f"explode(array(e.x0, e.x1, {exit_x_sql.format(0)}, {exit_x_sql.format(1)})) AS cut",
    )
    edges_in_cell = edges.filter("greatest(e.y0, e.y1) > cell_y * cell_size")
    crossings = (
        edges_in_cell.select(*_LANE_KEY, "e")
        .join(edges_in_cell.select(*_LANE_KEY, F.col("e").alias("f")), list(_LANE_KEY))
        .filter("e.x0 <= f.x0 AND f.x0 < e.x1")
        .selectExpr("*", "least(e.x1, f.x1) AS east")
        .selectExpr(
            "*",
            f"{edge_height_at('e', 'f.x0', 'f.y0')} AS gap0",
            f"{edge_height_at('e', 'east', 'f.y0')} - {edge_height_at('f', 'east', 'f.y0')} AS gap1",
        )
        .filter("gap0 * gap1 < 0")
        .selectExpr(
            *_LANE_KEY, "f.x0 + (east - f.x0) * try_divide(gap0, gap0 - gap1) AS cut"
        )
    )
    split_points = (
        endpoints.filter("cut BETWEEN e.x0 AND e.x1")
        .select(*_LANE_KEY, "cut")
        .unionByName(crossings)
    )
    slab_starts = split_points.selectExpr(
        *_LANE_KEY, "least(greatest(cut, lane_west), lane_east) AS from_x"
    )
    lane_window = Window.partitionBy(*_LANE_KEY).orderBy("from_x")
    return slab_starts.withColumn("to_x", F.lead("from_x").over(lane_window)).filter(
        "from_x < to_x"
    )
