"""Point-in-polygon and nearest-polygon joins against an indexed layer.

Points have ``x`` and ``y`` in metres, in the layer's coordinate system. A layer whose measured index
size is small is broadcast. Otherwise both sides are shuffled by cell. A hot cell then has many points
but only a few polygon rows, which is the case that adaptive skew join handling can split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import materialize
from tractweave.functions.segments import distance_to_edge
from tractweave.operators import grid
from tractweave.operators.copies import summarize_with_dedup
from tractweave.operators.grid import CELL, metres

DISTANCE_TIE_M = 1e-6
NUM_STREAM_SALTS = 8

# Ray casting, with the ray pointing north. The sign flips at every edge that the ray crosses, and
# stays 0 once the point is found on an edge. An edge's eastern endpoint belongs to the next edge.
_POINT_IN_POLYGON_SQL = """aggregate(edges, 1D, (sign, e) -> CASE
    WHEN x < e.x0 OR x > e.x1 THEN sign
    WHEN x < e.x1 THEN sign * signum((e.x1 - e.x0) * (y - e.y0) - (e.y1 - e.y0) * (x - e.x0))
    WHEN y = e.y1 OR (x = e.x0 AND y >= least(e.y0, e.y1) AND y <= greatest(e.y0, e.y1)) THEN 0D
    ELSE sign
END) <= 0"""


def join_points_to_polygons(
    points: DataFrame, layer: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per point and containing polygon, with the polygon's ``keep_cols``.

    Boundaries are inclusive, so a point on a shared boundary matches every adjacent polygon.
    Containment follows the even-odd rule, so it is also defined for invalid polygons. ``points``
    may be a streaming DataFrame.
    """
    return (
        _join_candidate_strips(points, layer, keep_cols, "inner")
        .filter(_POINT_IN_POLYGON_SQL)
        .drop("edges")
    )


def join_points_by_distinct_location(
    points: DataFrame, layer: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Join like :func:`join_points_to_polygons`, optimized for tables with many rows per location.

    Only distinct locations are shuffled by cell. The full rows are joined back on location, which
    spreads a dense area such as a market over one join key per location.
    """
    if grid.is_broadcastable(layer):
        return join_points_to_polygons(points, layer, keep_cols)
    points = materialize(points)
    return points.join(
        join_points_to_polygons(points.select("x", "y").distinct(), layer, keep_cols),
        ["x", "y"],
    )


def sum_sites_by_polygon(
    sites: DataFrame,
    layer: DataFrame,
    keep_cols: Sequence[str],
    value_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the sites' ``value_col``, grouped by the polygon's ``keep_cols`` and the site's ``by`` columns.

    If ``keep_cols`` do not uniquely identify a polygon, a group's sum may be split across several rows.
    """

    def sum_per_polygon(polygons: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return (
            join_points_to_polygons(sites, polygons, key_cols)
            .groupBy(*key_cols, *by)
            .agg(F.sum(value_col).alias(value_col))
        )

    return summarize_with_dedup(layer, keep_cols, sum_per_polygon)


def aggregate_containing_polygons(
    points: DataFrame, layer: DataFrame, keep_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct row of ``points``, with aggregates over its containing polygons.

    Unmatched points are retained. The aggregates must ignore nulls, as ``count`` and ``min`` do.
    """
    candidates = _join_candidate_strips(points, layer, keep_cols, "left").withColumn(
        "holds", F.expr(_POINT_IN_POLYGON_SQL)
    )
    masked = candidates.withColumns(
        {name: F.when(F.col("holds"), F.col(name)) for name in keep_cols}
    )
    return masked.groupBy(*points.columns).agg(*aggregates)


def _join_candidate_strips(
    points: DataFrame, layer: DataFrame, keep_cols: Sequence[str], how: str
) -> DataFrame:
    """Join each point to the strips whose bounding box contains it, adding the ``edges`` in the point's lane."""
    probes = grid.with_cell_key(points, grid.explode_sizes_sql(grid.cell_sizes(layer)))
    cells, join_keys = grid.polygon_cells(layer, keep_cols), CELL
    if points.isStreaming and not grid.is_broadcastable(layer):
        # Stateful streaming queries get no adaptive execution, so salt the join key to split hot cells.
        probes = probes.selectExpr("*", f"pmod(hash(*), {NUM_STREAM_SALTS}) AS salt")
        cells, join_keys = cells.selectExpr(
            "*", f"explode(sequence(0, {NUM_STREAM_SALTS - 1})) AS salt"
        ), (*CELL, "salt")
    strips = cells.selectExpr(
        *keep_cols, "strip.*", *(f"{name} AS strip_{name}" for name in join_keys)
    )
    same_cell_sql = " AND ".join(f"{name} = strip_{name}" for name in join_keys)
    join_condition = F.expr(
        f"{same_cell_sql} AND x >= west AND x <= east AND y >= south AND y <= north"
    )
    # The single-row explode stops the ray-casting filter from being pushed into the join, so the join can use codegen.
    return probes.join(
        strips.hint(grid.join_hint(layer)), join_condition, how
    ).selectExpr(
        *(f"`{name}`" for name in points.columns),
        *keep_cols,
        "explode(array(lanes[int(floor(x / lane_width) - floor(west / lane_width))])) AS edges",
    )


def nearest_polygon(
    sites: DataFrame, layer: DataFrame, id_col: str, max_distance: float
) -> DataFrame:
    """For each ``(x, y)``, find the polygon with the nearest boundary and the ``distance_m`` to it.

    Ties are broken by lowest id. Sites with no boundary within ``max_distance`` are omitted.
    """
    sizes_sql = grid.explode_sizes_sql(
        [max(size, max_distance) for size in grid.cell_sizes(layer)]
    )
    probes = grid.explode_nearby_cells(
        sites.select("x", "y"), sizes_sql, metres(max_distance)
    )
    cells = grid.polygon_cells(
        layer, [id_col], f"greatest(own_size, {metres(max_distance)})"
    )
    bbox_distance_sql = "hypot(greatest(strip.west - x, x - strip.east, 0D), greatest(strip.south - y, y - strip.north, 0D))"
    candidates = probes.join(cells.hint(grid.join_hint(layer)), list(CELL))
    distances = (
        grid.explode_strip_edges(
            candidates.filter(
                f"{bbox_distance_sql} <= {metres(max_distance + DISTANCE_TIE_M)}"
            )
        )
        .groupBy("x", "y", id_col)
        .agg(F.expr(f"min({distance_to_edge('e', 'x', 'y')}) AS own_distance"))
    )
    return (
        distances.withColumn(
            "distance_m", F.min("own_distance").over(Window.partitionBy("x", "y"))
        )
        .filter(
            f"distance_m <= {metres(max_distance)} AND own_distance <= distance_m + {metres(DISTANCE_TIE_M)}"
        )
        .groupBy("x", "y")
        .agg(F.min(id_col).alias(id_col), F.min("distance_m").alias("distance_m"))
    )
