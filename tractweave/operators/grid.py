"""Grid index that turns spatial joins into equi-joins (Patel and DeWitt, SIGMOD 1996).

In an *indexed* layer, each polygon is split into north-south ``strips``, one per grid column. A strip
holds its bounds (``west``, ``east``, ``south``, ``north``) and the edges that intersect it, bucketed
into narrower ``lanes``. This is enough for vertical ray casting and area integrals, so joins never
process a polygon's full geometry for each candidate pair, however many vertices it has.

Polygons much larger than a cell use a coarser cell size, stored in ``own_size``. This caps the
fan-out at about a thousand rows per polygon, even for one with an outlier vertex.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize_with_metrics
from tractweave.functions.polygons import edges_sql, let

CELL = ("cell_size", "cell_x", "cell_y")
INDEX_COLUMNS = ("own_size", "strips")

MAX_CELLS_ACROSS = 32
LEVEL_RATIO = 16
EDGES_PER_LANE = 8
MAX_LANES = 64
# An index with up to this many edge entries, about 30 MB, is broadcast.
BROADCAST_EDGES = 500_000
EDGES_PER_TASK = 100_000
MANY_DUPLICATES_THRESHOLD = 32


def index_layer(layer: DataFrame, cell_m: float) -> DataFrame:
    """Build and materialize a layer's strip index. Filters and projections of the result stay indexed.

    ``cell_m`` only affects performance, and works best at about twice the width of a typical polygon.
    It is rounded to a power of two so that cell and lane boundaries are exact in floating point.
    """
    base_size = 2.0 ** round(math.log2(cell_m))
    extent = "greatest(max_x - min_x, max_y - min_y)"
    level = f"ceil(log({LEVEL_RATIO}, greatest({extent} / {MAX_CELLS_ACROSS * base_size}D, 1D)))"
    size_sql = f"IF({extent} < double('inf'), {base_size}D * pow({LEVEL_RATIO}, {level}), NULL)"
    entry_count_sql = """aggregate(strips, 0L, (total, strip) ->
        total + size(flatten(strip.lanes)) * (floor(strip.north / own_size) - floor(strip.south / own_size) + 1))"""
    sized = layer.selectExpr("*", f"{size_sql} AS own_size")
    indexed, metrics = materialize_with_metrics(
        sized.selectExpr("*", f"IF(own_size IS NULL, NULL, {_strips_sql()}) AS strips"),
        sizes=F.collect_set("own_size"),
        entries=F.expr(f"sum({entry_count_sql})"),
        commonest=F.expr(
            "approx_top_k(IF(own_size IS NULL, NULL, xxhash64(geometry)), 2, 1000)"
        ),
    )
    metadata = {
        "sizes": sorted(metrics["sizes"]) or [base_size],
        "entries": metrics["entries"] or 0,
        "copies": max(
            (count for digest, count in metrics["commonest"] if digest is not None),
            default=1,
        ),
    }
    return indexed.withMetadata("strips", metadata)


def _strips_sql() -> str:
    west = "greatest(min_x, border)"
    east = "least(max_x, border + own_size)"
    lanes = _map_grid_columns_sql(
        west, east, "lane_width", _edges_in_column_sql("inside", "lane_width")
    )
    strip = f"""struct(
        {west} AS west, {east} AS east,
        least(array_min(inside.y0), array_min(inside.y1)) AS south,
        greatest(array_max(inside.y0), array_max(inside.y1)) AS north,
        lane_width AS lane_width, {lanes} AS lanes)"""
    strips = _map_grid_columns_sql(
        "min_x",
        "max_x",
        "own_size",
        let("inside", _edges_in_column_sql("edges", "own_size"), strip),
    )
    target_width = f"greatest((max_x - min_x) * {EDGES_PER_LANE} / size(edges), own_size / {MAX_LANES})"
    lane_width = f"least(pow(2, ceil(log2({target_width}))), own_size)"
    return let("edges", edges_sql("geometry"), let("lane_width", lane_width, strips))


def _map_grid_columns_sql(west: str, east: str, width: str, body: str) -> str:
    """Return SQL that evaluates ``body`` per grid column, west to east, with ``border`` as its western boundary."""
    borders = f"transform(sequence(floor({west} / {width}), floor({east} / {width})), k -> k * {width})"
    return f"transform({borders}, border -> {body})"


def _edges_in_column_sql(edges: str, width: str) -> str:
    return f"filter({edges}, e -> e.x1 >= border AND e.x0 < border + {width})"


def _get_index_metadata(layer: DataFrame) -> dict:
    if "strips" not in layer.columns or not layer.schema["strips"].metadata:
        raise ValueError("The layer is not indexed; pass it through index_layer first")
    return layer.schema["strips"].metadata


def cell_sizes(layer: DataFrame) -> list[float]:
    """Return the cell sizes of an indexed layer in ascending order. Most layers have only one."""
    return _get_index_metadata(layer)["sizes"]


def explode_sizes_sql(sizes: Sequence[float]) -> str:
    """Return a SQL expression that generates one row per distinct size."""
    literals = [metres(size) for size in sorted(set(sizes))]
    return (
        literals[0] if len(literals) == 1 else f"explode(array({', '.join(literals)}))"
    )


def is_broadcastable(layer: DataFrame) -> bool:
    """Return whether the measured size of a layer's index is small enough to broadcast."""
    return _get_index_metadata(layer)["entries"] <= BROADCAST_EDGES


def has_many_duplicates(layer: DataFrame) -> bool:
    """Return whether any polygon is repeated often enough that the layer should be deduplicated for joins."""
    return _get_index_metadata(layer)["copies"] >= MANY_DUPLICATES_THRESHOLD


def join_hint(layer: DataFrame) -> str:
    """Return the join hint for a layer's cells. Spark's size estimate does not account for their fan-out."""
    return "broadcast" if is_broadcastable(layer) else "merge"


def coalesce_small_layer(layer: DataFrame) -> DataFrame:
    """Coalesce the partitions of a small layer, where task startup overhead would otherwise dominate."""
    return layer.coalesce(
        min(_get_index_metadata(layer)["entries"] // EDGES_PER_TASK + 1, 2**30)
    )


def polygon_cells(
    layer: DataFrame, keep_cols: Sequence[str], cell_size: str = "own_size"
) -> DataFrame:
    """Return one row per ``strip`` and ``CELL`` that its bounds overlap. ``cell_size`` is any SQL expression."""
    strips = layer.selectExpr(
        *keep_cols, f"{cell_size} AS cell_size", "explode(strips) AS strip"
    )
    cell_x_sql = (
        "floor(strip.west / cell_size)"
        if cell_size == "own_size"
        else span("strip.west", "strip.east")
    )
    cell_y_sql = span("strip.south", "strip.north")
    return strips.selectExpr("*", f"{cell_x_sql} AS cell_x").selectExpr(
        "*", f"{cell_y_sql} AS cell_y"
    )


def explode_strip_edges(cells: DataFrame) -> DataFrame:
    """Explode each row's ``strip`` into one row per edge ``e``, deduplicating edges that span several lanes."""
    edges = cells.selectExpr(
        "*", "posexplode(strip.lanes) AS (lane, edges)"
    ).selectExpr("*", "explode(edges) AS e")
    return edges.filter(f"lane = 0 OR e.x0 >= {lane_border_sql('strip', 'lane')}")


def lane_index_sql(strip: str, x: str) -> str:
    """Return SQL for the index of the lane containing ``x``, which must lie within the strip."""
    return f"int(floor({x} / {strip}.lane_width) - floor({strip}.west / {strip}.lane_width))"


def lane_border_sql(strip: str, lane_index: str) -> str:
    """Return SQL for the western boundary of the lane at ``lane_index``."""
    return f"(floor({strip}.west / {strip}.lane_width) + {lane_index}) * {strip}.lane_width"


def with_cell_key(points: DataFrame, cell_size: str) -> DataFrame:
    """Add the ``CELL`` key of each point ``(x, y)``. ``cell_size`` is a SQL expression."""
    sized = points.selectExpr("*", f"{cell_size} AS cell_size")
    return sized.selectExpr(
        "*", "floor(x / cell_size) AS cell_x", "floor(y / cell_size) AS cell_y"
    )


def explode_nearby_cells(points: DataFrame, cell_size: str, radius: str) -> DataFrame:
    """Return one row per point and ``CELL`` in the square extending ``radius`` to each side of the point."""
    points = points.selectExpr("*", f"{cell_size} AS cell_size")
    for axis in "xy":
        points = points.selectExpr(
            "*", f"{span(f'{axis} - {radius}', f'{axis} + {radius}')} AS cell_{axis}"
        )
    return points


def metres(length: float) -> str:
    """Format a length as a SQL double literal."""
    return f"{float(length)!r}D"


def span(low: str, high: str) -> str:
    """Return a SQL expression that generates one row per cell index between two coordinates."""
    return f"explode(sequence(floor(({low}) / cell_size), floor(({high}) / cell_size)))"
