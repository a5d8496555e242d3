"""Geometry functions for polygon columns.

A polygon is an array of parts (``piece`` in SQL), a part is an array of closed rings with the shell first,
and a ring is an array of ``struct<x, y>``. Rings may have either orientation. Functions take column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGON_TYPE = "array<array<array<struct<x: double, y: double>>>>"
BOUNDS = ("min_x", "min_y", "max_x", "max_y")


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _transform_rings_sql(polygon: str, body: str) -> str:
    return f"transform({polygon}, piece -> transform(piece, (ring, ring_no) -> {body}))"


def _transform_edges_sql(body: str) -> str:
    return f"zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> {body})"


# Measure y relative to the ring's first vertex to preserve floating-point precision far from the origin.
_TRAPEZOID_TERMS_SQL = _transform_edges_sql("(a.x - b.x) * (a.y - base + (b.y - base))")
_SIGNED_AREA_SQL = let(
    "base",
    "ring[0].y",
    f"aggregate({_TRAPEZOID_TERMS_SQL}, 0D, (total, term) -> total + term) / 2",
)
_INTERIOR_IS_LEFT_SQL = f"({_SIGNED_AREA_SQL} > 0) = (ring_no = 0)"


def is_well_formed(polygon: str) -> Column:
    """Check that no element is null or empty and that every ring is finite, closed and has at least 4 points."""
    return F.expr(
        f"""coalesce(size({polygon}) > 0 AND forall({polygon}, piece ->
        size(piece) > 0 AND forall(piece, ring ->
            size(ring) >= 4
            AND get(ring, 0).x = get(ring, size(ring) - 1).x
            AND get(ring, 0).y = get(ring, size(ring) - 1).y
            AND forall(ring, p -> abs(p.x) < double('inf') AND abs(p.y) < double('inf')))), false)"""
    )


def polygon_area(polygon: str) -> Column:
    """Compute the planar area of a well-formed polygon, excluding its holes."""
    ring_areas = _transform_rings_sql(
        polygon, f"IF(ring_no = 0, 1D, -1D) * abs({_SIGNED_AREA_SQL})"
    )
    return F.expr(
        f"aggregate(flatten({ring_areas}), 0D, (total, ring_area) -> total + ring_area)"
    )


def polygon_bounds(polygon: str) -> dict[str, Column]:
    """Return the bounding box as the four ``BOUNDS`` columns."""
    return {
        f"{agg}_{axis}": F.expr(f"array_{agg}(flatten(flatten({polygon})).{axis})")
        for agg in ("min", "max")
        for axis in "xy"
    }


def count_parts(polygon: str) -> dict[str, Column]:
    """Count a polygon's parts, holes and stored points. A null polygon yields null counts."""
    return {
        "n_pieces": F.expr(f"array_size({polygon})"),
        "n_holes": F.expr(f"array_size(flatten({polygon})) - array_size({polygon})"),
        "n_points": F.expr(f"array_size(flatten(flatten({polygon})))"),
    }


def orient_polygon(polygon: str) -> Column:
    """Orient shells counter-clockwise and holes clockwise."""
    return F.expr(
        _transform_rings_sql(
            polygon, f"IF({_INTERIOR_IS_LEFT_SQL}, ring, reverse(ring))"
        )
    )


def edges_sql(polygon: str) -> str:
    """Return SQL for all edges as ``struct<x0, y0, x1, y1, side>``, each directed from west to east.

    ``side`` is 1 if the interior lies north of the edge and -1 if it lies south. Adjacent polygons get
    the same four coordinates for a shared edge, so floating-point rounding is identical in any formula.
    """
    edges = _transform_edges_sql("""IF(a.x <= b.x,
        struct(a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1, hand AS side),
        struct(b.x AS x0, b.y AS y0, a.x AS x1, a.y AS y1, -hand AS side))""")
    return f"flatten(flatten({_transform_rings_sql(polygon, let('hand', f'IF({_INTERIOR_IS_LEFT_SQL}, 1, -1)', edges))}))"


def geometry_hash(polygon: str, crs: str = "''") -> Column:
    """Compute a 128-bit hash for deduplicating polygons, so that each distinct geometry is processed once."""
    return F.expr(
        f"struct(xxhash64({crs}, {polygon}) AS high, xxhash64({polygon}, {crs}) AS low)"
    )
