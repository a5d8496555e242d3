"""Serialization of polygon columns to GeoJSON (RFC 7946)."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def geometry_type(polygon: str) -> Column:
    n_parts = F.array_size(polygon)
    return F.when(n_parts == 1, "Polygon").when(n_parts > 1, "MultiPolygon")


def to_geojson_geometry(polygon: str) -> Column:
    """Serialize a lon/lat polygon as a GeoJSON geometry. A null polygon yields null."""
    coords_template = (
        "transform({piece}, ring -> transform(ring, p -> array(p.x, p.y)))"
    )
    polygon_coords = coords_template.format(piece=f"{polygon}[0]")
    multipolygon_coords = (
        f"transform({polygon}, piece -> {coords_template.format(piece='piece')})"
    )
    return F.expr(f"""CASE
        WHEN size({polygon}) = 1 THEN to_json(struct('Polygon' AS type, {polygon_coords} AS coordinates))
        WHEN size({polygon}) > 1 THEN to_json(struct('MultiPolygon' AS type, {multipolygon_coords} AS coordinates))
    END""")


def feature_json(geometry: Column, *properties: Column | str) -> Column:
    """Build a single-line GeoJSON Feature from :func:`to_geojson_geometry` output, keeping null properties."""
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":'),
        F.coalesce(geometry, F.lit("null")),
        F.lit("}"),
    )
