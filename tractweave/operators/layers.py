"""Project stored polygons, each with its own CRS, into a layer for spatial joins.

A *layer* has a ``geometry`` column in metres, null where the stored polygon is unusable, and the
four bounding box columns of that geometry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.functions.polygons import is_well_formed, polygon_area, polygon_bounds
from tractweave.functions.projection import (
    LON_LAT_CRS,
    UTM_CODE_PATTERN,
    UtmZone,
    any_zone_to_degrees,
    reproject_polygon,
)
from tractweave.operators.validity import polygon_validity_status


def is_usable(utm: UtmZone) -> Column:
    """Return whether ``geom`` is well formed and its ``crs`` is lon/lat or the target zone."""
    return F.coalesce(
        F.col("crs").isin(LON_LAT_CRS, utm.crs), F.lit(False)
    ) & is_well_formed("geom")


def unproject_other_utm_zones(polygons: DataFrame, utm: UtmZone) -> DataFrame:
    """Convert polygons stored in any other UTM zone to lon/lat, so they can be projected to the target zone."""
    is_other_zone = F.col("crs").rlike(rf"\A{UTM_CODE_PATTERN}\z") & (
        F.col("crs") != utm.crs
    )
    lon_lat_geom = F.when(
        is_well_formed("geom"), reproject_polygon("geom", any_zone_to_degrees("crs"))
    )
    converted = {"crs": F.lit(LON_LAT_CRS), "geom": lon_lat_geom}
    return polygons.withColumns(
        {
            name: F.when(is_other_zone, expr).otherwise(F.col(name))
            for name, expr in converted.items()
        }
    )


def with_validity_status(polygons: DataFrame, utm: UtmZone) -> DataFrame:
    """Add a ``verdict`` column with the validity status of each stored ``geom``."""
    return evaluate_once(
        polygons, verdict=polygon_validity_status("geom", is_usable(utm))
    )


def project_layer(
    polygons: DataFrame, utm: UtmZone, area_col: str, validate: bool = False
) -> DataFrame:
    """Add the projected ``geometry``, its area and its bounds, computed from ``crs`` and ``geom``.

    If ``validate`` is set, also add the validity status as ``verdict``.
    """
    projected = F.when(
        F.col("crs") == LON_LAT_CRS, reproject_polygon("geom", utm.to_metres())
    ).otherwise(F.col("geom"))
    columns = {"geometry": F.when(F.col("usable"), projected)}
    if validate:
        columns["verdict"] = polygon_validity_status("geom", F.col("usable"))
    layer = (
        polygons.withColumn("usable", is_usable(utm))
        .withColumns(columns)
        .drop("usable")
    )
    measured = layer.withColumns(
        {area_col: polygon_area("geometry"), **polygon_bounds("geometry")}
    )
    return measured.withMetadata("geometry", {"crs": utm.crs})


def filter_valid_polygons(layer: DataFrame) -> DataFrame:
    return layer.filter(F.col("verdict") == "valid")


def layer_utm(layer: DataFrame) -> UtmZone:
    """Return the UTM zone stored in the metadata of a layer's ``geometry`` column."""
    crs = layer.schema["geometry"].metadata.get("crs")
    if crs is None:
        raise ValueError("The geometry column does not say which CRS it is in")
    return UtmZone(crs)


def explode_rings(
    df: DataFrame, polygon_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode polygons into one row per ``ring``, with 1-based ``piece_no`` and ``ring_no``."""
    parts = df.select(*keep_cols, F.posexplode(polygon_col).alias("piece_at", "piece"))
    rings = parts.select(
        *keep_cols, "piece_at", F.posexplode("piece").alias("ring_at", "ring")
    )
    return rings.selectExpr(
        *keep_cols, "piece_at + 1 AS piece_no", "ring_at + 1 AS ring_no", "ring"
    )
