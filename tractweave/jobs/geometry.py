"""Jobs for polygon layer processing, reprojection and spatial joins."""

from pyspark.sql import DataFrame, SparkSession

from tractweave.execution import spread
from tractweave.functions.polygons import BOUNDS
from tractweave.functions.projection import UtmZone, project_points_to_utm
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators.contiguity import shared_vertex_links
from tractweave.operators.layers import (
    unproject_other_utm_zones,
    project_layer,
    filter_valid_polygons,
    with_validity_status,
)
from tractweave.operators.point_join import join_points_to_polygons
from tractweave.operators.tabular import union_all
from tractweave.plans import boundaries, crime
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import write_table


def prepare_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Derive census zone keys, project to UTM and compute areas. The written table also includes geometry."""
    zones = boundaries.prepare_zones(
        Territory(spark, data_dir).zone_polygons(), settings.utm
    )
    written_df = write_table(
        zones, resolve_output_folder(spark, output_dir, "layers"), "prepare_zones"
    )
    return written_df.select(
        "zone_fid", "cvegeo", "cve_ageb", "ageb_area_total", *BOUNDS
    )


def prepare_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rename neighbourhood columns, project to UTM and compute areas. The written table also includes geometry."""
    units = boundaries.prepare_units(
        Territory(spark, data_dir).unit_polygons(), settings.utm
    )
    return write_table(
        units, resolve_output_folder(spark, output_dir, "layers"), "prepare_units"
    ).drop("geometry")


def geometry_validity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate every polygon in both layers, reporting why invalid ones are excluded from overlays."""
    return with_validity_status(_read_both_layers(spark, data_dir), settings.utm).drop(
        "crs", "geom"
    )


def convert_layers_between_utm_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_crs: str = "EPSG:32615",
) -> DataFrame:
    """Reproject both layers from lon/lat or any UTM zone to ``target_crs``. The written table also includes geometry."""
    utm = UtmZone(target_crs)
    polygons = _read_both_layers(spark, data_dir).selectExpr("*", "crs AS source_crs")
    reprojected = project_layer(
        unproject_other_utm_zones(polygons, utm), utm, "area_m2"
    ).drop("crs", "geom")
    return write_table(
        reprojected,
        resolve_output_folder(spark, output_dir, "layers"),
        "converted_layers",
    ).drop("geometry")


def _read_both_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    territory = Territory(spark, data_dir)
    polygons = union_all(
        territory.read(f"{layer}_polygons").selectExpr(
            f"'{layer}' AS layer_name", f"{layer}_fid AS fid", "crs", "geom"
        )
        for layer in ("zone", "unit")
    )
    return spread(polygons)


def reproject_reports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute UTM easting and northing, in metres, for crime reports within the projection's valid range."""
    points = project_points_to_utm(
        Territory(spark, data_dir).read("crime_reports"), settings.utm
    )
    return points.selectExpr(
        "report_id", "latitud", "longitud", "x AS easting", "y AS northing"
    )


def reproject_unit_vertices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every neighbourhood vertex in both UTM and lon/lat coordinates, regardless of its source CRS."""
    return boundaries.vertices_in_utm_and_lonlat(
        Territory(spark, data_dir).read("unit_polygons"), "unit_fid", settings.utm
    )


def point_in_polygon_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each crime report to every zone that contains it, including points on the boundary."""
    territory = Territory(spark, data_dir, settings)
    points = project_points_to_utm(territory.read("crime_reports"), settings.utm)
    return join_points_to_polygons(points, territory.zones(), ["zone_fid"]).select(
        "report_id", "latitud", "longitud", "zone_fid"
    )


def nearest_zone(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_distance_m: float = 1000,
) -> DataFrame:
    """Find the nearest zone within ``max_distance_m`` for reports outside all zones, to avoid dropping them."""
    territory = Territory(spark, data_dir, settings)
    return crime.nearest_zones(
        territory.read("crime_reports"), territory.zones(), max_distance_m
    )


def overlay_intersection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the intersection area of each overlapping neighbourhood-zone pair."""
    zones, units = Territory(spark, data_dir, settings).zones_and_units()
    return boundaries.intersect_layers(units, zones).selectExpr(
        "unit_fid",
        "zone_fid",
        "fragmento_area",
        "area_m2 AS unit_area",
        "ageb_area_total AS zone_area",
    )


def unit_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find overlapping neighbourhoods, whose shared population is double-counted."""
    return boundaries.overlapping_units(
        Territory(spark, data_dir, settings).units(validate=True)
    )


def union_centroid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the area and centroid of the union of all neighbourhoods, for centring maps."""
    return boundaries.map_centre(
        Territory(spark, data_dir, settings).units(validate=True)
    )


def zone_adjacency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pairs of valid zones that share a vertex (queen contiguity), in both directions."""
    valid_zones = filter_valid_polygons(
        with_validity_status(Territory(spark, data_dir).zone_polygons(), settings.utm)
    )
    edges = shared_vertex_links(valid_zones, "zone_fid").filter("src != dst")
    return edges.toDF("zone_fid", "neighbour_fid", "shared_vertices")


def simplify_unit_outlines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance_m: float = 20,
) -> DataFrame:
    """Simplify neighbourhood polygons for maps to within ``tolerance_m`` and return the retained vertices."""
    units = boundaries.prepare_units(
        Territory(spark, data_dir).unit_polygons(), settings.utm, validate=True
    )
    return boundaries.simplified_vertices(units, "unit_fid", tolerance_m)
