"""Transformations for the two polygon layers: census zones and neighbourhood units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.polygons import geometry_hash
from tractweave.functions.projection import UtmZone, reproject_points
from tractweave.functions.text import KEY_WIDTHS, geo_key, pad_code
from tractweave.operators.contiguity import shared_vertex_links
from tractweave.operators.copies import deduplicate_polygons
from tractweave.operators.grid import INDEX_COLUMNS, index_layer
from tractweave.operators.layers import (
    explode_rings,
    is_usable,
    layer_utm,
    project_layer,
    filter_valid_polygons,
)
from tractweave.operators.overlay import overlay
from tractweave.operators.simplify import simplified_ring_indices
from tractweave.operators.tabular import with_global_aggregates
from tractweave.operators.union import union_centroid

UNIT_KEY = "cve_unidad_territorial"
UNIT_NAME = "nombre_unidad_territorial"

# An overlap below this fraction of the smaller polygon is floating-point error along a shared border.
RESIDUE_SHARE = 1e-9


def with_zone_keys(polygons: DataFrame) -> DataFrame:
    """Return zone records with the full key ``cvegeo`` and the padded short code ``cve_ageb``."""
    return polygons.select(
        "zone_fid",
        geo_key("cve_ent", "cve_mun", "cve_loc", "cve_ageb").alias("cvegeo"),
        pad_code(F.col("cve_ageb"), KEY_WIDTHS[-1]).alias("cve_ageb"),
        "crs",
        "geom",
    )


def prepare_zones(
    polygons: DataFrame, utm: UtmZone, validate: bool = False
) -> DataFrame:
    """Build the zone layer: derive keys, project to UTM and add the area as ``ageb_area_total``."""
    return project_layer(
        with_zone_keys(polygons), utm, "ageb_area_total", validate
    ).drop("crs", "geom")


def zones_with_links(
    polygons: DataFrame, utm: UtmZone, cell_m: float
) -> tuple[DataFrame, DataFrame]:
    """Return the indexed zone layer with a geometry hash ``outline``, and the adjacency links between valid outlines."""
    layer = project_layer(
        with_zone_keys(polygons), utm, "ageb_area_total", validate=True
    )
    zones = index_layer(
        layer.withColumn("outline", geometry_hash("geom", "crs")), cell_m
    )
    return zones.drop("crs", "geom"), shared_vertex_links(
        filter_valid_polygons(zones), "outline"
    )


def prepare_units(
    polygons: DataFrame, utm: UtmZone, validate: bool = False
) -> DataFrame:
    """Build the unit layer: rename columns, project to UTM and add ``area_m2``. Other attributes pass through."""
    renamed = polygons.withColumnsRenamed({"cveut": UNIT_KEY, "nomut": UNIT_NAME})
    return project_layer(renamed, utm, "area_m2", validate).drop("crs", "geom")


def filter_keyed_units(units: DataFrame) -> DataFrame:
    """Drop units with a null key and deduplicate polygons, for aggregations that count a point once per key."""
    return deduplicate_polygons(
        units.filter(F.col(UNIT_KEY).isNotNull()), "unit_fid", UNIT_KEY
    )


def intersect_layers(
    units: DataFrame,
    zones: DataFrame,
    unit_columns: tuple[str, ...] = (),
    zone_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row per overlapping valid unit and valid zone, with the intersection area as ``fragmento_area``."""
    pairs = overlay(
        filter_valid_polygons(units),
        filter_valid_polygons(zones),
        ["unit_fid", "area_m2", *unit_columns],
        ["zone_fid", "ageb_area_total", *zone_columns],
    )
    exceeds_tolerance = F.col("shared_m2") > RESIDUE_SHARE * F.least(
        "area_m2", "ageb_area_total"
    )
    return pairs.filter(exceeds_tolerance).withColumnRenamed(
        "shared_m2", "fragmento_area"
    )


def overlapping_units(units: DataFrame, min_m2: float = 1.0) -> DataFrame:
    """Find pairs of valid units that overlap by more than ``min_m2``. Geometries are deduplicated before the overlay."""
    valid_units = filter_valid_polygons(units).withColumn(
        "outline", geometry_hash("geometry")
    )
    outlines = valid_units.select("outline", *INDEX_COLUMNS).dropDuplicates(["outline"])
    unit_lookup = valid_units.select("outline", "unit_fid", UNIT_KEY, "area_m2")
    left, right = (
        outlines.withColumnRenamed("outline", f"outline_{side}") for side in "ab"
    )
    pairs = overlay(left, right, ["outline_a"], ["outline_b"]).filter(
        F.col("shared_m2") > min_m2
    )
    for side in "ab":
        pairs = pairs.join(
            unit_lookup.toDF(*(f"{name}_{side}" for name in unit_lookup.columns)),
            f"outline_{side}",
        )
    return pairs.filter("unit_fid_a < unit_fid_b").selectExpr(
        "unit_fid_a",
        "unit_fid_b",
        "shared_m2 AS overlap_m2",
        "least(shared_m2 / least(area_m2_a, area_m2_b), 1D) AS share_of_smaller",
        f"coalesce({UNIT_KEY}_a = {UNIT_KEY}_b, false) AS same_key",
    )


def map_centre(units: DataFrame) -> DataFrame:
    """Return one row with the area of the union of valid units, and its centroid in both UTM and lon/lat."""
    valid_units = filter_valid_polygons(units)
    centre = with_global_aggregates(
        union_centroid(valid_units), of=valid_units, n_units=F.count("*")
    )
    reprojected = reproject_points(
        centre,
        layer_utm(units).to_degrees(),
        ("centre_x", "centre_y"),
        ("longitud", "latitud"),
    )
    return reprojected.select(
        "n_units", "union_area_m2", "centre_x", "centre_y", "latitud", "longitud"
    )


def vertices_in_utm_and_lonlat(
    polygons: DataFrame, id_col: str, utm: UtmZone
) -> DataFrame:
    """Return every stored vertex of the usable polygons in both UTM and lon/lat coordinates."""
    ring_key = [id_col, "piece_no", "ring_no"]
    points = (
        explode_rings(polygons.filter(is_usable(utm)), "geom", [id_col, "crs"])
        .select(
            *ring_key,
            (F.col("crs") == utm.crs).alias("in_metres"),
            F.posexplode("ring"),
        )
        .selectExpr(
            *ring_key,
            "pos + 1 AS point_no",
            "IF(in_metres, col, NULL) AS m",
            "IF(in_metres, NULL, col) AS d",
        )
    )
    points = reproject_points(points, utm.to_metres(), ("d.x", "d.y"), ("x", "y"))
    points = reproject_points(points, utm.to_degrees(), ("m.x", "m.y"), ("lon", "lat"))
    return points.selectExpr(
        *ring_key,
        "point_no",
        "coalesce(m.x, x) AS easting",
        "coalesce(m.y, y) AS northing",
        "coalesce(d.x, lon) AS longitud",
        "coalesce(d.y, lat) AS latitud",
    )


def simplified_vertices(layer: DataFrame, id_col: str, tolerance_m: float) -> DataFrame:
    """Simplify the valid polygons to within ``tolerance_m`` and return the retained vertices."""
    rings = explode_rings(filter_valid_polygons(layer), "geometry", [id_col])
    retained_vertices = rings.withColumn(
        "at", F.explode(simplified_ring_indices("ring", tolerance_m))
    )
    return retained_vertices.selectExpr(
        id_col,
        "piece_no",
        "ring_no",
        "at + 1 AS point_no",
        "ring[at].x AS easting",
        "ring[at].y AS northing",
    )
