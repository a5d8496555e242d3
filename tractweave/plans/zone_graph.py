"""Spatial analyses on the zone adjacency graph. Invalid zones are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize
from tractweave.functions.projection import project_points_to_utm
from tractweave.operators.contiguity import getis_ord, morans_i
from tractweave.operators.copies import summarize_with_dedup
from tractweave.operators.graph import connected_components, propagate_values
from tractweave.operators.layers import layer_utm, filter_valid_polygons
from tractweave.operators.point_join import join_points_by_distinct_location
from tractweave.plans import features
from tractweave.settings import Settings

# Two-sided 95% critical value of the standard normal distribution.
Z_SCORE_THRESHOLD = 1.96


def _compute_crime_rates(
    zones: DataFrame, incidents: DataFrame, settings: Settings
) -> DataFrame:
    attributes = features.zone_attributes(filter_valid_polygons(zones))
    return features.with_security_features(attributes, zones, incidents, settings)


def detect_hotspots(
    zones: DataFrame, edges: DataFrame, incidents: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each zone's crime density and flag hot and cold spots by Getis-Ord z-score."""
    rates = materialize(
        _compute_crime_rates(zones, incidents, settings).select(
            "zone_fid", "outline", "tasa_delitos_km2"
        )
    )
    scored = getis_ord(rates, edges, "tasa_delitos_km2").drop("outline")
    z_score = F.col("z_score")
    spot_label = (
        F.when(z_score >= Z_SCORE_THRESHOLD, "hot")
        .when(z_score <= -Z_SCORE_THRESHOLD, "cold")
        .otherwise("none")
    )
    return scored.withColumn("spot", spot_label)


def compute_autocorrelation(
    zones: DataFrame,
    edges: DataFrame,
    census: DataFrame,
    incidents: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute Moran's I for population, schooling and crime density, excluding missing values."""
    zone_features = _compute_crime_rates(zones, incidents, settings).join(
        census, "cvegeo", "left"
    )
    measures = ["pob_total", "escolaridad_promedio", "tasa_delitos_km2"]
    zone_measures = materialize(zone_features.select("outline", *measures))
    return morans_i(zone_measures, edges, measures).withColumnRenamed(
        "n_rows", "n_zones"
    )


def commercial_districts(
    zones: DataFrame, edges: DataFrame, latest_listings: DataFrame, min_per_km2: float
) -> DataFrame:
    """Group zones with a business density of at least ``min_per_km2`` into contiguous districts, one row per zone."""
    points = project_points_to_utm(latest_listings, layer_utm(zones)).select(
        "id_denue", "x", "y"
    )

    def count_businesses(polygons: DataFrame, zone_columns: Sequence[str]) -> DataFrame:
        zone_listings = join_points_by_distinct_location(points, polygons, zone_columns)
        return zone_listings.groupBy(*zone_columns).agg(
            F.count_distinct("id_denue").alias("n_businesses")
        )

    counts = summarize_with_dedup(
        filter_valid_polygons(zones),
        ["zone_fid", "outline", "ageb_area_total"],
        count_businesses,
    )
    commercial_zones = materialize(
        counts.filter(
            F.col("n_businesses") >= min_per_km2 * (F.col("ageb_area_total") / 1e6)
        )
    )
    # Deduplicate to one node per outline, identified by its lowest zone_fid.
    nodes = commercial_zones.groupBy("outline").agg(F.min("zone_fid").alias("node"))
    subgraph_edges = edges.join(nodes.toDF("src", "a"), "src").join(
        nodes.toDF("dst", "b"), "dst"
    )
    components = connected_components(
        subgraph_edges.filter("a <= b").selectExpr("a AS src", "b AS dst")
    )
    members = materialize(
        commercial_zones.join(nodes.join(components, "node"), "outline")
    )
    districts = members.groupBy("component").agg(
        F.min("zone_fid").alias("district_id"),
        F.count("*").alias("district_zones"),
        F.sum("n_businesses").alias("district_businesses"),
    )
    return (
        members.select("zone_fid", "n_businesses", "component")
        .join(districts, "component")
        .drop("component")
    )


def impute_schooling(
    zones: DataFrame, edges: DataFrame, census: DataFrame
) -> DataFrame:
    """Return each zone's census schooling value, imputing missing values from the nearest zones that have one."""
    schooling = (
        filter_valid_polygons(zones)
        .join(census, "cvegeo", "left")
        .select("zone_fid", "outline", "escolaridad_promedio")
    )
    imputed = propagate_values(
        materialize(schooling), edges, "outline", "escolaridad_promedio"
    )
    return imputed.selectExpr(
        "zone_fid", "escolaridad_promedio", "step AS filled_in_round"
    )
