"""Quality checks for the areal interpolation, and alternative methods of apportioning zone population."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import prevent_broadcast, run_in_parallel, materialize
from tractweave.functions.projection import aggregate_by_location
from tractweave.operators.layers import filter_valid_polygons
from tractweave.operators.overlay import cut_by_grid, overlay_by_cell
from tractweave.operators.point_join import join_points_to_polygons
from tractweave.operators.smoothing import smooth_density
from tractweave.plans import features
from tractweave.plans.boundaries import UNIT_KEY, filter_keyed_units
from tractweave.plans.census import attach_census
from tractweave.settings import Settings

# Intersections of a polygon and a grid cell up to this area are dropped as slivers.
SLIVER_M2 = 0.001
# A zone counts as fully covered if the sum of its weights is within this range.
FULL_COVERAGE_RANGE = (0.999, 1.001)


def zone_coverage(zones: DataFrame, units: DataFrame, census: DataFrame) -> DataFrame:
    """For each zone with census data, report how much of its population is apportioned to units with a key."""
    zone_weights = (
        features.crosswalk(units.filter(F.col(UNIT_KEY).isNotNull()), zones)
        .groupBy("zone_fid")
        .agg(F.count("*").alias("n_units"), F.sum("peso_area").alias("weight_sum"))
    )
    coverage = (
        F.when(F.col("n_units") == 0, "none")
        .when(F.col("weight_sum") < FULL_COVERAGE_RANGE[0], "partial")
        .when(F.col("weight_sum") > FULL_COVERAGE_RANGE[1], "excess")
        .otherwise("full")
    )
    return (
        attach_census(
            zones.select("zone_fid", "cvegeo"), census.select("cvegeo", "pob_total")
        )
        .join(zone_weights, "zone_fid", "left")
        .na.fill(0, ["n_units", "weight_sum"])
        .withColumns(
            {
                "apportioned_population": F.col("pob_total") * F.col("weight_sum"),
                "coverage": coverage,
            }
        )
    )


def interpolation_error(
    zones: DataFrame,
    units: DataFrame,
    census: DataFrame,
    latest_businesses: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compare each unit key's point-in-polygon business count with both interpolated estimates."""
    latest_businesses = materialize(
        latest_businesses.select("id_denue", "cve_scian", "latitud", "longitud")
    )
    zone_features = attach_census(
        features.zone_attributes(zones), census.select("cvegeo")
    )
    join_keys = {"by_short_code": "cve_ageb", "by_full_key": "cvegeo"}
    for name, key in join_keys.items():
        enriched = features.with_economic_features(
            zone_features, zones, latest_businesses, replace(settings, business_key=key)
        )
        zone_features = enriched.select(
            *zone_features.columns, F.col("num_negocios").alias(name)
        )
    keyed_units = units.filter(F.col(UNIT_KEY).isNotNull())
    interpolated = (
        features.crosswalk(keyed_units, zones)
        .join(zone_features, "zone_fid")
        .groupBy(UNIT_KEY)
        .agg(
            *(F.sum(F.col(name) * F.col("peso_area")).alias(name) for name in join_keys)
        )
    )
    sites = aggregate_by_location(
        latest_businesses, settings.utm, businesses=F.count("id_denue")
    )
    direct_counts = (
        join_points_to_polygons(
            sites, filter_keyed_units(filter_valid_polygons(units)), [UNIT_KEY]
        )
        .distinct()
        .groupBy(UNIT_KEY)
        .agg(F.sum("businesses").alias("direct_count"))
    )
    return interpolated.join(direct_counts, UNIT_KEY, "left").selectExpr(
        UNIT_KEY,
        "coalesce(direct_count, 0) AS direct_count",
        *join_keys,
        "try_divide(by_short_code, direct_count) AS short_code_ratio",
        "try_divide(by_full_key, direct_count) AS full_key_ratio",
    )


def _split_zones_by_grid(
    zones: DataFrame, census: DataFrame, cell_m: float
) -> DataFrame:
    pieces = cut_by_grid(
        filter_valid_polygons(zones), ["zone_fid", "cvegeo", "ageb_area_total"], cell_m
    )
    return attach_census(
        prevent_broadcast(pieces.filter(F.col("shared_m2") > SLIVER_M2)), census
    )


def grid_population(zones: DataFrame, census: DataFrame, cell_m: float) -> DataFrame:
    """Apportion population and dwellings to a regular grid, assuming uniform density within each zone."""
    area_weight = F.col("shared_m2") / F.col("ageb_area_total")
    totals = (
        F.sum(F.col(name) * area_weight).alias(name)
        for name in ("pob_total", "viviendas_totales")
    )
    grouped_by_cell = _split_zones_by_grid(zones, census, cell_m).groupBy(
        "cell_x", "cell_y"
    )
    return grouped_by_cell.agg(F.sum("shared_m2").alias("covered_m2"), *totals)


def smooth_population(
    zones: DataFrame,
    units: DataFrame,
    census: DataFrame,
    cell_m: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Estimate each unit key's population from both a smoothed surface and uniform zone densities.

    Units, zones and cells are intersected exactly, so a unit made of whole zones gets their total.
    """
    pieces = materialize(
        _split_zones_by_grid(zones, census.select("cvegeo", "pob_total"), cell_m)
    )
    keyed_units = filter_valid_polygons(units).filter(F.col(UNIT_KEY).isNotNull())
    surface, intersections = run_in_parallel(
        zones.sparkSession,
        lambda: smooth_density(pieces, "zone_fid", "pob_total", tolerance, max_passes),
        lambda: materialize(
            overlay_by_cell(
                keyed_units,
                filter_valid_polygons(zones),
                [UNIT_KEY],
                ["zone_fid"],
                cell_m,
            )
        ),
    )
    return (
        intersections.filter(F.col("shared_m2") > SLIVER_M2)
        .join(
            prevent_broadcast(surface.drop("shared_m2")),
            ["zone_fid", "cell_x", "cell_y"],
        )
        .groupBy(UNIT_KEY)
        .agg(
            F.sum("shared_m2").alias("covered_m2"),
            F.expr("sum(shared_m2 * density)").alias("pob_smooth"),
            F.expr("sum(shared_m2 * pob_total / ageb_area_total)").alias("pob_even"),
        )
        .withColumn("pob_shift", F.col("pob_smooth") - F.col("pob_even"))
    )
