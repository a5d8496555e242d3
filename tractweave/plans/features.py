"""Zone-level features and their areal interpolation to neighbourhood units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import per_km2, round_half_even
from tractweave.functions.polygons import BOUNDS
from tractweave.functions.projection import aggregate_by_location
from tractweave.operators.grid import INDEX_COLUMNS
from tractweave.operators.interpolation import (
    AREA_EPSILON,
    apportion,
    area_weight,
    ratio_of_sums,
    weighted_mean,
)
from tractweave.operators.point_join import sum_sites_by_polygon
from tractweave.plans.boundaries import UNIT_KEY, intersect_layers
from tractweave.plans.census import attach_census
from tractweave.settings import Settings

# Counts are apportioned by area and summed; densities use an area-weighted mean over the covered area.
COUNT_COLUMNS = (
    "pob_total",
    "viviendas_totales",
    "viv_con_internet",
    "num_negocios",
    "indice_diversidad",
)
DENSITY_COLUMNS = ("densidad_negocios", "densidad_diversidad", "tasa_delitos_km2")
APPORTIONED_SUFFIX = "_pond"

UNIT_MEASURES = (
    "pob_total",
    "viviendas_totales",
    "viv_con_internet",
    "escolaridad_x_pob",
    "num_negocios",
    "indice_diversidad",
    "densidad_negocios",
    "densidad_diversidad",
    "tasa_delitos_km2",
    "escolaridad_promedio",
    "porc_viv_con_internet",
)
# Measures used to profile a unit in reports and models.
PROFILE_MEASURES = (
    "pob_total",
    "escolaridad_promedio",
    "porc_viv_con_internet",
    "num_negocios",
    "indice_diversidad",
    "densidad_negocios",
    "densidad_diversidad",
    "tasa_delitos_km2",
)
# Decimal places for the measures that are rounded in the feature table.
PUBLISHED_DECIMALS = {
    "pob_total": 0,
    "escolaridad_promedio": 2,
    "porc_viv_con_internet": 2,
}


def zone_attributes(zones: DataFrame) -> DataFrame:
    """Drop the zones' geometry columns to avoid shuffling them, and add the area in square kilometres."""
    attributes = zones.drop("geometry", "verdict", *BOUNDS, *INDEX_COLUMNS)
    return attributes.withColumn(
        "ageb_area_km2", F.coalesce("ageb_area_total", F.lit(0.0)) / 1e6
    )


def with_economic_features(
    df: DataFrame, zones: DataFrame, current_businesses: DataFrame, settings: Settings
) -> DataFrame:
    """Add the count and diversity of ``current_businesses``, and their densities, to zone rows.

    Matches are aggregated across all ``zones`` that share the same ``settings.business_key`` value.
    """
    join_key = settings.business_key
    locations = aggregate_by_location(
        current_businesses, settings.utm, "cve_scian", businesses=F.count("id_denue")
    )
    business_counts = (
        sum_sites_by_polygon(
            locations, zones, [join_key], "businesses", by=["cve_scian"]
        )
        .groupBy(join_key)
        .agg(
            F.sum("businesses").alias("num_negocios"),
            F.count_distinct("cve_scian").alias("indice_diversidad"),
        )
    )
    density_sources = {
        "densidad_negocios": "num_negocios",
        "densidad_diversidad": "indice_diversidad",
    }
    joined = df.join(business_counts, join_key, "left").na.fill(
        0, list(density_sources.values())
    )
    area = F.col("ageb_area_total")
    return joined.withColumns(
        {
            name: per_km2(F.col(count_col), area, AREA_EPSILON)
            for name, count_col in density_sources.items()
        }
    )


def with_security_features(
    df: DataFrame, zones: DataFrame, incidents: DataFrame, settings: Settings
) -> DataFrame:
    """Add the incident count, aggregated by ``cvegeo``, and its density to zone rows."""
    joined = df.join(
        count_incidents_by_zone(zones, incidents, settings), "cvegeo", "left"
    )
    return with_crime_rate(joined.na.fill(0, ["conteo_delitos_alto_impacto"]), settings)


def count_incidents_by_zone(
    zones: DataFrame, incidents: DataFrame, settings: Settings
) -> DataFrame:
    counts = sum_sites_by_polygon(
        aggregate_by_location(incidents, settings.utm, reports=F.count("*")),
        zones,
        ["cvegeo"],
        "reports",
    )
    return counts.groupBy("cvegeo").agg(
        F.sum("reports").alias("conteo_delitos_alto_impacto")
    )


def with_crime_rate(df: DataFrame, settings: Settings) -> DataFrame:
    rate = per_km2(
        F.col("conteo_delitos_alto_impacto"), F.col("ageb_area_total"), settings.epsilon
    )
    return df.withColumn("tasa_delitos_km2", rate)


def zone_features(
    zones: DataFrame,
    census: DataFrame,
    current_businesses: DataFrame,
    incidents: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute all measures for each zone that has census data, filling missing values with 0.

    Points are joined to all zones, so a zone without census data still contributes to its key's totals.
    """
    df = attach_census(zone_attributes(zones), census)
    df = with_economic_features(df, zones, current_businesses, settings)
    df = with_security_features(df, zones, incidents, settings)
    measure_cols = [
        "ageb_area_total",
        *settings.census_aggregation,
        "num_negocios",
        "indice_diversidad",
        *DENSITY_COLUMNS,
    ]
    return df.select("zone_fid", "cvegeo", *measure_cols).na.fill(0, measure_cols)


def crosswalk(units: DataFrame, zones: DataFrame) -> DataFrame:
    """Intersect units and zones into fragments, with ``peso_area`` as each fragment's share of its zone's area."""
    fragments = intersect_layers(units, zones, unit_columns=(UNIT_KEY,))
    weight = area_weight("fragmento_area", "ageb_area_total").alias("peso_area")
    return fragments.select("unit_fid", "zone_fid", UNIT_KEY, "fragmento_area", weight)


def apportion_fragments(crosswalk: DataFrame, zone_measures: DataFrame) -> DataFrame:
    """Join fragments to their zone's measures and apportion the available ``COUNT_COLUMNS`` by area."""
    count_cols = [name for name in COUNT_COLUMNS if name in zone_measures.columns]
    fragments = apportion(
        crosswalk.join(zone_measures, "zone_fid"),
        count_cols,
        "peso_area",
        APPORTIONED_SUFFIX,
    )
    if {"escolaridad_promedio", "pob_total"} <= set(zone_measures.columns):
        return fragments.withColumn(
            "escolaridad_x_pob", F.col("escolaridad_promedio") * F.col("pob_total_pond")
        )
    return fragments


def aggregate_unit_measures(
    fragments: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded ``UNIT_MEASURES`` per unit key and ``by``, skipping those with missing input columns."""
    available_cols = set(fragments.columns)
    sum_sources = {name: name + APPORTIONED_SUFFIX for name in COUNT_COLUMNS} | {
        "escolaridad_x_pob": "escolaridad_x_pob"
    }
    ratios = {
        "escolaridad_promedio": ("escolaridad_x_pob", "pob_total_pond", 1),
        "porc_viv_con_internet": (
            "viv_con_internet_pond",
            "viviendas_totales_pond",
            100,
        ),
    }
    aggregations = {
        name: F.sum(source)
        for name, source in sum_sources.items()
        if source in available_cols
    }
    aggregations |= {
        name: weighted_mean(name, "fragmento_area")
        for name in DENSITY_COLUMNS
        if name in available_cols
    }
    for name, (numerator, denominator, scale) in ratios.items():
        if {numerator, denominator} <= available_cols:
            aggregations[name] = ratio_of_sums(
                numerator, denominator, settings.epsilon, scale
            )
    grouped = fragments.filter(F.col(UNIT_KEY).isNotNull()).groupBy(UNIT_KEY, *by)
    return grouped.agg(
        *(
            aggregations[name].alias(name)
            for name in UNIT_MEASURES
            if name in aggregations
        )
    )


def assemble_units(units: DataFrame, measures: DataFrame) -> DataFrame:
    """Build the feature table by inner joining units to their measures, rounded per ``PUBLISHED_DECIMALS``."""
    measure_cols = [name for name in measures.columns if name != UNIT_KEY]
    rounded_cols = {
        name: round_half_even(F.col(name), PUBLISHED_DECIMALS[name])
        for name in measure_cols
        if name in PUBLISHED_DECIMALS
    }
    unit_cols = [
        f"`{name}`"
        for name in units.columns
        if name not in (*measure_cols, *INDEX_COLUMNS)
    ]
    return (
        units.select(*unit_cols)
        .join(measures.withColumns(rounded_cols), UNIT_KEY)
        .select(*unit_cols, *measure_cols)
    )
