"""Deduplicate crime reports, filter high-impact incidents, and compute rates and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import materialize
from tractweave.functions.numbers import nan_to_null
from tractweave.functions.projection import project_points_to_utm
from tractweave.functions.text import extract_key_part
from tractweave.operators.copies import deduplicate_polygons
from tractweave.operators.layers import layer_utm
from tractweave.operators.point_join import (
    join_points_to_polygons,
    nearest_polygon,
    aggregate_containing_polygons,
)
from tractweave.plans.boundaries import UNIT_KEY, filter_keyed_units
from tractweave.settings import Settings

# Deduplication order: a report's current version is the one that sorts highest on these columns.
VERSION_ORDER = (
    "received_at",
    "categoria_delito",
    "latitud",
    "longitud",
    "fecha_hecho",
)
REPORT_COLUMNS = (
    "report_id",
    "received_at",
    "fecha_hecho",
    "categoria_delito",
    "latitud",
    "longitud",
)


def incidents(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return the reports in a high-impact category that have both coordinates."""
    is_high_impact = F.col("categoria_delito").isin(
        list(settings.high_impact_categories)
    )
    return reports.filter(is_high_impact).na.drop(subset=["latitud", "longitud"])


def report_version() -> Column:
    """Return a struct of report fields that sorts by ``VERSION_ORDER``. NaN coordinates become null."""
    coordinates = {
        name: nan_to_null(F.col(name)).alias(name) for name in ("latitud", "longitud")
    }
    return F.struct(*(coordinates.get(name, name) for name in VERSION_ORDER))


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Return the latest version of each report, regardless of input order or exact duplicates."""
    latest = reports.groupBy("report_id").agg(F.max(report_version()).alias("version"))
    return latest.select("report_id", "version.*").select(*REPORT_COLUMNS)


def nearest_zones(
    reports: DataFrame, zones: DataFrame, max_distance_m: float
) -> DataFrame:
    """Return distinct reports outside all zones, each with the nearest zone within ``max_distance_m``, if any."""
    coordinate_cols = ["latitud", "longitud"]
    zones = deduplicate_polygons(zones, "zone_fid")
    locations = project_points_to_utm(
        reports.select(*coordinate_cols).distinct(), layer_utm(zones)
    )
    zone_counts = aggregate_containing_polygons(
        locations, zones, ["zone_fid"], F.count("zone_fid").alias("n_zones")
    )
    unmatched = materialize(zone_counts.filter("n_zones = 0"))
    nearest = unmatched.join(
        nearest_polygon(unmatched, zones, "zone_fid", max_distance_m),
        ["x", "y"],
        "left",
    )
    return (
        reports.join(nearest, coordinate_cols)
        .select("report_id", *coordinate_cols, "zone_fid", "distance_m")
        .distinct()
    )


def monthly_trend(incidents: DataFrame, units: DataFrame) -> DataFrame:
    """Count distinct reports per unit and month, with the trailing 12-month total and the prior-year month's count."""
    points = project_points_to_utm(
        incidents.filter("fecha_hecho IS NOT NULL"), layer_utm(units)
    )
    monthly_counts = (
        join_points_to_polygons(points, filter_keyed_units(units), [UNIT_KEY])
        .groupBy(
            UNIT_KEY,
            F.trunc(F.col("fecha_hecho").cast("date"), "month").alias("month_start"),
        )
        .agg(F.count_distinct("report_id").alias("n_incidents"))
    )
    window = Window.partitionBy(UNIT_KEY).orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    total = F.sum("n_incidents")
    return monthly_counts.withColumns(
        {
            "trailing_12_months": total.over(window.rangeBetween(-11, 0)),
            "year_before": F.coalesce(
                total.over(window.rangeBetween(-12, -12)), F.lit(0)
            ),
        }
    )


def per_capita_rates(
    incidents: DataFrame, zones: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute distinct reports per 100,000 residents by municipality, year and category."""
    municipality = extract_key_part(F.col("cvegeo"), "municipality").alias(
        "municipality"
    )
    keyed_zones = zones.filter("cvegeo IS NOT NULL").withColumn(
        "municipality", municipality
    )
    points = project_points_to_utm(
        incidents.filter("fecha_hecho IS NOT NULL"), layer_utm(zones)
    )
    population = census.groupBy(municipality).agg(
        F.sum("pob_total").alias("population")
    )
    return (
        join_points_to_polygons(
            points,
            deduplicate_polygons(keyed_zones, "zone_fid", "municipality"),
            ["municipality"],
        )
        .groupBy(
            "municipality", F.year("fecha_hecho").alias("year_no"), "categoria_delito"
        )
        .agg(F.count_distinct("report_id").alias("n_incidents"))
        .join(population, "municipality", "left")
        .na.fill(0, ["population"])
        .withColumn(
            "rate_per_100k", F.try_divide(100_000 * F.col("n_incidents"), "population")
        )
    )
