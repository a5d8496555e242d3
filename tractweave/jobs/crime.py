"""Crime report filtering, aggregation and spatial analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tractweave.execution import run_in_parallel, materialize
from tractweave.functions.projection import project_points_to_utm
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators.density_clusters import density_clusters
from tractweave.plans import business_places, crime, zone_graph
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.delimited import CRIME_COLUMNS
from tractweave.sources.outputs import write_metrics


def prepare_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter to high-impact reports with coordinates and write the row count as a metric."""
    incidents = Territory(spark, data_dir, settings).incidents().select(*CRIME_COLUMNS)
    write_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "crime"),
        "incidents",
        {"n_kept": incidents.count()},
    )
    return incidents


def monthly_crime_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count incidents by neighbourhood and month, with trailing 12-month and prior-year comparisons."""
    territory = Territory(spark, data_dir, settings)
    return crime.monthly_trend(
        *run_in_parallel(spark, territory.incidents, territory.units)
    )


def crime_per_capita(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-capita incident rates by municipality, year and category."""
    territory = Territory(spark, data_dir, settings)
    return crime.per_capita_rates(
        *run_in_parallel(
            spark, territory.current_incidents, territory.zones, territory.census
        )
    )


def crime_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag zones that are statistically significant hot or cold spots of crime density (Getis-Ord Gi*)."""
    territory = Territory(spark, data_dir, settings)
    (zones, edges), incidents = run_in_parallel(
        spark, territory.zones_with_links, territory.incidents
    )
    return zone_graph.detect_hotspots(zones, edges, incidents, settings)


def crime_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    radius_m: float = 50,
    min_reports: int = 5,
) -> DataFrame:
    """Cluster incidents at street level with DBSCAN, regardless of zone boundaries."""
    points = project_points_to_utm(
        Territory(spark, data_dir, settings).current_incidents(), settings.utm
    )
    return density_clusters(
        materialize(points.select("report_id", "x", "y")),
        "report_id",
        radius_m,
        min_reports,
    )


def crime_near_businesses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    radii_m: tuple[int, ...] = (100, 250),
) -> DataFrame:
    """Count incidents around each current business for every radius in ``radii_m``."""
    territory = Territory(spark, data_dir, settings)
    return business_places.crime_exposure(
        territory.current_businesses(), territory.incidents(), settings.utm, radii_m
    )
