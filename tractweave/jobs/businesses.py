"""Jobs that clean and analyse the business directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators.sketches import approx_distinct, frequent_values
from tractweave.plans import business_dynamics, business_places, businesses, zone_graph
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import write_table


def clean_businesses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the records that have a snapshot date and coordinates, with normalized zone codes and staff size bands."""
    cleaned_df = Territory(spark, data_dir, settings).business_history()
    return write_table(
        cleaned_df,
        resolve_output_folder(spark, output_dir, "history"),
        "clean_businesses",
        ["snapshot"],
    )


def business_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count records by source file and cleaning outcome, and quarantine the rejected records."""
    outcomes_df = businesses.with_cleaning_outcome(
        Territory(spark, data_dir).read("business_records"), settings
    )
    write_table(
        outcomes_df.filter("outcome != 'kept'"),
        resolve_output_folder(spark, output_dir, "history"),
        "quarantine",
    )
    return outcomes_df.groupBy("source_file", "outcome").agg(
        F.count("*").alias("n_records")
    )


def latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned records of the latest snapshot, which are used to compute features."""
    return Territory(spark, data_dir, settings).newest_businesses()


def dedupe_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate records by business and snapshot, removing copied archives and repeated entries."""
    return businesses.listings(Territory(spark, data_dir, settings).business_history())


def declared_zone_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count, per snapshot, how often a business's coordinates fall within its declared zone."""
    territory = Territory(spark, data_dir, settings)
    return business_places.declared_zone_agreement(
        *run_in_parallel(spark, territory.business_history, territory.zones)
    )


def economic_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a panel of business count, diversity and density by zone and snapshot."""
    territory = Territory(spark, data_dir, settings)
    return business_dynamics.build_zone_panel(
        *run_in_parallel(spark, territory.business_history, territory.zones)
    )


def business_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each zone's change between snapshots into openings, closures and relocations."""
    territory = Territory(spark, data_dir, settings)
    return business_dynamics.compute_churn(
        *run_in_parallel(spark, territory.business_history, territory.zones)
    )


def business_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert full snapshots into an SCD Type 2 history with a validity interval for each business version."""
    return business_dynamics.build_version_history(
        Territory(spark, data_dir, settings).business_history()
    )


def business_survival(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute survival by sector for cohorts of businesses first listed in the same snapshot."""
    return business_dynamics.compute_cohort_survival(
        Territory(spark, data_dir, settings).business_history()
    )


def sector_location_quotients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute location quotients showing which sectors are over- or under-represented in each neighbourhood."""
    territory = Territory(spark, data_dir, settings)
    return business_places.location_quotients(
        *run_in_parallel(spark, territory.current_businesses, territory.units)
    )


def commercial_districts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_per_km2: float = 75,
) -> DataFrame:
    """Cluster adjacent zones with high business density into commercial districts."""
    territory = Territory(spark, data_dir, settings)
    (zones_df, adjacency_df), latest_businesses_df = run_in_parallel(
        spark, territory.zones_with_links, territory.newest_businesses
    )
    return zone_graph.commercial_districts(
        zones_df, adjacency_df, latest_businesses_df, min_per_km2
    )


def nearest_competitors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 3,
) -> DataFrame:
    """Find the k nearest neighbours with the same activity code for each current business."""
    return business_places.find_nearest_competitors(
        Territory(spark, data_dir, settings).current_businesses(), settings.utm, k
    )


def link_unidentified_businesses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    radius_m: float = 50,
) -> DataFrame:
    """Recover missing business IDs by fuzzy matching records to similar businesses nearby."""
    records_df = Territory(spark, data_dir).read("business_records")
    return business_places.link_records_without_id(records_df, settings.utm, radius_m)


def approx_business_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct businesses and activities per postal code across all snapshots."""
    records_df = (
        Territory(spark, data_dir)
        .read("business_records")
        .filter("codigo_postal IS NOT NULL")
    )
    return records_df.groupBy("codigo_postal").agg(
        F.count("*").alias("n_records"),
        approx_distinct("id_denue").alias("approx_businesses"),
        approx_distinct("cve_scian").alias("approx_activities"),
    )


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the most frequent business names, using a sketch to avoid shuffling every name."""
    records_df = Territory(spark, data_dir).read("business_records")
    return frequent_values(records_df, "nombre_establecimiento", min_share, error)
