"""Census aggregation, validation and analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tractweave.execution import run_in_parallel
from tractweave.jobs.territory import Territory
from tractweave.operators.correlation import correlation_matrix
from tractweave.operators.sketches import approx_edges
from tractweave.plans import census, zone_graph
from tractweave.plans.boundaries import with_zone_keys
from tractweave.settings import DEFAULT_SETTINGS, Settings


def census_by_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate census blocks by zone, excluding subtotal rows and suppressed values."""
    return Territory(spark, data_dir, settings).census()


def census_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the census to locality, municipality, state and grand totals, with weighted indicators."""
    return census.roll_up(Territory(spark, data_dir).read("census_blocks"), settings)


def census_subtotal_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each zone's published population against the sum of its blocks."""
    return census.reconcile_subtotals(
        Territory(spark, data_dir).read("census_blocks"), settings
    )


def attach_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join census measures to zone records, preserving nulls and dropping zones without census data."""
    territory = Territory(spark, data_dir, settings)
    zones = with_zone_keys(territory.read("zone_polygons")).select("zone_fid", "cvegeo")
    return census.attach_census(zones, territory.census())


def unmatched_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count zones without census data and the population of census zones without a polygon."""
    territory = Territory(spark, data_dir, settings)
    return census.match_summary(
        with_zone_keys(territory.read("zone_polygons")), territory.census()
    )


def describe_census_blocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean, dispersion and exact quartiles of each census measure by municipality."""
    return census.describe_by_municipality(
        Territory(spark, data_dir).read("census_blocks"), settings
    )


def census_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute pairwise correlations of census measures over blocks where neither value is suppressed."""
    return correlation_matrix(
        Territory(spark, data_dir, settings).census_blocks(),
        list(settings.census_columns),
    )


def approx_decile_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate deciles of each census measure in a single scan, for block-level maps."""
    return approx_edges(
        Territory(spark, data_dir, settings).census_blocks(),
        list(settings.census_columns),
    )


def fill_schooling_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing schooling from adjacent zones, propagating iteratively from zones with known values."""
    territory = Territory(spark, data_dir, settings)
    (zones, edges), zone_census = run_in_parallel(
        spark, territory.zones_with_links, territory.census
    )
    return zone_graph.impute_schooling(zones, edges, zone_census)


def spatial_autocorrelation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute spatial autocorrelation (Moran's I) of population, schooling and crime across adjacent zones."""
    territory = Territory(spark, data_dir, settings)
    graph, zone_census, incidents = run_in_parallel(
        spark, territory.zones_with_links, territory.census, territory.incidents
    )
    return zone_graph.compute_autocorrelation(*graph, zone_census, incidents, settings)
