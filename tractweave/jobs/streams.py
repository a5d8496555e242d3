"""Streaming jobs that process all available input into stored tables and return those tables.

Rerunning a job with the same ``output_dir`` resumes from where the previous run stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators.tabular import union_all
from tractweave.plans import incremental
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.files import OK
from tractweave.storage.commits import TableStore
from tractweave.streaming import businesses, crime


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest new archives into both business history tables and return row counts per snapshot."""
    folder = resolve_output_folder(spark, output_dir, "history")
    archives = Territory(spark, data_dir).stream("business_archives")
    businesses.start_archive_ingest(archives, folder, settings).awaitTermination()
    store = TableStore(spark, folder)
    tables = {
        "n_archives": store.read(incremental.ARCHIVE_LEDGER).filter(
            F.col("outcome") == OK
        ),
        "n_consolidated": store.read(incremental.BUSINESS_HISTORY),
        "n_cleaned": store.read(incremental.CLEAN_HISTORY),
    }
    tagged_rows = union_all(
        table.select("snapshot", F.lit(True).alias(name))
        for name, table in tables.items()
    )
    return tagged_rows.groupBy("snapshot").agg(
        *(F.count(name).alias(name) for name in tables)
    )


def stream_economic_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain each zone's business count and diversity for the latest ingested snapshot."""
    territory = Territory(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "economy")
    records = territory.stream("business_records")
    businesses.start_zone_economy(
        records, territory.zones(), folder, settings
    ).awaitTermination()
    return TableStore(spark, folder).read(businesses.ZONE_ECONOMY)


def stream_security_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain each zone's crime count and density, handling new, duplicate and corrected reports."""
    territory = Territory(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "security")
    crime.start_zone_security(
        territory.stream("crime_reports"), territory.zones(), folder, settings
    ).awaitTermination()
    zone_metrics = TableStore(spark, folder).read(crime.ZONE_SECURITY)
    return zone_metrics.filter("conteo_delitos_alto_impacto > 0").drop(
        "ageb_area_total"
    )


def stream_crime_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count streamed reports per category in sliding four-week windows, along with late arrivals."""
    folder = resolve_output_folder(spark, output_dir, "windows")
    crime.start_window_counts(
        Territory(spark, data_dir).stream("crime_reports"), folder
    ).awaitTermination()
    return TableStore(spark, folder).read(crime.WINDOW_COUNTS)


def stream_crime_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect bursts of three or more incidents in a zone, each within 72 hours of the previous one."""
    territory = Territory(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "bursts")
    crime.start_bursts(
        territory.stream("crime_reports"), territory.zones(), folder, settings
    ).awaitTermination()
    return TableStore(spark, folder).read(crime.BURSTS)
