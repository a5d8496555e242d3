"""Jobs that ingest and audit raw source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel
from tractweave.functions.polygons import count_parts, polygon_bounds
from tractweave.jobs.territory import resolve_output_folder
from tractweave.plans.build import UNIT_FIELDS, ZONE_FIELDS
from tractweave.plans.businesses import consolidate
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources import archives, delimited
from tractweave.sources.files import report_skipped, skipped_files
from tractweave.sources.outputs import write_table
from tractweave.sources.shapefiles import read_shapefiles
from tractweave.sources.tables import InputTables


def snapshot_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse each business archive's snapshot month from its file name, and write a report of undated archives."""
    catalog = archives.catalog_archives(
        InputTables(spark, data_dir).read("business_archives"), settings
    )
    undated = catalog.filter("snapshot IS NULL").selectExpr(
        "file_path AS path", "'undated' AS reason"
    )
    report_skipped(undated, resolve_output_folder(spark, output_dir, "history"))
    return catalog


def archive_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which CSV member would be loaded from each archive, or why the archive would be skipped."""
    audit = archives.audit_archives(
        InputTables(spark, data_dir).read("business_archives"), settings
    )
    return audit.select(
        "file_path", "outcome", "member_name", "text_encoding", "n_records"
    )


def harmonize_headers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mapping from source headers to standard columns for each readable archive."""
    audit = archives.audit_archives(
        InputTables(spark, data_dir).read("business_archives"),
        settings,
        count_records=False,
    )
    return audit.select("file_path", F.inline("headers"))


def consolidate_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Extract all dated archives and write one history table with a standard schema and numeric coordinates."""
    folder = resolve_output_folder(spark, output_dir, "history")
    records, audit = archives.read_archives(
        InputTables(spark, data_dir).read("business_archives"), settings
    )
    history, _ = run_in_parallel(
        spark,
        lambda: write_table(
            consolidate(records), folder, "consolidate_snapshots", ["snapshot"]
        ),
        lambda: report_skipped(skipped_files(audit), folder),
    )
    return history.drop("file_path")


def read_polygon_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all source shapefiles to one table and return a geometry summary for each record."""
    folder = resolve_output_folder(spark, output_dir, "layers")
    records, audit = read_shapefiles(
        InputTables(spark, data_dir).read("layer_files"), settings.utm
    )
    written_df, _ = run_in_parallel(
        spark,
        lambda: write_table(records, folder, "polygon_layers"),
        lambda: report_skipped(skipped_files(audit), folder),
    )
    attribute_columns = {
        name: F.col("attributes")[name] for name in (*ZONE_FIELDS, *UNIT_FIELDS)
    }
    count_columns = {
        name: F.coalesce(count, F.lit(0)) for name, count in count_parts("geom").items()
    }
    summary_columns = attribute_columns | count_columns | polygon_bounds("geom")
    return written_df.withColumns(summary_columns).select(
        "layer_path", "record_no", "crs", *summary_columns
    )


def read_census_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the census CSV files, detecting each file's encoding and keeping all fields as strings."""
    files = InputTables(spark, data_dir).read("census_files")
    return delimited.read_census_files(files, list(settings.census_columns)).records


def read_crime_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read category and coordinates from the crime CSV files, and write a report of unreadable files."""
    records, audit = delimited.read_crime_files(
        InputTables(spark, data_dir).read("crime_files")
    )
    report_skipped(
        skipped_files(audit), resolve_output_folder(spark, output_dir, "crime")
    )
    return records
