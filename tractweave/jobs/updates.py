"""Jobs that replay the input tables as a series of batches into incrementally maintained tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.functions.snapshots import timestamp_ntz_literal
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.plans import businesses, incremental
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.files import OK
from tractweave.sources.outputs import write_table
from tractweave.storage.commits import TableStore


def incremental_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoffs: tuple[str | None, ...] = ("2025-01-01", None, None),
) -> DataFrame:
    """Load the business history over several runs, each extracting only unprocessed archives.

    Each run reads the archives that landed before its cutoff, or all archives if the cutoff is None.
    Returns one row per loaded archive, with the run that loaded it and its row count.
    """
    archives = Territory(spark, data_dir).read("business_archives")
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "history"))
    for run_no, cutoff in enumerate(cutoffs, 1):
        landed_archives = (
            archives.filter(F.col("landed_at") < timestamp_ntz_literal(cutoff))
            if cutoff
            else archives
        )
        incremental.load_new_archives(store, landed_archives, run_no, settings)
    row_counts = store.read(incremental.BUSINESS_HISTORY).groupBy("file_path").count()
    return (
        store.read(incremental.ARCHIVE_LEDGER)
        .filter(F.col("outcome") == OK)
        .join(row_counts, "file_path", "left")
        .selectExpr(
            "file_path",
            "snapshot",
            "run_no AS loaded_in_run",
            "coalesce(count, 0) AS n_rows",
        )
    )


def upsert_business_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert snapshots in chronological order into a registry of each business's latest state."""
    folder = resolve_output_folder(spark, output_dir, "registry")
    listings = businesses.listings(
        Territory(spark, data_dir, settings).business_history()
    )
    listings = write_table(listings, folder, "listings", ["snapshot"])
    store = TableStore(spark, folder)
    for (month,) in sorted(listings.select("snapshot").distinct().collect()):
        incremental.merge_listings(
            store,
            listings.filter(
                F.col("snapshot") == timestamp_ntz_literal(month.isoformat())
            ),
        )
    return incremental.read_registry(store)


def upsert_crime_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: tuple[str | None, ...] = ("2024-01-01", None),
) -> DataFrame:
    """Upsert overlapping batches of crime reports into a table of each report's latest version.

    Each batch contains the rows received before its cutoff, or all rows if the cutoff is None.
    """
    reports = Territory(spark, data_dir).read("crime_reports")
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "reports"))
    for cutoff in cutoffs:
        incremental.merge_reports(
            store,
            (
                reports.filter(F.col("received_at") < timestamp_ntz_literal(cutoff))
                if cutoff
                else reports
            ),
        )
    return store.read(incremental.REPORTS)


def refresh_unit_crime_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Store neighbourhood crime densities as of a cutoff, then apply later reports without recomputing the overlay."""
    territory = Territory(spark, data_dir, settings)
    zones, units = territory.zones_and_units()
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "rates"))
    incremental.init_crime_rates(store, zones, units, territory.census())
    is_before_cutoff = F.col("received_at") < timestamp_ntz_literal(cutoff)
    update_batch_id = f"from {cutoff}"
    for batch_id, predicate in {
        f"before {cutoff}": is_before_cutoff,
        update_batch_id: ~is_before_cutoff,
    }.items():
        incremental.update_crime_rates(
            store, batch_id, zones, territory.incidents().filter(predicate), settings
        )
    was_updated = F.col("updated_by").eqNullSafe(update_batch_id)
    return store.read(incremental.CRIME_RATES).select(
        UNIT_KEY,
        F.when(was_updated, F.col("previous_rate"))
        .otherwise(F.col("tasa_delitos_km2"))
        .alias("rate_before"),
        F.col("tasa_delitos_km2").alias("rate_after"),
        was_updated.alias("was_updated"),
    )
