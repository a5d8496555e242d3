"""Incremental, idempotent table updates, applied one batch at a time."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from tractweave.operators.tabular import with_global_aggregates
from tractweave.plans import businesses, features
from tractweave.plans.boundaries import UNIT_KEY, intersect_layers
from tractweave.plans.crime import report_version
from tractweave.settings import Settings
from tractweave.sources.archives import read_archives
from tractweave.sources.files import log_skipped, skipped_files
from tractweave.storage.commits import Table, TableStore

ARCHIVE_LEDGER = Table(
    "archive_ledger",
    "file_path string, snapshot timestamp_ntz, outcome string, run_no int",
)
BUSINESS_HISTORY = Table(
    "business_history",
    "file_path string, id_denue string, nombre_establecimiento string, cve_scian string, "
    "personal_ocupado_estrato string, latitud double, longitud double, codigo_postal string, "
    "cve_ageb string, fecha_alta string, snapshot timestamp_ntz",
)
CLEAN_HISTORY = Table(
    "clean_history",
    "id_denue string, snapshot timestamp_ntz, latitud double, longitud double, cve_ageb string, "
    "codigo_postal string, cve_scian string, estrato_personal string",
)
REGISTRY = Table(
    "business_registry",
    "id_denue string, snapshots array<timestamp_ntz>, latitud double, longitud double, "
    "cve_scian string, estrato_personal string, cve_ageb string",
    key=("id_denue",),
)
REPORTS = Table(
    "current_reports",
    "report_id bigint, received_at timestamp_ntz, fecha_hecho timestamp_ntz, categoria_delito string, "
    "latitud double, longitud double",
    key=("report_id",),
)
CROSSWALK = Table(
    "crosswalk",
    f"{UNIT_KEY} string, cvegeo string, fragmento_area double, ageb_area_total double",
)
CRIME_RATES = Table(
    "crime_rates",
    f"{UNIT_KEY} string, covered_m2 double, tasa_delitos_km2 double, previous_rate double, updated_by string",
    key=(UNIT_KEY,),
)

_REGISTRY_VALUE_COLUMNS = (
    "latitud",
    "longitud",
    "cve_scian",
    "estrato_personal",
    "cve_ageb",
)
# Parquet file paths are hashed into buckets to bound the size of the collected list.
_MAX_SOURCE_FILE_HASHES = 1 << 15


def load_new_archives(
    store: TableStore, files: DataFrame, run_no: int, settings: Settings
) -> None:
    """Append unprocessed archives to both history tables and record them in the ledger.

    The ledger and history tables are committed atomically, so an archive is never partially loaded.
    """
    if store.has(ARCHIVE_LEDGER):
        files = find_unprocessed_files(files, store.read(ARCHIVE_LEDGER))
        if files is None:
            return
    records, audit = read_archives(files, settings)
    history = businesses.consolidate(records)
    rows_by_table = {
        BUSINESS_HISTORY: history,
        CLEAN_HISTORY: businesses.clean_business_records(history, settings),
        ARCHIVE_LEDGER: audit.withColumn("run_no", F.lit(run_no)),
    }
    store.commit(add=rows_by_table)
    log_skipped(skipped_files(audit))


def find_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """Return the rows of ``files`` that are missing from the ledger, or ``None`` if there are none.

    The anti join reads only paths. Filtering on the source Parquet files and the path range of the
    new rows then lets the scan skip the contents of earlier batches.
    """
    try:
        source_hash = F.pmod(
            F.xxhash64(files.metadataColumn("_metadata").file_path),
            F.lit(_MAX_SOURCE_FILE_HASHES),
        )
    except AnalysisException:
        # A micro-batch has no source file metadata, but it only contains new data anyway.
        source_hash = F.lit(0)
    unprocessed, metrics = materialize_with_metrics(
        files.select("file_path", source_hash.alias("holder")).join(
            ledger.select("file_path"), "file_path", "left_anti"
        ),
        holders=F.collect_set("holder"),
        paths=F.array(F.min("file_path"), F.max("file_path")),
    )
    if not metrics["holders"]:
        return None
    candidates = files.filter(
        source_hash.isin(metrics["holders"])
        & F.col("file_path").between(*metrics["paths"])
    )
    return candidates.join(
        broadcast_if_small(unprocessed.select("file_path")), "file_path", "left_semi"
    )


def merge_listings(store: TableStore, listings: DataFrame) -> None:
    """Upsert one snapshot's listings into the registry. An older snapshot never overwrites newer values.

    A snapshot contains nearly every business, so the registry is rewritten in full.
    """
    merged = (
        store.read(REGISTRY)
        .alias("known")
        .join(listings.alias("listed"), "id_denue", "full")
    )
    is_latest = "snapshots IS NULL OR snapshot >= array_max(snapshots)"
    registry = merged.selectExpr(
        "id_denue",
        "IF(snapshot IS NULL, snapshots, array_union(array(snapshot), coalesce(snapshots, array()))) AS snapshots",
        *(
            f"IF({is_latest}, listed.{name}, known.{name}) AS {name}"
            for name in _REGISTRY_VALUE_COLUMNS
        ),
    )
    store.commit(replace={REGISTRY: registry})


def read_registry(store: TableStore) -> DataFrame:
    """Return the latest values of every business ever listed, marking those in the latest snapshot as active."""
    return with_global_aggregates(
        store.read(REGISTRY), newest=F.max(F.array_max("snapshots"))
    ).selectExpr(
        "id_denue",
        "array_min(snapshots) AS first_snapshot",
        "array_max(snapshots) AS last_snapshot",
        "bigint(size(snapshots)) AS n_snapshots",
        *_REGISTRY_VALUE_COLUMNS,
        "array_max(snapshots) = newest AS is_active",
    )


def find_report_upserts(store: TableStore, batch: DataFrame) -> DataFrame:
    """Return the reports that a batch inserts or updates, with their ``new`` and ``old`` versions."""
    incoming = batch.groupBy("report_id").agg(F.max(report_version()).alias("new"))
    if not store.has(REPORTS):
        return incoming.withColumn(
            "old", F.lit(None).cast(incoming.schema["new"].dataType)
        )
    incoming = materialize(incoming)
    existing = store.read(REPORTS, only=incoming.select("report_id")).select(
        "report_id", report_version().alias("old")
    )
    return incoming.join(existing, "report_id", "left").filter(
        "old IS NULL OR new > old"
    )


def merge_reports(store: TableStore, batch: DataFrame) -> None:
    """Upsert a batch of reports, writing only the new and updated rows."""
    store.commit(
        add={REPORTS: find_report_upserts(store, batch).select("report_id", "new.*")}
    )


def init_crime_rates(
    store: TableStore, zones: DataFrame, units: DataFrame, census: DataFrame
) -> None:
    """Store the unit-to-zone crosswalk and a crime density of 0 per unit key, unless already initialized."""
    if store.has(CROSSWALK):
        return
    keyed_units = units.filter(F.col(UNIT_KEY).isNotNull())
    fragments = intersect_layers(
        keyed_units, zones, unit_columns=(UNIT_KEY,), zone_columns=("cvegeo",)
    )
    crosswalk = materialize(fragments.join(census, "cvegeo", "left_semi"))
    rates = (
        crosswalk.groupBy(UNIT_KEY)
        .agg(F.sum("fragmento_area").alias("covered_m2"))
        .selectExpr(
            "*",
            "0D AS tasa_delitos_km2",
            "0D AS previous_rate",
            "string(NULL) AS updated_by",
        )
    )
    store.commit(replace={CROSSWALK: crosswalk, CRIME_RATES: rates})


def update_crime_rates(
    store: TableStore,
    batch_id: str,
    zones: DataFrame,
    incidents: DataFrame,
    settings: Settings,
) -> None:
    """Increment the crime density of the units affected by a batch, unless it was already applied.

    Density is linear in the zone counts, so only the new incidents need a spatial join.
    """
    if store.has_applied(batch_id):
        return
    affected_fragments = store.read(CROSSWALK).join(
        features.count_incidents_by_zone(zones, incidents, settings), "cvegeo"
    )
    increments = (
        features.with_crime_rate(affected_fragments, settings)
        .groupBy(UNIT_KEY)
        .agg(F.expr("sum(tasa_delitos_km2 * fragmento_area)").alias("gain"))
    )
    updates = {
        "previous_rate": F.col("tasa_delitos_km2"),
        "tasa_delitos_km2": F.expr("tasa_delitos_km2 + gain / covered_m2"),
        "updated_by": F.lit(batch_id),
    }
    store.commit(
        batch_id,
        add={
            CRIME_RATES: store.read(CRIME_RATES)
            .join(increments, UNIT_KEY)
            .withColumns(updates)
        },
    )
