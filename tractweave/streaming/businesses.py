"""Streaming queries over business archives and directory records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractweave.execution import materialize
from tractweave.functions.projection import aggregate_by_location
from tractweave.operators.point_join import sum_sites_by_polygon
from tractweave.plans import businesses
from tractweave.plans.incremental import load_new_archives
from tractweave.settings import Settings
from tractweave.storage.commits import Table, TableStore
from tractweave.streaming.runner import format_batch_label, start_stream

LATEST_SNAPSHOT = Table("newest_snapshot", "snapshot timestamp_ntz")
ZONE_ACTIVITIES = Table(
    "zone_activities",
    "zone_fid bigint, snapshot timestamp_ntz, cve_scian string, businesses bigint",
    key=("zone_fid",),
)
ZONE_ECONOMY = Table(
    "zone_economy",
    "zone_fid bigint, snapshot timestamp_ntz, num_negocios bigint, indice_diversidad bigint",
    key=("zone_fid",),
)


def start_archive_ingest(
    archives: DataFrame,
    output_dir: str,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming archives to the consolidated and cleaned history tables.

    Loaded archives are tracked, so replaying a batch is idempotent.
    """

    def write_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        load_new_archives(store, batch_df, batch_id + 1, settings)

    return start_stream(archives, output_dir, write_batch, trigger_interval)


def start_zone_economy(
    records: DataFrame,
    zones: DataFrame,
    output_dir: str,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain each zone's business count and diversity for the latest snapshot in ``ZONE_ECONOMY``.

    Rows from older snapshots are dropped before the spatial join. Additional rows for the current
    snapshot upsert only the affected zones, while a newer snapshot overwrites the tables.
    """

    def write_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = businesses.BusinessDirectory(batch_df, settings).newest()
        snapshot_df = materialize(latest_df.select("snapshot").limit(1))
        batch_snapshot = snapshot_df.first()
        stored_snapshot = store.read(LATEST_SNAPSHOT).first()
        if not batch_snapshot or (stored_snapshot and batch_snapshot < stored_snapshot):
            return

        sites = aggregate_by_location(
            latest_df,
            settings.utm,
            "snapshot",
            "cve_scian",
            businesses=F.count("id_denue"),
        )
        group_cols = ["zone_fid", "snapshot", "cve_scian"]
        counts = materialize(
            sum_sites_by_polygon(
                sites, zones, ["zone_fid"], "businesses", by=["snapshot", "cve_scian"]
            )
        )
        if batch_snapshot == stored_snapshot:
            existing_counts = store.read(
                ZONE_ACTIVITIES, only=counts.select("zone_fid").distinct()
            )
            grouped = counts.unionByName(existing_counts).groupBy(*group_cols)
            counts = materialize(grouped.agg(F.sum("businesses").alias("businesses")))
        zone_metrics = counts.groupBy("zone_fid", "snapshot").agg(
            F.sum("businesses").alias("num_negocios"),
            F.count("cve_scian").alias("indice_diversidad"),
        )
        changes = {ZONE_ACTIVITIES: counts, ZONE_ECONOMY: zone_metrics}
        if batch_snapshot == stored_snapshot:
            store.commit(format_batch_label(batch_id), add=changes)
        else:
            store.commit(
                format_batch_label(batch_id),
                replace=changes | {LATEST_SNAPSHOT: snapshot_df},
            )

    input_df = records.select(
        "source_file", "id_denue", "cve_scian", "cve_ageb", "latitud", "longitud"
    )
    return start_stream(input_df, output_dir, write_batch, trigger_interval)
