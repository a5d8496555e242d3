"""Streaming queries over crime reports.

Reports can be resent or corrected years late and must still be counted, so none of these queries
uses a watermark. Their state grows with the number of reports and is stored in RocksDB.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractweave.execution import materialize
from tractweave.functions.projection import project_points_to_utm, aggregate_by_location
from tractweave.operators.point_join import (
    join_points_to_polygons,
    sum_sites_by_polygon,
)
from tractweave.plans import crime, features
from tractweave.plans.incremental import REPORTS, find_report_upserts
from tractweave.settings import Settings
from tractweave.storage.commits import Table, TableStore
from tractweave.streaming.runner import format_batch_label, start_stream

ZONE_SECURITY = Table(
    "zone_security",
    "zone_fid bigint, ageb_area_total double, conteo_delitos_alto_impacto bigint, tasa_delitos_km2 double",
    key=("zone_fid",),
)
WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp_ntz, categoria_delito string, window_end timestamp_ntz, n_reports bigint, n_late bigint",
    key=("window_start", "categoria_delito"),
)
ZONE_SLOTS = Table(
    "zone_slots",
    "zone_fid bigint, slot timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz, n_events bigint",
    key=("zone_fid", "slot"),
)
BURSTS = Table(
    "bursts",
    "zone_fid bigint, first_at timestamp_ntz, last_at timestamp_ntz, n_events bigint",
    key=("zone_fid",),
)

# Spark aligns windows to the Unix epoch, 1970-01-01, which was a Thursday.
_MONDAY_OFFSET = "4 days"


def start_zone_security(
    reports: DataFrame,
    zones: DataFrame,
    output_dir: str,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the count and density of each zone's current high-impact reports in ``ZONE_SECURITY``.

    A correction retracts the old version of a report from its zones and adds the new version.
    A zone whose last report is retracted keeps a row with a count of 0.
    """
    zone_cols = ["zone_fid", "ageb_area_total"]
    count_col = "conteo_delitos_alto_impacto"

    def write_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        upserts = materialize(find_report_upserts(store, batch_df))
        deltas = upserts.selectExpr(
            "stack(2, new, 1, old, -1) AS (version, change)"
        ).select("version.*", "change")
        sites = aggregate_by_location(
            crime.incidents(deltas, settings), settings.utm, change=F.sum("change")
        )
        counts = sum_sites_by_polygon(
            sites, zones, zone_cols, "change"
        ).withColumnRenamed("change", count_col)
        if store.has(ZONE_SECURITY):
            counts = materialize(counts)
            existing_counts = store.read(
                ZONE_SECURITY, only=counts.select("zone_fid")
            ).select(*counts.columns)
            counts = (
                counts.union(existing_counts)
                .groupBy(*zone_cols)
                .agg(F.sum(count_col).alias(count_col))
            )
        changes = {
            REPORTS: upserts.select("report_id", "new.*"),
            ZONE_SECURITY: features.with_crime_rate(counts, settings),
        }
        store.commit(format_batch_label(batch_id), add=changes)

    return start_stream(
        reports.select(*crime.REPORT_COLUMNS), output_dir, write_batch, trigger_interval
    )


def start_window_counts(
    reports: DataFrame,
    output_dir: str,
    window_weeks: int = 4,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain report counts per category in ``WINDOW_COUNTS``, using sliding windows that start every Monday."""
    dedup_cols = ["report_id", "received_at", "fecha_hecho", "categoria_delito"]
    counts = (
        reports.select(*dedup_cols)
        .na.drop(subset=["fecha_hecho", "categoria_delito"])
        .dropDuplicates()
        .withColumn(
            "span",
            F.window("fecha_hecho", f"{window_weeks} weeks", "1 week", _MONDAY_OFFSET),
        )
        .selectExpr("*", "span.start AS window_start", "span.end AS window_end")
        .groupBy("window_start", "categoria_delito", "window_end")
        .agg(
            F.count("*").alias("n_reports"),
            F.expr("count_if(received_at >= window_end)").alias("n_late"),
        )
    )

    def write_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        store.commit(format_batch_label(batch_id), add={WINDOW_COUNTS: batch_df})

    return start_stream(counts, output_dir, write_batch, trigger_interval, "update")


def start_bursts(
    reports: DataFrame,
    zones: DataFrame,
    output_dir: str,
    settings: Settings,
    gap_hours: int = 72,
    min_events: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each zone's incidents and maintain sessions of at least ``min_events`` in ``BURSTS``.

    Events are pre-aggregated into tumbling windows (slots) of ``gap_hours``, the session gap, so a slot's
    events always share a session. Slots are then merged into sessions, so even the busiest zone sorts few rows.
    """
    points = project_points_to_utm(
        crime.incidents(reports, settings).filter("fecha_hecho IS NOT NULL"),
        settings.utm,
    )
    slots = (
        join_points_to_polygons(
            points.select("report_id", "fecha_hecho", "x", "y"), zones, ["zone_fid"]
        )
        .select("zone_fid", "report_id", "fecha_hecho")
        .dropDuplicates()
        .groupBy(
            "zone_fid",
            F.window("fecha_hecho", f"{gap_hours} hours").start.alias("slot"),
        )
        .agg(
            F.min("fecha_hecho").alias("first_at"),
            F.max("fecha_hecho").alias("last_at"),
            F.count("*").alias("n_events"),
        )
    )

    def write_batch(store: TableStore, batch_df: DataFrame, batch_id: int) -> None:
        updated_slots = merged_slots = materialize(batch_df)
        if store.has(ZONE_SLOTS):
            existing_slots = store.read(
                ZONE_SLOTS, only=updated_slots.select("zone_fid").distinct()
            )
            merged_slots = updated_slots.unionByName(
                existing_slots.join(updated_slots, list(ZONE_SLOTS.key), "left_anti")
            )
        # Sessions only grow or merge, so the upsert always replaces an updated zone's existing bursts.
        bursts = _sessionize_slots(merged_slots, gap_hours).filter(
            F.col("n_events") >= min_events
        )
        store.commit(
            format_batch_label(batch_id),
            add={ZONE_SLOTS: updated_slots, BURSTS: bursts},
        )

    return start_stream(slots, output_dir, write_batch, trigger_interval, "update")


def _sessionize_slots(slots: DataFrame, gap_hours: int) -> DataFrame:
    zone_window = Window.partitionBy("zone_fid").orderBy("slot")
    session_expiry = F.lag("last_at").over(zone_window) + F.expr(
        f"INTERVAL {gap_hours:d} HOURS"
    )
    return (
        slots.withColumn("after_pause", F.col("first_at") > session_expiry)
        .withColumn("run", F.count_if("after_pause").over(zone_window))
        .groupBy("zone_fid", "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_events").alias("n_events"),
        )
    )
