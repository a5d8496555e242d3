"""Business openings, relocations, attribute changes and closures between snapshots.

Snapshots are monthly, so the ``calendar`` array of all snapshots is small. Its length also bounds
the size of a window partitioned by business or by zone.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.functions.numbers import per_km2
from tractweave.functions.projection import project_points_to_utm, aggregate_by_location
from tractweave.operators.copies import summarize_with_dedup
from tractweave.operators.interpolation import AREA_EPSILON
from tractweave.operators.layers import layer_utm
from tractweave.operators.point_join import (
    join_points_to_polygons,
    join_points_by_distinct_location,
)
from tractweave.operators.tabular import with_global_aggregates
from tractweave.plans.businesses import (
    LISTING_COLUMNS,
    filter_identified,
    listings,
    sector_code,
)


def with_calendar(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``calendar`` column containing the sorted distinct snapshots in ``history``."""
    return with_global_aggregates(
        df, of=history, calendar=F.array_sort(F.collect_set("snapshot"))
    )


def _listings_with_period(history: DataFrame) -> DataFrame:
    """Return listings with a 1-based snapshot index (``period``) and their ``next_snapshot``."""
    calendar_listings = with_calendar(listings(history), filter_identified(history))
    indexed = calendar_listings.withColumn(
        "period", F.expr("int(array_position(calendar, snapshot))")
    )
    return indexed.withColumn("next_snapshot", F.get("calendar", "period")).drop(
        "calendar"
    )


def build_version_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per run of consecutive snapshots in which a business is unchanged."""
    tracked_cols = ["cve_scian", "estrato_personal", "cve_ageb"]
    # Gaps and islands: the period minus the row number is constant within a run.
    row_number = F.row_number().over(
        Window.partitionBy("id_denue", *tracked_cols).orderBy("period")
    )
    runs = (
        _listings_with_period(history)
        .repartition("id_denue")
        .withColumn("run", F.col("period") - row_number)
        .groupBy("id_denue", *tracked_cols, "run")
        .agg(
            F.min("snapshot").alias("valid_from"),
            F.max_by("next_snapshot", "period").alias("valid_to"),
            F.count("*").alias("n_snapshots"),
        )
    )
    version_no = F.row_number().over(
        Window.partitionBy("id_denue").orderBy("valid_from")
    )
    return runs.select(
        "id_denue",
        version_no.alias("version_no"),
        "valid_from",
        "valid_to",
        "n_snapshots",
        *tracked_cols,
    )


def compute_cohort_survival(history: DataFrame) -> DataFrame:
    """Per cohort, sector and snapshot, count listed businesses and survivors (listed then or later)."""
    listing_patterns = (
        listings(history)
        .groupBy("id_denue")
        .agg(
            F.array_sort(F.collect_list("snapshot")).alias("listed"),
            F.min_by(F.coalesce(sector_code(), F.lit("unknown")), "snapshot").alias(
                "sector"
            ),
        )
        .groupBy("listed", "sector")
        .agg(F.count("*").alias("businesses"))
    )
    return (
        with_calendar(listing_patterns, filter_identified(history))
        .selectExpr("*", "array_min(listed) AS cohort", "explode(calendar) AS snapshot")
        .filter("snapshot >= cohort")
        .groupBy("cohort", "sector", "snapshot")
        .agg(
            F.sum("businesses").alias("cohort_size"),
            F.expr("sum(IF(array_contains(listed, snapshot), businesses, 0))").alias(
                "n_listed"
            ),
            F.expr("sum(IF(array_max(listed) >= snapshot, businesses, 0))").alias(
                "n_surviving"
            ),
        )
        .withColumn("survival_rate", F.col("n_surviving") / F.col("cohort_size"))
    )


def compute_churn(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Count openings, closures and relocations per zone between consecutive snapshots."""
    was_listed, stays_listed = _adjacent_period_flags("id_denue")
    flagged_listings = _listings_with_period(history).withColumns(
        {"was_listed": was_listed, "stays_listed": stays_listed}
    )
    points = project_points_to_utm(flagged_listings, layer_utm(zones)).drop(
        *LISTING_COLUMNS, "n_records"
    )
    return summarize_with_dedup(zones, ["zone_fid"], partial(_count_changes, points))


def _adjacent_period_flags(*key_cols: str) -> tuple[Column, ...]:
    """Return two flags indicating whether the key has a row in the previous and in the next period."""
    window = Window.partitionBy(*key_cols).orderBy("period")
    return tuple(
        F.lead("period", offset).over(window).eqNullSafe(F.col("period") + offset)
        for offset in (-1, 1)
    )


def _count_changes(
    points: DataFrame, zones: DataFrame, zone: Sequence[str]
) -> DataFrame:
    was_in_zone, stays_in_zone = _adjacent_period_flags("id_denue", *zone)
    zone_listings = join_points_by_distinct_location(points, zones, zone).withColumns(
        {"was_here": was_in_zone, "stays_here": stays_in_zone}
    )
    # Emit each listing twice: once to compare with the previous snapshot and once with the next.
    comparisons = zone_listings.selectExpr(
        *zone,
        """stack(2, IF(period > 1, snapshot, NULL), true, was_listed, was_here,
                    next_snapshot, false, stays_listed, stays_here)
           AS (snapshot, is_later, listed_in_both, here_in_both)""",
    )
    count_conditions = {
        "n_before": "NOT is_later",
        "n_after": "is_later",
        "n_opened": "is_later AND NOT listed_in_both",
        "n_closed": "NOT is_later AND NOT listed_in_both",
        "n_moved_in": "is_later AND listed_in_both AND NOT here_in_both",
        "n_moved_out": "NOT is_later AND listed_in_both AND NOT here_in_both",
    }
    return (
        comparisons.filter("snapshot IS NOT NULL")
        .groupBy(*zone, "snapshot")
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def build_zone_panel(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute business counts, diversity and density per snapshot for every zone with a geometry."""
    measure_cols = ["n_records", "num_negocios", "indice_diversidad"]
    aggregations = {"records": F.count("*"), "businesses": F.count("id_denue")}
    locations = aggregate_by_location(
        history, layer_utm(zones), "snapshot", "cve_scian", **aggregations
    )

    def count_by_zone(polygons: DataFrame, zone: Sequence[str]) -> DataFrame:
        return (
            join_points_to_polygons(locations, polygons, zone)
            .groupBy(*zone, "snapshot")
            .agg(F.sum("records"), F.sum("businesses"), F.count_distinct("cve_scian"))
            .toDF(*zone, "snapshot", *measure_cols)
        )

    counts = summarize_with_dedup(zones, ["zone_fid"], count_by_zone)
    valid_zones = zones.filter(F.col("geometry").isNotNull()).select(
        "zone_fid", "ageb_area_total"
    )
    zone_snapshots = with_calendar(valid_zones, history).select(
        *valid_zones.columns, F.explode("calendar").alias("snapshot")
    )
    previous_count = F.lag("n_records").over(
        Window.partitionBy("zone_fid").orderBy("snapshot")
    )
    return (
        zone_snapshots.join(counts, ["zone_fid", "snapshot"], "left")
        .na.fill(0, measure_cols)
        .select(
            "zone_fid",
            "snapshot",
            *measure_cols,
            per_km2(
                F.col("num_negocios"), F.col("ageb_area_total"), AREA_EPSILON
            ).alias("densidad_negocios"),
            (F.col("n_records") - previous_count).alias("record_change"),
        )
    )
