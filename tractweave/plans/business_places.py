"""Spatial analysis of businesses: zone and unit membership, proximity and record linkage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import (
    evaluate_once,
    prevent_broadcast,
    run_in_parallel,
    materialize,
)
from tractweave.functions.numbers import parse_number
from tractweave.functions.projection import (
    UtmZone,
    reproject_points,
    project_points_to_utm,
)
from tractweave.functions.text import fold_name
from tractweave.operators.copies import deduplicate_polygons
from tractweave.operators.grid import CELL, explode_nearby_cells, with_cell_key, metres
from tractweave.operators.layers import layer_utm
from tractweave.operators.neighbours import nearest_neighbours
from tractweave.operators.point_join import (
    join_points_by_distinct_location,
    aggregate_containing_polygons,
)
from tractweave.operators.proximity import count_within_radii, nearest_within
from tractweave.operators.similar_names import fuzzy_join_names
from tractweave.operators.tabular import with_global_aggregates
from tractweave.plans.boundaries import UNIT_KEY, filter_keyed_units
from tractweave.plans.businesses import filter_identified, sector_code

_RAW_RECORD_COLUMNS = ["nombre_establecimiento", "cve_scian", "latitud", "longitud"]
# Name matching is blocked by grid cell. At this cell size, most search radii fit within a single cell.
_RADII_PER_CELL = 8


def declared_zone_agreement(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Per snapshot, count records located in their declared zone, in a different zone, or outside all zones."""
    utm = layer_utm(zones)
    zone_cols = ["zone_fid", "cve_ageb"]
    locations = history.groupBy(
        "snapshot", "longitud", "latitud", F.col("cve_ageb").alias("declared")
    ).count()
    # Keep locations outside the projection's range; they get null coordinates and match no zone.
    locations = locations.withColumn("lon", F.when(utm.covers(), F.col("longitud")))
    locations = reproject_points(
        locations, utm.to_metres(), ("lon", "latitud"), ("x", "y")
    )
    in_declared_zone = F.max(
        F.when(
            F.col("zone_fid").isNotNull(),
            F.col("cve_ageb").eqNullSafe(F.col("declared")),
        )
    )
    count_conditions = {
        "n_records": "true",
        "n_agree": "agrees",
        "n_disagree": "NOT agrees",
        "n_outside": "agrees IS NULL",
    }
    return (
        aggregate_containing_polygons(
            locations,
            deduplicate_polygons(zones, *zone_cols),
            zone_cols,
            in_declared_zone.alias("agrees"),
        )
        .groupBy("snapshot")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, count, 0))").alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def location_quotients(current_businesses: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each sector's share of a unit's businesses, divided by its share across all units."""
    points = project_points_to_utm(
        current_businesses.filter("cve_scian IS NOT NULL"), layer_utm(units)
    )
    counts = (
        join_points_by_distinct_location(
            points.select("id_denue", "cve_scian", "x", "y"),
            filter_keyed_units(units),
            [UNIT_KEY],
        )
        .groupBy(UNIT_KEY, sector_code().alias("sector"))
        .agg(F.count_distinct("id_denue").alias("n_businesses"))
    )
    unit_total = F.sum("n_businesses").over(Window.partitionBy(UNIT_KEY))
    shares = materialize(
        counts.withColumn("unit_share", F.col("n_businesses") / unit_total)
    )
    sector_totals = shares.groupBy("sector").agg(
        F.sum("n_businesses").alias("in_sector")
    )
    return shares.join(
        with_global_aggregates(sector_totals, of=shares, overall=F.sum("n_businesses")),
        "sector",
    ).selectExpr(
        *shares.columns, "unit_share / (in_sector / overall) AS location_quotient"
    )


def find_nearest_competitors(
    current_businesses: DataFrame, utm: UtmZone, k: int
) -> DataFrame:
    """Find each business's ``k`` nearest neighbours with the same activity code, with no distance limit."""
    points = project_points_to_utm(
        current_businesses.filter("cve_scian IS NOT NULL"), utm
    ).select("id_denue", "cve_scian", "x", "y")
    nearest = nearest_neighbours(materialize(points), "id_denue", "cve_scian", k)
    return nearest.withColumnRenamed("neighbour", "competitor_id")


def crime_exposure(
    current_businesses: DataFrame,
    incidents: DataFrame,
    utm: UtmZone,
    radii_m: Sequence[int],
) -> DataFrame:
    """For each business, count distinct reports within each radius and compute the distance to the nearest."""
    business_points = materialize(
        project_points_to_utm(current_businesses, utm).select("id_denue", "x", "y")
    )
    report_points = materialize(
        project_points_to_utm(incidents, utm).select("report_id", "x", "y")
    )
    radius_counts, nearest = run_in_parallel(
        business_points.sparkSession,
        lambda: count_within_radii(
            business_points, report_points, "report_id", radii_m
        ),
        lambda: nearest_within(business_points, report_points, max(radii_m)),
    )
    count_exprs = {
        f"n_within_{radius}m": F.when(F.col("radius") == radius, F.col("n_members"))
        for radius in radii_m
    }
    pivoted_counts = radius_counts.groupBy("x", "y").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items())
    )
    exposure = business_points.join(
        pivoted_counts.join(nearest, ["x", "y"]), ["x", "y"], "left"
    )
    return exposure.na.fill(0, list(count_exprs)).select(
        "id_denue", *count_exprs, "nearest_m"
    )


def link_records_without_id(
    records: DataFrame, utm: UtmZone, radius_m: float
) -> DataFrame:
    """Link each distinct record without an ID to the best-matching business that has one.

    Candidates must share the activity code, lie within the radius and have a fuzzy-matching name.
    Distinct names are matched first, so candidates can be counted without a pairwise join of records.
    """
    complete_records = records.na.drop(subset=_RAW_RECORD_COLUMNS).select(
        "id_denue", *_RAW_RECORD_COLUMNS
    )
    parsed = evaluate_once(
        complete_records, lon=parse_number("longitud"), lat=parse_number("latitud")
    )
    # Raw coordinate strings are part of the deduplication key only for records without an ID.
    raw_coordinates = {
        name: F.when(F.col("id_denue").isNull(), F.col(name))
        for name in ("latitud", "longitud")
    }
    projected = project_points_to_utm(
        parsed.withColumns(raw_coordinates).distinct(), utm, "lon", "lat"
    ).drop("lon", "lat")
    normalized = materialize(
        projected.withColumn("name", fold_name(F.col("nombre_establecimiento")))
    )

    unidentified = normalized.filter("id_denue IS NULL").drop("id_denue")
    identified = filter_identified(normalized).selectExpr(
        "id_denue", "cve_scian", "name AS other_name", "x", "y"
    )
    cell_size = metres(_RADII_PER_CELL * radius_m)
    identified = with_cell_key(identified, cell_size)
    blocking_keys = ["cve_scian", *CELL]
    query_names = (
        explode_nearby_cells(unidentified, cell_size, metres(radius_m))
        .select(*blocking_keys, "name")
        .distinct()
    )
    name_matches = fuzzy_join_names(
        materialize(query_names),
        materialize(identified.select(*blocking_keys, "other_name").distinct()),
        blocking_keys,
    )
    candidates = identified.join(
        prevent_broadcast(materialize(name_matches)), [*blocking_keys, "other_name"]
    )
    join_keys = ["cve_scian", "name"]
    matches = count_within_radii(
        unidentified,
        candidates,
        "id_denue",
        [radius_m],
        join_keys,
        F.struct("edits", "id_denue"),
    )
    return unidentified.join(matches, [*join_keys, "x", "y"], "left").selectExpr(
        *_RAW_RECORD_COLUMNS,
        "coalesce(n_members, 0) AS n_candidates",
        "lowest.id_denue AS matched_id",
        "lowest.edits AS name_distance",
    )
