"""Property price trends per neighbourhood, and point-in-time context features for each price."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import materialize
from tractweave.functions.numbers import is_finite
from tractweave.functions.projection import project_points_to_utm
from tractweave.operators.copies import deduplicate_polygons
from tractweave.operators.distribution import unpivot_measures, rank_values
from tractweave.operators.layers import layer_utm
from tractweave.operators.point_join import (
    join_points_to_polygons,
    join_points_by_distinct_location,
)
from tractweave.plans.boundaries import UNIT_KEY, filter_keyed_units
from tractweave.plans.business_dynamics import with_calendar

# Appreciation tertiles, from lowest to highest.
APPRECIATION_CLASSES = ("Bajo", "Medio", "Alto")
DAYS_PER_YEAR = 365.25
MIN_PRICES = 5


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep dated rows with a positive, finite price and area, adding ``log_price`` per square metre and epoch ``years``."""
    price, area = F.col("price"), F.col("area_m2")
    is_valid = (
        F.col("observed_on").isNotNull()
        & (price > 0)
        & is_finite(price)
        & (area > 0)
        & is_finite(area)
    )
    return prices.filter(is_valid).withColumns(
        {
            "log_price": F.ln(price) - F.ln(area),
            "years": F.unix_date("observed_on") / DAYS_PER_YEAR,
        }
    )


def join_prices_to_units(prices: DataFrame, units: DataFrame) -> DataFrame:
    """Spatially join valid prices to the units that contain them, with one row per price and unit key."""
    unit_prices = join_points_to_polygons(
        project_points_to_utm(filter_valid_prices(prices), layer_utm(units)),
        filter_keyed_units(units),
        [UNIT_KEY],
    )
    return unit_prices.select(
        UNIT_KEY, "price_id", "observed_on", "log_price", "years"
    ).distinct()


def compute_price_trends(
    unit_prices: DataFrame, group_columns: Sequence[str], min_prices: int = MIN_PRICES
) -> DataFrame:
    """Compute annual growth in price per square metre for groups with at least ``min_prices`` prices on two or more dates."""
    slope = F.try_divide(F.covar_pop("log_price", "years"), F.var_pop("years"))
    trends = unit_prices.groupBy(*group_columns).agg(
        F.count("*").alias("n_prices"),
        F.expm1(slope).alias("appreciation"),
        (F.min("years") < F.max("years")).alias("spans_time"),
    )
    return trends.filter((F.col("n_prices") >= min_prices) & F.col("spans_time")).drop(
        "spans_time"
    )


def round_for_ranking(measure: str, decimals: int) -> Column:
    """Round a measure and cap it at the largest double. A steep rise over a few days can overflow but must rank highest."""
    return F.least(F.round(measure, decimals), F.lit(sys.float_info.max))


def appreciation(
    prices: DataFrame, units: DataFrame, min_prices: int = MIN_PRICES
) -> DataFrame:
    """Compute annual growth in price per square metre, and its class, for each unit key with enough prices."""
    trends = compute_price_trends(
        join_prices_to_units(prices, units), [UNIT_KEY], min_prices
    )
    trends = materialize(
        trends.withColumn("compared", round_for_ranking("appreciation", 9))
    )
    ranks = rank_values(
        unpivot_measures(trends, ["compared"]), ["measure_name"]
    ).withColumnRenamed("value", "compared")
    class_index = F.expr(f"int({len(APPRECIATION_CLASSES)} * n_below div n_values)")
    label = F.get(F.lit(list(APPRECIATION_CLASSES)), class_index).alias(
        "appreciation_class"
    )
    return trends.join(ranks, "compared").select(
        UNIT_KEY, "n_prices", "appreciation", label
    )


def join_context_as_of(
    prices: DataFrame,
    zones: DataFrame,
    clean_history: DataFrame,
    incidents: DataFrame,
    lookback_days: int = 365,
) -> DataFrame:
    """Join each price to its zone's business count and recent incident count as of its observation date."""
    zones = deduplicate_polygons(zones, "zone_fid")

    def join_to_zones(df: DataFrame, *columns: str) -> DataFrame:
        return join_points_by_distinct_location(
            project_points_to_utm(df, layer_utm(zones)).select(*columns, "x", "y"),
            zones,
            ["zone_fid"],
        )

    zone_prices = materialize(
        join_to_zones(
            prices.filter("observed_on IS NOT NULL"), "price_id", "observed_on"
        )
        .groupBy("price_id", F.col("observed_on").alias("day"))
        .agg(F.min("zone_fid").alias("zone_fid"))
    )
    zone_listings = join_to_zones(clean_history, "snapshot", "id_denue")
    business_counts = zone_listings.groupBy("zone_fid", "snapshot").agg(
        F.count_distinct("id_denue").alias("businesses")
    )
    incident_counts = _count_recent_reports(
        join_to_zones(incidents, "report_id", "received_at"), zone_prices, lookback_days
    )
    as_of_snapshot = F.expr(
        "array_max(filter(calendar, month -> month <= CAST(day AS timestamp_ntz)))"
    )
    return (
        with_calendar(zone_prices, clean_history)
        .select(*zone_prices.columns, as_of_snapshot.alias("snapshot"))
        .join(business_counts, ["zone_fid", "snapshot"], "left")
        .join(incident_counts, ["zone_fid", "day"])
        .selectExpr(
            "price_id",
            "zone_fid",
            "snapshot",
            "IF(snapshot IS NULL, NULL, coalesce(businesses, 0)) AS num_negocios",
            "recent_incidents",
        )
    )


def _count_recent_reports(
    zone_reports: DataFrame, query_dates: DataFrame, lookback_days: int
) -> DataFrame:
    """Count the distinct reports received in the ``lookback_days`` before each queried ``zone_fid`` and ``day``.

    Each report emits +1 on the day it enters the lookback window and -1 on the day it expires. A running
    sum per zone then gives the count for every date, avoiding a range join between dates and reports.
    """
    received = zone_reports.select(
        "zone_fid", "report_id", F.col("received_at").cast("date").alias("day")
    ).distinct()
    expiry_date = F.date_add("day", lookback_days + 1)
    # A report resent before it expires only extends its interval, so it is not counted twice.
    previous_expiry = F.lag(expiry_date).over(
        Window.partitionBy("zone_fid", "report_id").orderBy("day")
    )
    start_date = F.greatest(F.date_add("day", 1), previous_expiry)
    intervals = received.select(
        "zone_fid", start_date.alias("first"), expiry_date.alias("lapse")
    )
    return (
        intervals.selectExpr(
            "zone_fid", "stack(2, first, 1, lapse, -1) AS (day, change)"
        )
        .unionByName(query_dates.selectExpr("zone_fid", "day", "0 AS change"))
        .groupBy("zone_fid", "day")
        .agg(
            F.sum("change").alias("change"),
            F.bool_or(F.col("change") == 0).alias("is_asked"),
        )
        .withColumn(
            "recent_incidents",
            F.sum("change").over(Window.partitionBy("zone_fid").orderBy("day")),
        )
        .filter("is_asked")
    )
