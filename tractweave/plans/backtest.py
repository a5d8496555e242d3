"""Backtest the point-in-time balance index of each snapshot against subsequent prices.

Spatial joins and overlays run once. Only the zone-level metrics are computed per snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize
from tractweave.functions.numbers import per_km2
from tractweave.functions.projection import aggregate_by_location
from tractweave.operators.distribution import unpivot_measures, rank_values
from tractweave.operators.interpolation import AREA_EPSILON
from tractweave.operators.point_join import sum_sites_by_polygon
from tractweave.plans import features
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.plans.business_dynamics import with_calendar
from tractweave.plans.census import attach_census
from tractweave.plans.maps import CRIME_OFFSET
from tractweave.plans.prices import (
    round_for_ranking,
    compute_price_trends,
    join_prices_to_units,
)
from tractweave.settings import Settings

_CORRELATED_COLUMNS = ("indice_equilibrio", "appreciation")
_CORRELATION_DECIMALS = 6


def index_by_snapshot(
    zones: DataFrame,
    units: DataFrame,
    census: DataFrame,
    businesses: DataFrame,
    incidents: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute ``indice_equilibrio`` per unit key from each snapshot's businesses and the incidents received before it."""
    businesses = materialize(
        businesses.select("snapshot", "id_denue", "latitud", "longitud")
    )
    join_key = settings.business_key
    business_sites = aggregate_by_location(
        businesses, settings.utm, "snapshot", businesses=F.count("id_denue")
    )
    business_counts = sum_sites_by_polygon(
        business_sites, zones, [join_key], "businesses", by=["snapshot"]
    )
    business_counts = business_counts.groupBy(join_key, "snapshot").agg(
        F.sum("businesses").alias("num_negocios")
    )

    crime_count_col = "conteo_delitos_alto_impacto"
    first_known_snapshot = F.expr(
        "array_min(filter(calendar, month -> received_at < month))"
    )
    dated_incidents = with_calendar(incidents, businesses).withColumn(
        "known_from", first_known_snapshot
    )
    incident_sites = aggregate_by_location(
        dated_incidents, settings.utm, "known_from", reports=F.count("*")
    )
    crime_counts = (
        with_calendar(
            sum_sites_by_polygon(
                incident_sites, zones, ["cvegeo"], "reports", by=["known_from"]
            ),
            businesses,
        )
        .selectExpr(
            "cvegeo",
            "reports",
            "explode(filter(calendar, month -> month >= known_from)) AS snapshot",
        )
        .groupBy("cvegeo", "snapshot")
        .agg(F.sum("reports").alias(crime_count_col))
    )

    panel = with_calendar(
        attach_census(features.zone_attributes(zones), census.select("cvegeo")),
        businesses,
    )
    panel = panel.withColumn("snapshot", F.explode("calendar")).drop("calendar")
    panel = panel.join(business_counts, [join_key, "snapshot"], "left").join(
        crime_counts, ["cvegeo", "snapshot"], "left"
    )
    panel = features.with_crime_rate(
        panel.na.fill(0, ["num_negocios", crime_count_col]), settings
    )
    panel = panel.withColumn(
        "densidad_negocios",
        per_km2(F.col("num_negocios"), F.col("ageb_area_total"), AREA_EPSILON),
    )
    fragments = features.crosswalk(units, zones).join(panel, "zone_fid")
    return _with_balance_index(
        materialize(
            features.aggregate_unit_measures(fragments, settings, by=["snapshot"])
        )
    )


def _with_balance_index(measures: DataFrame) -> DataFrame:
    columns = ("densidad_negocios", "tasa_delitos_km2")
    ranges = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(
            f"{name}_range"
        )
        for name in columns
    )
    business_score, crime_score = (
        F.expr(
            f"coalesce(try_divide({name} - {name}_range.low, {name}_range.high - {name}_range.low), 0D)"
        )
        for name in columns
    )
    # Safe to broadcast: one row per monthly snapshot.
    with_ranges = measures.join(
        F.broadcast(measures.groupBy("snapshot").agg(*ranges)), "snapshot"
    )
    return with_ranges.select(
        "snapshot",
        UNIT_KEY,
        (business_score / (crime_score + CRIME_OFFSET)).alias("indice_equilibrio"),
    )


def correlate_with_appreciation(
    balance_index: DataFrame, prices: DataFrame, units: DataFrame
) -> DataFrame:
    """Join the index to the appreciation since its snapshot, and add each snapshot's Spearman ``rank_correlation``."""
    forward_prices = with_calendar(
        join_prices_to_units(prices, units), balance_index
    ).withColumn(
        "snapshot",
        F.expr(
            "explode(filter(calendar, month -> CAST(month AS date) <= observed_on))"
        ),
    )
    joined = materialize(
        balance_index.join(
            compute_price_trends(forward_prices, ["snapshot", UNIT_KEY]),
            ["snapshot", UNIT_KEY],
        )
    )

    rounded = joined.withColumns(
        {
            name: round_for_ranking(name, _CORRELATION_DECIMALS)
            for name in _CORRELATED_COLUMNS
        }
    )
    unpivoted = unpivot_measures(rounded, _CORRELATED_COLUMNS, ["snapshot", UNIT_KEY])
    group_cols = ["snapshot", "measure_name"]
    ranked = unpivoted.join(rank_values(unpivoted, group_cols), [*group_cols, "value"])
    mean_ranks = (
        F.expr(f"max(IF(measure_name = '{name}', n_below + n_equal / 2, NULL))")
        for name in _CORRELATED_COLUMNS
    )
    ranks = (
        ranked.groupBy("snapshot", UNIT_KEY)
        .agg(*mean_ranks)
        .toDF("snapshot", UNIT_KEY, "a", "b")
    )
    spearman = F.expr(
        "try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b))) AS rank_correlation"
    )
    # Safe to broadcast: one row per monthly snapshot.
    return joined.join(F.broadcast(ranks.groupBy("snapshot").agg(spearman)), "snapshot")
