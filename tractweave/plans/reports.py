"""Summaries and validation of the final feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import round_half_even, sum_or_zero
from tractweave.operators.correlation import correlation_matrix
from tractweave.operators.distribution import unpivot_measures
from tractweave.operators.profiling import profile_columns, profile_table
from tractweave.operators.tabular import (
    require_columns,
    top_per_group,
    union_all,
    with_global_aggregates,
)
from tractweave.plans.boundaries import UNIT_KEY, UNIT_NAME
from tractweave.plans.features import PROFILE_MEASURES, UNIT_MEASURES

FEATURE_COLUMNS = ("unit_fid", UNIT_KEY, UNIT_NAME, *UNIT_MEASURES)
RANKED_MEASURES = ("pob_total", "num_negocios", "tasa_delitos_km2")
# Floating-point sums vary slightly between runs, so values are rounded before ranking or classification.
COMPARISON_DECIMALS = 6

_FEATURE_TABLE_LABEL = "The feature table"
_STATISTIC_COLUMNS = {
    "count": "n_values",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}


def compute_population_gap(features: DataFrame, control_total: int) -> DataFrame:
    """Return one row with the total population and its difference from an official control total."""
    population = require_columns(features, ["pob_total"], _FEATURE_TABLE_LABEL).agg(
        sum_or_zero("pob_total").try_cast("bigint").alias("population"),
        F.lit(control_total).cast("bigint").alias("control_total"),
    )
    gap = F.col("population") - F.col("control_total")
    return population.withColumns(
        {"gap": gap, "gap_percent": F.try_divide(100 * gap, "control_total")}
    )


def rank_top_units(
    features: DataFrame, measures: tuple[str, ...] = RANKED_MEASURES, k: int = 5
) -> DataFrame:
    """Return the top ``k`` units for each measure, breaking ties by lowest ``unit_fid``."""
    values = unpivot_measures(features, measures, ["unit_fid", UNIT_NAME])
    return top_per_group(
        values,
        ["measure_name"],
        [F.round("value", COMPARISON_DECIMALS).desc(), "unit_fid"],
        k,
    )


def build_leaderboard(features: DataFrame, k: int = 5) -> DataFrame:
    """Return the units from :func:`rank_top_units`, each with all of the ``RANKED_MEASURES``."""
    table = require_columns(
        features, ["unit_fid", UNIT_NAME, *RANKED_MEASURES], _FEATURE_TABLE_LABEL
    )
    # Safe to broadcast: at most k rows per measure.
    top_units = F.broadcast(
        rank_top_units(table, k=k).selectExpr(
            "measure_name AS ranked_by", "rank_no", "unit_fid"
        )
    )
    return top_units.join(table, "unit_fid").select(
        "ranked_by", "rank_no", "unit_fid", UNIT_NAME, *RANKED_MEASURES
    )


def build_business_summary(features: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` units by business count, with the overall total and mean diversity on each row."""
    require_columns(
        features,
        ["unit_fid", UNIT_NAME, "num_negocios", "indice_diversidad"],
        _FEATURE_TABLE_LABEL,
    )
    top_units = rank_top_units(features, ("num_negocios",), k)
    return with_global_aggregates(
        top_units.select(
            "rank_no",
            "unit_fid",
            UNIT_NAME,
            round_half_even(F.col("value")).alias("num_negocios"),
        ),
        of=features,
        total_negocios=F.sum("num_negocios").try_cast("bigint"),
        mean_diversidad=F.avg("indice_diversidad"),
    )


def build_quality_report(features: DataFrame) -> DataFrame:
    """Build a long-format report of row count, integrity checks, statistics, correlations and rankings."""
    table = require_columns(features, FEATURE_COLUMNS, _FEATURE_TABLE_LABEL).select(
        *FEATURE_COLUMNS
    )
    audit = (
        profile_table(table)
        .selectExpr(
            """stack(4,
            'structure', 'table', 'rows', IF(column_no = 1, n_rows, 0),
            'integrity', 'table', 'nulls', n_null,
            'integrity', 'table', 'infinities', n_infinite,
            'integrity', column_name, 'nulls', nullif(n_null, 0)) AS (section_name, subject, metric, figure)"""
        )
        .filter("figure IS NOT NULL")
        .groupBy("section_name", "subject", "metric")
        .agg(F.sum("figure").cast("double").alias("metric_value"))
    )
    statistics = (
        profile_columns(table, PROFILE_MEASURES)
        .selectExpr(
            "column_name AS subject",
            *(
                f"double({column}) AS {name}"
                for name, column in _STATISTIC_COLUMNS.items()
            ),
        )
        .unpivot("subject", list(_STATISTIC_COLUMNS), "metric", "metric_value")
    )
    correlations = correlation_matrix(table, PROFILE_MEASURES).selectExpr(
        "col_a AS subject", "col_b AS metric", "r AS metric_value"
    )
    top_units = rank_top_units(table).selectExpr(
        "measure_name AS subject",
        "string(rank_no) AS metric",
        "value AS metric_value",
        f"{UNIT_NAME} AS unit_name",
    )
    sections = {
        "statistics": statistics,
        "correlation": correlations,
        "ranking": top_units,
    }
    return union_all(
        [
            audit,
            *(
                df.withColumn("section_name", F.lit(name))
                for name, df in sections.items()
            ),
        ]
    )
