"""Data-quality profiling for any table. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tractweave.functions.numbers import is_infinite, nan_to_null, value_kind
from tractweave.operators.distribution import (
    quantile_bounds_sql,
    describe,
    unpivot_measures,
    rank_values,
)
from tractweave.operators.tabular import top_per_group, union_all

STATISTICS = ("mean_value", "std_value", "min_value", "p25", "p50", "p75", "max_value")


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, null or NaN count, and infinite value count."""
    column_stats = []
    for position, field in enumerate(df.schema, 1):
        column = F.col(f"`{field.name}`")
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("column_no"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count(nan_to_null(column) if is_float else column).alias(
                    "n_non_null"
                ),
                (F.count_if(is_infinite(column)) if is_float else F.expr("0L")).alias(
                    "n_infinite"
                ),
            )
        )
    counts = df.agg(
        F.count("*").alias("n_rows"), F.array(*column_stats).alias("columns")
    )
    return counts.selectExpr("n_rows", "inline(columns)").selectExpr(
        "column_name",
        "column_no",
        "data_type",
        "n_rows",
        "n_non_null",
        "n_rows - n_non_null AS n_null",
        "n_infinite",
    )


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_df = df.select(*(F.col(name).cast("string") for name in columns))
    return string_df.unpivot([], list(columns), "column_name", "value")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _unpivot_as_strings(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact counts, plus summary statistics if numeric or the mode otherwise."""
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    non_numeric_cols = [name for name in columns if name not in numeric_cols]
    defaults = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        *(
            F.expr(f"0L AS {name}")
            for name in ("n_total", "n_null", "n_distinct", "n_values")
        ),
        *(F.expr(f"double(NULL) AS {name}") for name in STATISTICS),
        F.expr("string(NULL) AS top_value"),
        F.expr("bigint(NULL) AS top_count"),
    )
    profiles = [defaults]
    if numeric_cols:
        numeric_stats = describe(unpivot_measures(df, numeric_cols), ["measure_name"])
        profiles.append(numeric_stats.withColumnRenamed("measure_name", "column_name"))
    if non_numeric_cols:
        most_frequent = F.expr(
            "min(IF(value IS NULL, NULL, struct(-n_rows AS rarity, value)))"
        )
        profiles.append(
            _value_counts(df, non_numeric_cols)
            .groupBy("column_name")
            .agg(
                F.sum("n_rows").alias("n_total"),
                F.expr("sum(IF(value IS NULL, n_rows, 0))").alias("n_null"),
                F.count("value").alias("n_distinct"),
                most_frequent["value"].alias("top_value"),
                (-most_frequent["rarity"]).alias("top_count"),
            )
        )
    # The default rows supply values when a metric does not apply or the table is empty.
    merged = (
        union_all(profiles)
        .groupBy("column_name")
        .agg(*(F.max(name).alias(name) for name in defaults.columns[1:]))
    )
    return merged.withColumn("n_non_null", F.col("n_total") - F.col("n_null"))


def profile_time_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per date or local timestamp column with exact counts, min, max, mean and quartiles.

    The mean and quartiles are computed with integer arithmetic and rounded down to whole seconds.
    """
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    seconds = {
        name: f"CAST(CAST(`{name}` AS timestamp_ntz) - {epoch} AS decimal(20, 6))"
        for name in columns
    }
    micros = df.selectExpr(
        *(
            f"CAST({value} * 1000000 AS decimal(20)) AS `{name}`"
            for name, value in seconds.items()
        )
    )
    ranked = rank_values(
        micros.unpivot([], list(columns), "column_name", "value"), ["column_name"]
    )
    # Default rows ensure that every column is reported even if the table is empty.
    defaults = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.expr("0L n_rows")
    )

    def floor_mean_seconds(total: str, count: str) -> str:
        return f"(({total}) - pmod({total}, {count} * 1000000)) div ({count} * 1000000)"

    time_stats = {
        "mean_value": floor_mean_seconds("sum(value * n_equal)", "max(n_values)"),
        "min_value": "min(value) / 1000000",
    }
    for quartile in (1, 2, 3):
        lower, upper, remainder = quantile_bounds_sql(str(quartile), 4)
        time_stats[f"p{25 * quartile}"] = floor_mean_seconds(
            f"4 * {lower} + ({upper} - {lower}) * {remainder}", "4"
        )
    time_stats["max_value"] = "max(value) / 1000000"
    metrics = {
        "n_total": "sum(n_rows)",
        "n_non_null": "sum(IF(value IS NULL, 0, n_rows))",
        "n_null": "sum(IF(value IS NULL, n_rows, 0))",
        "n_distinct": "count(value)",
        **{
            name: f"{epoch} + CAST({value} AS INTERVAL SECOND)"
            for name, value in time_stats.items()
        },
    }
    return (
        union_all([ranked, defaults])
        .groupBy("column_name")
        .agg(*(F.expr(f"{v} AS {k}") for k, v in metrics.items()))
    )


def count_value_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values by inferred type: null, integer, decimal or other text."""
    grouped = _unpivot_as_strings(df, columns).groupBy(
        "column_name", value_kind(F.col("value")).alias("value_kind")
    )
    return grouped.agg(F.count("*").alias("n_values"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values, breaking ties by lowest value."""
    counts = _value_counts(df, columns).filter("value IS NOT NULL")
    ranked = top_per_group(counts, ["column_name"], [F.desc("n_rows"), "value"], k)
    return ranked.selectExpr("column_name", "rank_no", "value AS top_value", "n_rows")


def sample_non_null(
    df: DataFrame, columns: Sequence[str], size: int = 20, seed: int = 1
) -> DataFrame:
    """Sample ``size`` non-null values per column, uniformly over rows and without replacement.

    Each row gets an exponentially distributed sort key, and the smallest keys are selected. The smallest
    keys among the ``n`` duplicates of a value are derived directly from hashes (Renyi's representation of
    order statistics), so only value counts are needed and the sample is independent of row order.
    """
    uniform_sql = f"(shiftrightunsigned(xxhash64({seed:d}, column_name, value, copy), 12) + 0.5D) / {2**52}D"
    counts = _value_counts(df, columns).filter("value IS NOT NULL")
    min_keys = counts.withColumn("copy", F.lit(0)).withColumn(
        "wait", F.expr(f"-ln({uniform_sql}) / n_rows")
    )
    # A value can appear in the sample only if its smallest key is selected.
    candidates = top_per_group(min_keys, ["column_name"], ["wait", "value"], size)
    exploded = candidates.selectExpr(
        *counts.columns,
        f"explode(sequence(0, int(least(n_rows, {size:d})) - 1)) AS last",
    )
    sort_key = F.expr(
        f"aggregate(sequence(0, last), 0D, (wait, copy) -> wait - ln({uniform_sql}) / (n_rows - copy))"
    )
    sample = top_per_group(
        exploded.withColumn("wait", sort_key), ["column_name"], ["wait", "value"], size
    )
    return sample.selectExpr(
        "column_name", "rank_no AS sample_no", "value AS sampled_value"
    )
