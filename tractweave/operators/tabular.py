"""Relational helpers for tables whose schema is only known at run time."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.functions.numbers import sum_or_zero

AGGREGATES = {
    "sum": sum_or_zero,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "count": F.count,
    "nunique": F.count_distinct,
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
    return df


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns that are keys of ``column_mapping`` and rename them to its values."""
    return df.select(*(F.col(old).alias(new) for old, new in column_mapping.items()))


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*(name for name in columns if name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_spec(df: DataFrame, key: str, spec: Mapping[str, str]) -> DataFrame:
    """Aggregate by ``key``, dropping null keys. ``spec`` maps each column to a name in ``AGGREGATES``."""
    unknown = sorted(set(spec.values()) - set(AGGREGATES))
    if unknown:
        raise ValueError(
            f"Unknown aggregates {unknown}; choose from {list(AGGREGATES)}"
        )
    agg_exprs = (
        AGGREGATES[function](name).alias(name) for name, function in spec.items()
    )
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*agg_exprs)


def with_global_aggregates(
    df: DataFrame, of: DataFrame | None = None, **aggregates: Column
) -> DataFrame:
    """Add aggregates over the entire table ``of`` (by default ``df`` itself) to every row of ``df``.

    Uses a single scalar subquery. An unpartitioned window would give the same result, but would
    shuffle the whole table into one partition.
    """
    agg_struct = F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    subquery = (df if of is None else of).agg(agg_struct).scalar()
    return df.withColumn("_totals", subquery).select("*", "_totals.*").drop("_totals")


def latest_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows with the maximum value of ``column``. On a partition column this prunes files."""
    return df.filter(F.col(column) == df.agg(F.max(column)).scalar())


def covering_range_filter(wanted: DataFrame, column: str, n_ranges: int = 32) -> Column:
    """Build a predicate of a few ranges that cover every value of ``column`` in the computed table ``wanted``.

    Unlike a join, it is pushed down to the Parquet scan, which skips row groups and pages outside the ranges.
    Numeric values are bucketed into equal-width bins, so a few outliers do not widen the range of the rest.
    """
    numeric_value = F.col(column).try_cast("double")
    low, high = wanted.agg(F.min(numeric_value), F.max(numeric_value)).first()
    bucket = F.width_bucket(
        numeric_value,
        F.lit(low).cast("double"),
        F.lit(high).cast("double"),
        F.lit(n_ranges),
    )
    bounds = (agg_fn(column).cast("string") for agg_fn in (F.min, F.max))
    data_type = wanted.schema[column].dataType
    condition = F.col(column).isNull()
    for _, lower, upper in wanted.groupBy(bucket).agg(*bounds).collect():
        condition |= F.col(column).between(
            F.lit(lower).cast(data_type), F.lit(upper).cast(data_type)
        )
    return condition


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, so a skewed
    group is never sent to a single task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)
