"""Exact ranks, quantiles and descriptive statistics, without shuffling a whole group to one task.

Spark's ``percentile`` and an ordered window both send all of a group's values to a single task.
Here the distinct values are range-partitioned instead, and ranks are a running sum within each
partition plus the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tractweave.execution import materialize
from tractweave.functions.numbers import is_finite, nan_to_null


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the measure columns into rows of ``measure_name`` and a double ``value``."""
    cast_df = df.select(*keep_cols, *(F.col(name).cast("double") for name in measures))
    return cast_df.unpivot(list(keep_cols), list(measures), "measure_name", "value")


def rank_values(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return rank counts for each group and distinct ``value``, treating NaN as null.

    ``n_rows`` is the value's frequency. Of the group's ``n_values`` finite values, whose mean is
    ``mean_value``, ``n_below`` are lower and ``n_equal`` are equal to it. Non-double values are
    ranked as they are and have a null mean.
    """
    value = F.col("value")
    is_ranked = F.col("value").isNotNull()
    weighted_value = F.lit(None)
    if isinstance(df.schema["value"].dataType, DoubleType):
        value, is_ranked, weighted_value = (
            nan_to_null(value),
            is_finite(value),
            F.expr("IF(n_equal > 0, value * n_equal, 0D)"),
        )
    counts = df.groupBy(*group_cols, value.alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    n_equal = F.when(is_ranked, F.col("n_rows")).otherwise(0)
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, "value").withColumns(
            {"slice_no": F.spark_partition_id(), "n_equal": n_equal}
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("slice_no")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*group_cols, "slice_no")
        .agg(F.sum("n_equal").alias("size"), F.sum(weighted_value).alias("total"))
        .select(
            F.struct(*group_cols, "slice_no").alias("slice"),
            (F.sum("size").over(running_window) - F.col("size")).alias("offset"),
            F.sum("size").over(group_window).alias("n_values"),
            F.sum("total").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("n_equal").over(
        Window.partitionBy(*group_cols, "slice_no").orderBy("value")
    )
    return (
        partitioned.withColumns(
            {"slice": F.struct(*group_cols, "slice_no"), "running": running_count}
        )
        .join(offsets, "slice")
        .selectExpr(
            *group_cols,
            "value",
            "n_rows",
            "n_equal",
            "offset + running - n_equal AS n_below",
            "n_values",
            "try_divide(total, n_values) AS mean_value",
        )
    )


def quantile(step: str, n_steps: int) -> Column:
    """Aggregate the output of :func:`rank_values` to the linearly interpolated ``step / n_steps`` quantile.

    ``step`` is a SQL expression. The position uses integer arithmetic, so equal quantiles are exactly equal.
    """
    lower, upper, remainder = quantile_bounds_sql(step, n_steps)
    return F.expr(f"{lower} + ({upper} - {lower}) * ({remainder} / {n_steps})")


def quantile_bounds_sql(step: str, n_steps: int) -> tuple[str, str, str]:
    """Return SQL aggregates for the values on either side of a quantile, and the interpolation remainder.

    The quantile lies ``remainder / n_steps`` of the way from the lower value to the upper.
    """
    position = f"{step} * (n_values - 1)"
    lower, upper = (
        f"max(IF({rank} >= n_below AND {rank} < n_below + n_equal, value, NULL))"
        for rank in (
            f"({position}) div {n_steps}",
            f"({position} + {n_steps - 1}) div {n_steps}",
        )
    )
    return lower, upper, f"(max({position}) % {n_steps})"


def quantile_edges(df: DataFrame, group_cols: Sequence[str], n_bins: int) -> DataFrame:
    """Return the sorted, deduplicated ``edges`` of ``n_bins`` equal-frequency bins for each group."""
    steps = rank_values(df, group_cols).selectExpr(
        "*", f"explode(sequence(0, {n_bins:d})) AS step"
    )
    edges = steps.groupBy(*group_cols, "step").agg(
        quantile("step", n_bins).alias("edge")
    )
    return edges.groupBy(*group_cols).agg(
        F.array_sort(F.collect_set("edge")).alias("edges")
    )


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return counts for each group's ``value`` column and summary statistics of its finite values."""
    finite_value = "IF(n_equal > 0, value, NULL)"
    variance = f"try_divide(sum(n_equal * pow({finite_value} - mean_value, 2)), max(n_values) - 1)"
    aggregates = {
        "n_total": F.sum("n_rows"),
        "n_null": F.expr("sum(IF(value IS NULL, n_rows, 0))"),
        "n_distinct": F.count("value"),
        "n_values": F.max("n_values"),
        "mean_value": F.max("mean_value"),
        "std_value": F.expr(
            f"sqrt({variance}) * int(min({finite_value}) < max({finite_value}))"
        ),
        "min_value": F.expr(f"min({finite_value})"),
        "p25": quantile("1", 4),
        "p50": quantile("2", 4),
        "p75": quantile("3", 4),
        "max_value": F.expr(f"max({finite_value})"),
    }
    return (
        rank_values(df, group_cols)
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
