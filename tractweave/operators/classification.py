"""Column-wise scaling and binning of measures for choropleth maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import is_finite
from tractweave.operators.distribution import unpivot_measures, quantile_edges
from tractweave.operators.tabular import with_global_aggregates


def minmax_scale(
    df: DataFrame, columns: Sequence[str], suffix: str = "_norm"
) -> DataFrame:
    """Add a copy of each column, min-max scaled to ``[0, 1]``. A constant column scales to 0."""
    minimums = {f"_low_{name}": F.min(name) for name in columns}
    ranges = {
        f"_span_{name}": F.expr(f"coalesce(nullif(max({name}) - min({name}), 0), 1)")
        for name in columns
    }
    scaled = {
        name + suffix: F.expr(f"({name} - _low_{name}) / _span_{name}")
        for name in columns
    }
    return (
        with_global_aggregates(df, **minimums, **ranges)
        .withColumns(scaled)
        .drop(*minimums, *ranges)
    )


def quantile_classes(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str], n_classes: int
) -> DataFrame:
    """Bin by quantile, returning ``class_no``, ``lower_edge`` and ``upper_edge`` for each input row and measure.

    Each class includes its lower edge, and the last also includes the maximum. Equal values always share
    a class, so ties can produce fewer classes than requested. Only finite values are assigned a class.
    """
    values = unpivot_measures(df, measures, id_columns)
    # Safe to broadcast: one row per measure, regardless of input size.
    edges = F.broadcast(quantile_edges(values, ["measure_name"], n_classes))
    class_no = F.expr(
        "greatest(least(size(filter(edges, edge -> edge <= value)), size(edges) - 1) - 1, 0)"
    )
    return (
        values.join(edges, "measure_name")
        .withColumn("class_no", F.when(is_finite(F.col("value")), class_no))
        .selectExpr(
            *values.columns,
            "class_no",
            "get(edges, class_no) AS lower_edge",
            "coalesce(get(edges, class_no + 1), get(edges, class_no)) AS upper_edge",
        )
    )


def equal_width_classes(
    df: DataFrame,
    measures: Sequence[str],
    id_columns: Sequence[str],
    n_classes: int,
    decimals: int,
) -> DataFrame:
    """Like :func:`quantile_classes`, but with equal-width classes between the minimum and maximum.

    Values are compared as integer multiples of ``10 ** -decimals``, so a value on an edge falls in
    the upper class regardless of floating-point rounding error.
    """
    values = unpivot_measures(df, measures, id_columns)
    finite = is_finite(F.col("value"))
    # Safe to broadcast: one row per measure, regardless of input size.
    ranges = F.broadcast(
        values.filter(finite)
        .groupBy("measure_name")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    value, low, high = (
        f"rint({name} * {10**decimals:d})" for name in ("value", "low", "high")
    )
    bin_index = f"coalesce(floor(try_divide({n_classes:d} * ({value} - {low}), {high} - {low})), 0)"
    return (
        values.join(ranges, "measure_name", "left")
        .withColumn(
            "class_no",
            F.when(finite, F.expr(f"int(least({bin_index}, {n_classes - 1}))")),
        )
        .selectExpr(
            *values.columns,
            "class_no",
            f"low + class_no * (high - low) / {n_classes} AS lower_edge",
            f"low + (class_no + 1) * (high - low) / {n_classes} AS upper_edge",
        )
    )
