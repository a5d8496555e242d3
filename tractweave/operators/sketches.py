"""Single-pass, bounded-memory approximate aggregations built on Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import is_finite
from tractweave.operators.distribution import unpivot_measures

# Merge large sketches in two stages, so that no single task receives one from every input partition.
_MERGE_GROUPS = 512


def approx_distinct(column: str, log2_registers: int = 15) -> Column:
    """Return a HyperLogLog aggregate that estimates the number of distinct non-null values.

    The default has a standard error of 0.6% and is nearly exact up to a few thousand values.
    """
    sketch = F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), log2_registers
    )
    # A merged sketch estimates from its registers alone, so the self-union makes the result independent of row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_edges(
    df: DataFrame, measures: Sequence[str], num_bins: int = 10, accuracy: int = 2000
) -> DataFrame:
    """Compute equal-frequency bin edges over finite values, with a relative rank error of at most ``1 / accuracy``.

    The outer edges are the exact minimum and maximum.
    """
    probabilities = [i / num_bins for i in range(1, num_bins)]
    edges = F.concat(
        F.array(F.min("value")),
        F.percentile_approx("value", probabilities, accuracy),
        F.array(F.max("value")),
    )
    return (
        unpivot_measures(df, measures)
        .filter(is_finite(F.col("value")))
        .groupBy("measure_name")
        .agg(F.count("*").alias("n_values"), edges.alias("edges"))
        .selectExpr(
            "measure_name", "n_values", "posexplode(edges) AS (edge_no, edge_value)"
        )
        .select("measure_name", "edge_no", "n_values", "edge_value")
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Return every value that accounts for at least ``min_share`` of a column's ``n_total`` non-null rows.

    ``approx_count`` is accurate to within half of ``error * n_total``, and no value with a share
    below ``min_share - error`` is reported.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # The frequent-items sketch has a maximum error of 3.5 / capacity of the total count.
    max_items = math.ceil(1 / (min_share - error))
    capacity = max(math.ceil(7 / error), max_items)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(`{column}`, {capacity}) AS sketch"),
        )
        # Group by a constant so that empty partitions do not emit an empty sketch, which Spark fails to serialize.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .selectExpr("n_total", f"approx_top_k_estimate(sketch, {max_items}) AS top")
        .selectExpr("n_total", "inline(top) AS (value, approx_count)")
        .filter(F.col("approx_count") >= F.col("n_total") * (min_share - error / 2))
        .select(F.col("value").alias(column), "approx_count", "n_total")
    )
