"""Pearson correlation over pairwise-complete rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.functions.numbers import is_finite


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``r`` for every ordered column pair ``(col_a, col_b)`` in a single scan.

    Each pair uses the rows where both of its columns are finite. ``r`` is null if either column
    is constant on those rows.
    """
    vectors = df.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("readings")
    )
    # Add an all-null row so that every pair appears in the output, even for empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(double(NULL), {len(columns)})"
    )
    both_finite = is_finite(F.col("a")) & is_finite(F.col("b"))
    pairs = (
        vectors.union(null_row)
        .selectExpr("readings", "posexplode(readings) AS (i, a)")
        .selectExpr("i", "a", "posexplode(readings) AS (j, b)")
        .filter("i <= j")
        .select(
            "i", "j", *(F.when(both_finite, F.col(side)).alias(side) for side in "ab")
        )
    )
    pearson_sql = "least(greatest(try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)), -1D), 1D)"
    upper_triangle = pairs.groupBy("i", "j").agg(
        F.count("a").alias("n_pairs"),
        F.expr(
            f"IF(min(a) < max(a) AND min(b) < max(b), IF(i = j, 1D, {pearson_sql}), NULL)"
        ).alias("r"),
    )
    matrix = upper_triangle.withColumn("names", F.lit(list(columns))).selectExpr(
        "*", "explode(array_distinct(array(i, j))) k"
    )
    return matrix.selectExpr(
        "names[k] AS col_a", "names[i + j - k] AS col_b", "n_pairs", "r"
    )
