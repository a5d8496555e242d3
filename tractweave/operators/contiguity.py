"""Polygon contiguity graph and spatial autocorrelation statistics.

Duplicate polygons are all neighbours of one another, so their link count would grow quadratically.
The statistics therefore work on distinct geometries: each row has an ``outline`` key, links connect
outlines (including self-links), and rows are aggregated per outline before joining with the links.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import prevent_broadcast
from tractweave.operators.tabular import with_global_aggregates


def shared_vertex_links(polygons: DataFrame, key: str) -> DataFrame:
    """Return all ordered key pairs ``(src, dst)`` with their ``shared_vertices`` count, including self-pairs.

    Stored ``geom`` coordinates are compared exactly, within the same ``crs``. The vertex itself is
    the join key, so the join produces no false-positive candidates.
    """
    vertices = prevent_broadcast(
        polygons.selectExpr(key, "crs", "inline(flatten(flatten(geom)))").distinct()
    )
    return (
        vertices.withColumnRenamed(key, "src")
        .join(vertices.withColumnRenamed(key, "dst"), ["crs", "x", "y"])
        .groupBy("src", "dst")
        .agg(F.count("*").alias("shared_vertices"))
    )


def getis_ord(df: DataFrame, links: DataFrame, value_col: str) -> DataFrame:
    """Add ``n_neighbours`` and the Getis-Ord Gi* ``z_score`` of a column over each row and its neighbours.

    The score is null if all values are equal, or if a row is adjacent to every other row.
    """
    outline_totals = df.groupBy(F.col("outline").alias("dst")).agg(
        F.count("*").alias("k"), F.sum(value_col).alias("total")
    )
    local_totals = (
        links.join(outline_totals, "dst")
        .groupBy(F.col("src").alias("outline"))
        .agg(F.sum("k").alias("k"), F.sum("total").alias("total"))
    )
    global_aggs = {
        "n": F.count("*").cast("double"),
        "mean": F.avg(value_col),
        "spread": F.when(F.min(value_col) < F.max(value_col), F.stddev_pop(value_col)),
    }
    return with_global_aggregates(
        df.join(local_totals, "outline"), of=df, **global_aggs
    ).selectExpr(
        *df.columns,
        "k - 1 AS n_neighbours",
        "try_divide(total - k * mean, spread * sqrt(try_divide(k * (n - k), n - 1))) AS z_score",
    )


def morans_i(df: DataFrame, links: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the global Moran's I of each measure, with binary weights.

    For each ``measure_name``, only the ``n_rows`` non-null rows and the ``n_links`` between them are used.
    """
    centred = with_global_aggregates(
        df, **{f"mean_{name}": F.avg(name) for name in measures}
    ).selectExpr("outline", *(f"{name} - mean_{name} AS {name}" for name in measures))
    stats_sql = "struct(count({0}) AS n, sum({0}) AS total, sum({0} * {0}) AS squares, min({0}) AS low, max({0}) AS high)"
    outline_stats = centred.groupBy("outline").agg(
        F.array(*(F.expr(stats_sql.format(name)) for name in measures))
    )
    pairs = links.join(outline_stats.toDF("src", "here"), "src").join(
        outline_stats.toDF("dst", "there"), "dst"
    )

    def summarize_measure(name: str, src_stats: str, dst_stats: str) -> Column:
        # An outline's self-link also pairs each row with itself, so subtract those terms.
        n_rows = f"coalesce(sum({src_stats}.n) FILTER (WHERE src = dst), 0)"
        sum_squares = f"sum({src_stats}.squares) FILTER (WHERE src = dst)"
        n_links = f"coalesce(sum({src_stats}.n * {dst_stats}.n), 0) - {n_rows}"
        cross_products = f"sum({src_stats}.total * {dst_stats}.total) - {sum_squares}"
        statistic = (
            f"try_divide({n_rows} * ({cross_products}), ({n_links}) * {sum_squares})"
        )
        return F.expr(
            f"""struct('{name}' AS measure_name, {n_rows} AS n_rows, {n_links} AS n_links,
            IF(min({src_stats}.low) < max({src_stats}.high), {statistic}, NULL) AS morans_i)"""
        )

    summaries = (
        summarize_measure(name, f"here[{i}]", f"there[{i}]")
        for i, name in enumerate(measures)
    )
    return pairs.agg(F.array(*summaries).alias("summaries")).selectExpr(
        "inline(summaries)"
    )
