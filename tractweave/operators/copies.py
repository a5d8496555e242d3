"""Polygon deduplication to limit fan-out in point-in-polygon joins.

A point inside a polygon also matches all of its duplicates, so a heavily duplicated polygon
multiplies the size of the join. Both helpers take an indexed layer and only deduplicate if indexing
detected such a polygon.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tractweave.functions.polygons import geometry_hash
from tractweave.operators.grid import has_many_duplicates
from tractweave.operators.tabular import top_per_group


def deduplicate_polygons(layer: DataFrame, id_col: str, *group_cols: str) -> DataFrame:
    """Keep the lowest id per geometry and ``group_cols`` if the layer has many duplicates."""
    if not has_many_duplicates(layer):
        return layer
    hashed = layer.withColumn("_outline", geometry_hash("geometry"))
    return top_per_group(hashed, ["_outline", *group_cols], [id_col], 1).drop(
        "_outline", "rank_no"
    )


def summarize_with_dedup(
    layer: DataFrame,
    keep_cols: Sequence[str],
    summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Compute ``summarize(layer, keep_cols)`` once per distinct geometry and join it back to the duplicates.

    ``summarize`` must group by the columns it is given and otherwise depend only on a polygon's
    geometry. If ``keep_cols`` is not a unique key, the result may have several rows per group.
    """
    if not has_many_duplicates(layer):
        return summarize(layer, keep_cols)
    hashed = layer.withColumn("_outline", geometry_hash("geometry"))
    summaries = summarize(hashed.dropDuplicates(["_outline"]), ["_outline"])
    return (
        hashed.select(*keep_cols, "_outline")
        .join(summaries, "_outline")
        .drop("_outline")
    )
