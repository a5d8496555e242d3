"""Candidate verification in tiles of bounded size, without materializing candidate pairs.

To find groups, texts are first compared within their cluster (the ``home`` column). A large cluster is split
into blocks, and its most central text, the *anchor*, is replicated to each one, so a group of near duplicates
is connected in linear time. Each cluster then splits into two subclusters (the ``district`` column): the texts
connected to the anchor, and the outliers. Finally, each text probes the subclusters that contain a candidate
it is not yet connected to. Either side of a match would find it, so only the text from the smaller cluster is
routed to the other.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize, materialize_with_metrics
from tractweave.llm.jaccard import tiles
from tractweave.llm.jaccard.segments import Similarity
from tractweave.operators.graph import connected_components

_TEXTS_PER_BLOCK = 1024
_TILE_MEMBER_COLUMNS = ("node", "rank", "size", "label")
_PAIR_SCHEMA = "src long, dst long"


class CandidateVerifier:
    """Compares prefiltered texts (``node``, ``text``) in blocks of about ``block_shingles`` shingles."""

    def __init__(
        self, prefiltered_df: DataFrame, similarity: Similarity, block_shingles: int
    ):
        self.texts = prefiltered_df.select("node", "text")
        self.similarity = similarity
        # Fraction of a block that one text occupies.
        self.load = F.least(
            F.greatest(F.col("size") / block_shingles, F.lit(1 / _TEXTS_PER_BLOCK)),
            F.lit(1.0),
        )

    def groups(self, candidates_df: DataFrame) -> DataFrame:
        """Return a ``label`` per ``node``. Nodes share a label if and only if a chain of matches connects them."""
        clusters_df, metrics = materialize_with_metrics(
            self._homes(candidates_df), total=F.sum("load"), largest=F.max("load")
        )
        labeled_df = self._compare_at_home(
            candidates_df.join(clusters_df, "home"), metrics["total"] or 0
        )
        if (metrics["largest"] or 0) > 1:
            # Large clusters often belong to the same group. Merging them by anchor first avoids routing their other texts.
            labeled_df = self._after_visits(
                labeled_df, labeled_df.filter("node = anchor")
            )
        return self._after_visits(labeled_df, labeled_df).select("node", "label")

    def links(self, candidates_df: DataFrame) -> DataFrame:
        """Return each matching pair once, as ``src``, ``dst`` and ``similarity``. All texts are treated as outliers."""
        labeled_df = candidates_df.join(materialize(self._homes(candidates_df)), "home")
        labeled_df = materialize(
            labeled_df.selectExpr(
                "*", "node AS label", "false AS is_settled", _district_key_sql("true")
            )
        )
        assignments_df, load = self._seat_visits(
            labeled_df, materialize(_route_to_districts(labeled_df, labeled_df))
        )
        return self._compare(
            assignments_df, load, tiles.all_links, f"{_PAIR_SCHEMA}, similarity double"
        ).distinct()

    def _homes(self, candidates_df: DataFrame) -> DataFrame:
        anchor = F.min(F.struct("rank", "node")).node.alias("anchor")
        return candidates_df.groupBy("home").agg(
            anchor, F.count("*").alias("n_texts"), F.sum(self.load).alias("load")
        )

    def _compare_at_home(self, members_df: DataFrame, load: float) -> DataFrame:
        """Compare texts within each cluster and add their ``label`` and ``district``.

        ``is_settled`` marks clusters that fit in one block and so need no further comparison internally.
        """
        members_df = materialize(members_df.withColumn("n_blocks", F.ceil("load")))
        blocks = F.when(
            F.col("node") == F.col("anchor"), _all_blocks("n_blocks")
        ).otherwise(F.array(_assigned_block("n_blocks")))
        assignments_df = (
            members_df.filter("n_texts > 1")
            .withColumn("block", F.explode(blocks))
            .withColumn("label", F.col("node"))
        )
        assignments_df = assignments_df.selectExpr(
            "xxhash64(home, block) AS tile",
            *_TILE_MEMBER_COLUMNS,
            "true AS is_visitor",
            "true AS is_resident",
        )
        label_map_df = self._compare(
            assignments_df, load, tiles.merged_labels, _PAIR_SCHEMA
        ).withColumnRenamed("src", "node")
        labeled_df = (
            members_df.join(label_map_df, "node", "left")
            .withColumn("label", F.coalesce("dst", "node"))
            .drop("dst")
        )
        return materialize(
            labeled_df.selectExpr(
                "*", "n_blocks = 1 AS is_settled", _district_key_sql("label != anchor")
            )
        )

    def _after_visits(self, labeled_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        routed_df, metrics = materialize_with_metrics(
            _route_to_districts(labeled_df, probe_df), n_visits=F.count("*")
        )
        if not metrics["n_visits"]:
            return labeled_df
        edges_df = self._compare(
            *self._seat_visits(labeled_df, routed_df), tiles.merged_labels, _PAIR_SCHEMA
        )
        edges_df, metrics = materialize_with_metrics(edges_df, n_links=F.count("*"))
        if not metrics["n_links"]:
            return labeled_df
        merged_df = labeled_df.join(
            connected_components(edges_df).withColumnRenamed("node", "label"),
            "label",
            "left",
        )
        return materialize(
            merged_df.withColumn("label", F.coalesce("component", "label")).drop(
                "component"
            )
        )

    def _seat_visits(
        self, labeled_df: DataFrame, routed_df: DataFrame
    ) -> tuple[DataFrame, float]:
        """Assign texts to a grid of tiles per subcluster, and return the assignments and their total load.

        Grid rows are blocks of probe-side texts, and grid columns are blocks of build-side texts.
        """
        is_probe = F.col("is_visitor")
        build_df = labeled_df.selectExpr(
            *_TILE_MEMBER_COLUMNS, "district", "false AS is_visitor"
        )
        combined_df = routed_df.withColumn("is_visitor", F.lit(True)).unionByName(
            build_df
        )
        side_filters = {"n_rows": is_probe, "n_columns": ~is_probe}
        load_aggs = (
            F.sum(F.when(condition, self.load)).alias(name)
            for name, condition in side_filters.items()
        )
        grids_df = combined_df.groupBy("district").agg(*load_aggs).filter("n_rows > 0")
        grids_df, metrics = materialize_with_metrics(
            grids_df,
            load=F.expr("sum(n_rows * ceil(n_columns) + n_columns * ceil(n_rows))"),
        )
        assignments_df = combined_df.join(
            grids_df.withColumns({name: F.ceil(name) for name in side_filters}),
            "district",
        )
        row_tiles = F.transform(
            _all_blocks("n_columns"),
            lambda column: F.xxhash64("district", _assigned_block("n_rows"), column),
        )
        column_tiles = F.transform(
            _all_blocks("n_rows"),
            lambda row: F.xxhash64("district", row, _assigned_block("n_columns")),
        )
        tile = F.explode(F.when(is_probe, row_tiles).otherwise(column_tiles)).alias(
            "tile"
        )
        return (
            assignments_df.select(
                tile, *_TILE_MEMBER_COLUMNS, is_probe, (~is_probe).alias("is_resident")
            ),
            metrics["load"] or 0,
        )

    def _compare(
        self,
        assignments_df: DataFrame,
        load: float,
        compare_fn: Callable[[pa.Table, Similarity], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join the tile assignments to their texts and apply ``compare_fn``. Small tiles share a task."""
        similarity = self.similarity
        bundle_id = F.pmod("tile", F.lit(int(load) + 1))
        grouped = (
            assignments_df.join(self.texts, "node")
            .withColumn("bundle", bundle_id)
            .groupBy("bundle")
        )
        return grouped.applyInArrow(lambda table: compare_fn(table, similarity), schema)


def _district_key_sql(is_outlier_sql: str) -> str:
    return f"struct(-n_texts AS smallness, home, {is_outlier_sql} AS is_outlier) AS district"


def _route_to_districts(labeled_df: DataFrame, probe_df: DataFrame) -> DataFrame:
    """Pair each probe text with the subclusters it must probe. Routes are computed between subclusters first."""
    core_label_expr = "IF(district.is_outlier, NULL, label) AS core_label"
    targets_df = labeled_df.selectExpr(
        "explode(canopies) AS canopy", "district", core_label_expr
    ).distinct()
    sources_df = probe_df.selectExpr(
        *_TILE_MEMBER_COLUMNS,
        "is_settled",
        "district AS origin",
        "explode(probed) AS canopy",
    )
    routes_df = (
        sources_df.select("canopy", "origin", "is_settled")
        .distinct()
        .join(targets_df, "canopy")
    )
    routes_df = routes_df.filter(
        "origin >= district AND NOT (origin.home = district.home AND is_settled)"
    )
    routed_df = sources_df.join(routes_df, ["canopy", "origin"]).filter(
        "NOT label <=> core_label"
    )
    return routed_df.select(*_TILE_MEMBER_COLUMNS, "district").distinct()


def _assigned_block(n_blocks_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_column))


def _all_blocks(n_blocks_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_column) - 1)
