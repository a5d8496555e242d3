"""Jaccard similarity self-join for finding, grouping and dropping near-duplicate documents."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import (
    BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    stage,
)
from tractweave.llm.columns import document_key, text_or_empty
from tractweave.llm.jaccard.candidates import find_candidates
from tractweave.llm.jaccard.segments import Similarity
from tractweave.llm.jaccard.sieve import prefilter_texts
from tractweave.llm.jaccard.verify import CandidateVerifier

BLOCK_SHINGLES = 1 << 18
# The prefilter holds far less data per shingle than later stages, so its tasks are scaled up by this factor.
_PREFILTER_BYTES_PER_SHINGLE = 48


class SimilarPairs(NamedTuple):
    """Matching pairs of distinct texts, and the documents that have each text.

    A text is identified by the id of its first document.
    ``pairs`` has ``left_id``, ``right_id`` and ``similarity``; ``members`` has ``doc_id`` and ``first_id``.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of matches.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
    shingle width is a single shingle, and long texts are never truncated. The similarity threshold is
    inclusive. A null or wordless text has no shingles and forms its own component.

    Rows are matched on text only, so ids may be duplicated or null; a component with only null ids has a
    null id. Other columns are ignored. ``block_shingles`` controls task size and does not affect the result.
    """
    keepers_df = _JaccardJoin(
        docs, similarity, id_column, text_column, block_shingles
    ).keepers()
    return keepers_df.selectExpr(
        "doc.id AS doc_id", "size AS n_shingles", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. On a tie, only one row is kept."""
    keepers_df = _JaccardJoin(
        docs, similarity, id_column, text_column, BLOCK_SHINGLES
    ).keepers()
    key_counts_df = keepers_df.groupBy("doc", F.expr("doc = keeper AS stays")).count()
    duplicates_df, metrics = materialize_with_metrics(
        key_counts_df.filter("NOT stays OR count > 1"), n_repeated=F.count_if("stays")
    )
    keyed_df = docs.select(
        document_key(id_column, text_column).alias("doc"), F.struct("*").alias("row")
    )
    deduplicated_df = keyed_df.join(
        broadcast_if_small(duplicates_df), "doc", "left_anti"
    )
    if metrics["n_repeated"]:
        tied_df = keyed_df.join(
            broadcast_if_small(duplicates_df.filter("stays")), "doc", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(tied_df.dropDuplicates(["doc"]))
    return deduplicated_df.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarPairs:
    """Return all matching pairs, using the same rules as :func:`find_near_duplicate_groups`.

    Wordless texts appear in neither table. Exact duplicates are not paired, but the number of pairs is
    quadratic in the size of a near-duplicate group, so prefer the groups if they are all you need.
    """
    jaccard_join = _JaccardJoin(
        docs, similarity, id_column, text_column, block_shingles
    )
    pairs_df = jaccard_join.verifier.links(jaccard_join.candidates)
    for endpoint in ("src", "dst"):
        pairs_df = pairs_df.join(
            jaccard_join.distinct.selectExpr(
                f"node AS {endpoint}", f"doc AS {endpoint}_doc"
            ),
            endpoint,
        )
    id_exprs = (
        "least(src_doc, dst_doc).id AS left_id",
        "greatest(src_doc, dst_doc).id AS right_id",
    )
    members_df = jaccard_join.rows.join(
        jaccard_join.distinct.selectExpr("digest", "doc.id AS first_id"), "digest"
    )
    return SimilarPairs(
        pairs_df.selectExpr(*id_exprs, "similarity"),
        members_df.selectExpr("doc.id AS doc_id", "first_id"),
    )


class _JaccardJoin:
    """Runs prefiltering and candidate generation on a corpus. Each ``distinct`` text is one graph ``node``."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        id_column: str,
        text_column: str,
        block_shingles: int,
    ):
        texts_df = docs.select(
            document_key(id_column, text_column).alias("doc"),
            text_or_empty(text_column).alias("text"),
        )
        self.rows, distinct_df = prefilter_texts(
            texts_df,
            similarity,
            bucket_bytes=_PREFILTER_BYTES_PER_SHINGLE * block_shingles,
        )
        self.distinct, metrics = materialize_with_metrics(
            distinct_df.withColumn("node", F.monotonically_increasing_id()),
            n_suspects=F.count_if("is_suspect"),
            n_shingles=F.expr("coalesce(sum(IF(is_suspect, size, 0)), 0)"),
        )
        rank_expr = "shiftleft(bigint(loneliness * 127), 56) + shiftrightunsigned(xxhash64(digest), 8) AS rank"
        nodes_df = self.distinct.filter("is_suspect").selectExpr(
            "doc", "node", "size", rank_expr
        )
        nodes_df = (
            F.broadcast(nodes_df)
            if metrics["n_suspects"] <= BROADCAST_ROWS
            else nodes_df
        )
        prefiltered_df = stage(
            texts_df.join(nodes_df, "doc").drop("doc").dropDuplicates(["node"]),
            "suspects",
        )
        self.candidates = find_candidates(
            prefiltered_df, similarity, metrics["n_shingles"] // block_shingles + 1
        )
        self.verifier = CandidateVerifier(prefiltered_df, similarity, block_shingles)

    def keepers(self) -> DataFrame:
        """Return each row's key (``doc``), shingle count (``size``) and group representative's key (``keeper``)."""
        members_df = materialize(
            self.verifier.groups(self.candidates).join(self.distinct, "node")
        )
        min_doc = F.min(F.struct(F.isnull("doc.id"), "doc")).doc.alias("keeper")
        representatives_df = broadcast_if_small(
            materialize(members_df.groupBy("label").agg(min_doc))
        )
        singletons_df = self.distinct.filter("NOT is_suspect").selectExpr(
            "digest", "doc AS keeper"
        )
        keepers_df = singletons_df.unionByName(
            members_df.join(representatives_df, "label").select("digest", "keeper")
        )
        return self.rows.join(keepers_df, "digest", "left").withColumn(
            "keeper", F.coalesce("keeper", "doc")
        )
