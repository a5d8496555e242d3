"""Random forest classifier trained on labelled findings with Spark ML and evaluated as a native column expression."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize_with_metrics
from tractweave.llm.columns import nested_literal, let, text_or_empty
from tractweave.llm.credentials.features import extract_features
from tractweave.storage.folders import new_temp_path

FINDING_COLUMNS = ("value", "before", "after", "path")
_NODE_SCHEMA = (
    "struct<feature: int, threshold: double, left: int, right: int, share: double>"
)


@dataclass(frozen=True)
class Forest:
    """All trees flattened into one node list. A leaf points to itself, and its ``share`` is its fraction of secrets."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def probability(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the probability that a candidate is a real secret, averaged over all trees."""

        def predict(features: Column, nodes: Column) -> Column:
            def select_child(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                return F.when(
                    features[node.feature] <= node.threshold, node.left
                ).otherwise(node.right)

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[
                        F.aggregate(
                            F.array_repeat(F.lit(0), self.depth), root, select_child
                        )
                    ].share
                )

            return F.aggregate(
                nested_literal(self.roots, "array<int>"), F.lit(0.0), add_tree_score
            ) / len(self.roots)

        features = F.array(*extract_features(value, before, after, path).values())
        return let(
            nested_literal(self.nodes, f"array<{_NODE_SCHEMA}>"),
            lambda nodes: let(features, lambda x: predict(x, nodes)),
        )


def train_forest(
    findings: DataFrame, n_trees: int = 24, depth: int = 9, max_findings: int = 100_000
) -> Forest:
    """Train a forest on findings with ``value``, ``before``, ``after`` and ``path`` columns and an ``is_secret`` label.

    Samples at most ``max_findings`` rows by hash. Unlabelled rows are ignored, and other nulls are treated
    as empty strings. If no rows are labelled, the returned model classifies every candidate as a secret.
    """
    spark = findings.sparkSession
    input_columns = [text_or_empty(name) for name in FINDING_COLUMNS]
    sample = (
        findings.filter("is_secret IS NOT NULL")
        .orderBy(F.xxhash64(*input_columns, "is_secret"))
        .limit(max_findings)
    )
    features = array_to_vector(
        F.array(*extract_features(*input_columns).values())
    ).alias("features")
    training_df = sample.select(
        features, F.col("is_secret").cast("double").alias("label")
    )
    training_df, metrics = materialize_with_metrics(
        training_df, n_findings=F.count("*")
    )
    if not metrics["n_findings"]:
        return Forest(
            [{"feature": 0, "threshold": 0.0, "left": 0, "right": 0, "share": 1.0}],
            [0],
            0,
        )

    model_path = new_temp_path(spark, "secret-forest")
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
    )
    classifier.fit(training_df).save(model_path)
    node_rows = sorted(
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    index_by_id = {(node.treeID, node.id): i for i, node in enumerate(node_rows)}
    nodes = [
        {
            "feature": max(node.split.featureIndex, 0),
            "threshold": next(iter(node.split.leftCategoriesOrThreshold), 0.0),
            "left": index_by_id.get((node.treeID, node.leftChild), i),
            "right": index_by_id.get((node.treeID, node.rightChild), i),
            "share": sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1),
        }
        for i, node in enumerate(node_rows)
    ]
    return Forest(nodes, [index_by_id[tree_id, 0] for tree_id in range(n_trees)], depth)
