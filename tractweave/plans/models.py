"""Models of appreciation, price and neighbourhood type, trained with Spark MLlib.

Only coefficients, cluster centres and summary metrics are collected to the driver.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import broadcast_if_small, run_in_parallel, materialize
from tractweave.functions.projection import project_points_to_utm
from tractweave.operators.distribution import rank_values
from tractweave.operators.layers import layer_utm
from tractweave.operators.point_join import join_points_to_polygons
from tractweave.operators.tabular import with_global_aggregates
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.plans.features import PROFILE_MEASURES
from tractweave.plans.prices import APPRECIATION_CLASSES, filter_valid_prices

NUM_FOLDS = 5
PROBABILITY_COLUMNS = tuple(f"p_{name.lower()}" for name in APPRECIATION_CLASSES)

# Counts and densities span orders of magnitude and are asinh-transformed; these measures are used as is.
_BOUNDED_MEASURES = ("escolaridad_promedio", "porc_viv_con_internet")
_MAX_BROADCAST_TYPES = 100_000
_CLASS_ARRAY_SQL = f"array{APPRECIATION_CLASSES!r}"


def _finite_or_zero_sql(expr: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, 0D)"


def _array_sql(items: Iterable) -> str:
    """Build a SQL array from SQL expressions or numbers, nested to any depth."""
    return f"array({', '.join(map(_term_sql, items))})"


def _term_sql(item: str | float | Iterable) -> str:
    if isinstance(item, str):
        return item
    return _array_sql(item) if np.ndim(item) else f"{float(item)!r}D"


def _sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, term) -> total + term)"


_PREDICTOR_EXPRS = [
    _finite_or_zero_sql(name if name in _BOUNDED_MEASURES else f"asinh({name})")
    for name in PROFILE_MEASURES
]


class SoftmaxClassifier(NamedTuple):
    """Softmax regression parameters: training means, per-class weights, and per-class logits at those means."""

    means: list[float]
    weights: list[list[float]]
    bases: list[float]


def cross_validate(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Predict each unit key's appreciation class with a softmax regression trained on the other folds.

    The result has the actual and predicted classes, the ``PROBABILITY_COLUMNS``, and the predicted
    class's ``log_odds`` relative to the class average. ``log_odds`` is the sum of ``base_value``
    (its value for the average training unit) and the per-measure ``contributions``.
    """
    examples = materialize(
        _build_examples(features).join(_select_labels(classes), UNIT_KEY)
    )
    totals = _totals_by_fold_and_class(examples)

    def fit_excluding_fold(fold_no: int) -> SoftmaxClassifier:
        training_totals = np.delete(totals, fold_no, axis=0).sum(axis=0)
        # An empty fold needs no model, so zero the totals to skip training.
        return _fit_classifier(
            examples.filter(f"fold_no != {fold_no}"),
            training_totals * totals[fold_no].any(),
        )

    fold_models = run_in_parallel(
        examples.sparkSession,
        *(partial(fit_excluding_fold, fold_no) for fold_no in range(NUM_FOLDS)),
    )
    return _score_examples(
        examples,
        *(
            f"{_array_sql(param_by_fold)}[fold_no]"
            for param_by_fold in zip(*fold_models)
        ),
    )


def train_classifier(features: DataFrame, classes: DataFrame) -> SoftmaxClassifier:
    """Train a classifier on all labelled unit keys. If there are none, it predicts uniform probabilities."""
    examples = materialize(
        _build_examples(features).join(_select_labels(classes), UNIT_KEY)
    )
    return _fit_classifier(examples, _totals_by_fold_and_class(examples).sum(axis=0))


def rank_units(features: DataFrame, model: SoftmaxClassifier) -> DataFrame:
    """Return each unit key's predicted class, ``PROBABILITY_COLUMNS`` and ``rank_no`` by probability of high appreciation."""
    scored = _score_examples(_build_examples(features), *map(_array_sql, model)).select(
        UNIT_KEY, "predicted_class", *PROBABILITY_COLUMNS
    )
    sort_keys = scored.select(
        F.lit(0).alias("ranking"),
        F.struct(-F.col(PROBABILITY_COLUMNS[-1]), "*").alias("value"),
    )
    ranked = rank_values(sort_keys, ["ranking"])
    return ranked.selectExpr(
        *(f"value.{name}" for name in scored.columns), "n_below + 1 AS rank_no"
    )


def _score_examples(
    examples: DataFrame, means_sql: str, weights_sql: str, bases_sql: str
) -> DataFrame:
    """Score examples with the parameters of a :class:`SoftmaxClassifier`, given as SQL expressions."""
    centred_sql = f"zip_with(predictors, {means_sql}, (value, mean) -> value - mean)"
    return examples.selectExpr(
        "*",
        f"transform({weights_sql}, row -> zip_with(row, {centred_sql}, (weight, value) -> weight * value)) AS terms",
        f"zip_with({bases_sql}, terms, (base, row) -> base + {_sum_sql('row')}) AS scores",
        "array_max(scores) AS log_odds",
        "transform(scores, score -> exp(score - array_max(scores))) AS odds",
        "int(array_position(scores, log_odds)) - 1 AS best",
    ).selectExpr(
        *examples.drop("label", "predictors").columns,
        f"{_CLASS_ARRAY_SQL}[best] AS predicted_class",
        *(
            f"odds[{i}] / {_sum_sql('odds')} AS {name}"
            for i, name in enumerate(PROBABILITY_COLUMNS)
        ),
        "log_odds",
        f"{bases_sql}[best] AS base_value",
        "terms[best] AS contributions",
    )


def _build_examples(features: DataFrame) -> DataFrame:
    """Build one example per unit key, assigning folds by the code point of the key's last character."""
    code_point_sql = (
        f"int(conv(right(hex(encode(right({UNIT_KEY}, 1), 'UTF-32')), 8), 16, 10))"
    )
    return (
        features.select(UNIT_KEY, *PROFILE_MEASURES)
        .dropDuplicates([UNIT_KEY])
        .selectExpr(
            UNIT_KEY,
            f"coalesce({code_point_sql}, 0) % {NUM_FOLDS} AS fold_no",
            f"{_array_sql(PROFILE_MEASURES)} AS measures",
            f"{_array_sql(_PREDICTOR_EXPRS)} AS predictors",
        )
    )


def _select_labels(classes: DataFrame) -> DataFrame:
    label_sql = f"array_position({_CLASS_ARRAY_SQL}, appreciation_class) - 1D AS label"
    return classes.selectExpr(UNIT_KEY, "appreciation_class AS actual_class", label_sql)


def _totals_by_fold_and_class(examples: DataFrame) -> np.ndarray:
    """Return the example count followed by the sum of each predictor, for each fold and class."""
    totals = np.zeros((NUM_FOLDS, len(APPRECIATION_CLASSES), 1 + len(_PREDICTOR_EXPRS)))
    totals_sql = _array_sql(
        [
            "double(count(*))",
            *(f"sum(predictors[{i}])" for i in range(len(_PREDICTOR_EXPRS))),
        ]
    )
    for fold_no, label, group_totals in (
        examples.groupBy("fold_no", "label").agg(F.expr(totals_sql)).collect()
    ):
        totals[fold_no, int(label)] = group_totals
    return totals


def _fit_classifier(examples: DataFrame, class_totals: np.ndarray) -> SoftmaxClassifier:
    """Fit a softmax regression. ``class_totals`` holds each class's example count followed by its predictor sums."""
    counts = class_totals[:, 0]
    means = class_totals[:, 1:].sum(axis=0) / max(counts.sum(), 1)
    if np.count_nonzero(counts) < 2:
        weights = np.zeros((len(counts), len(means)))
        base_logits = np.log1p(counts)
    else:
        label = F.col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(counts)}}
        )
        training = examples.select(
            label, array_to_vector("predictors").alias("features")
        )
        model = LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=50, tol=1e-4
        ).fit(training)
        weights = model.coefficientMatrix.toArray()
        base_logits = model.interceptVector.toArray() + weights @ means
    return SoftmaxClassifier(
        means.tolist(),
        (weights - weights.mean(axis=0)).tolist(),
        (base_logits - base_logits.mean()).tolist(),
    )


def compute_classification_metrics(predictions: DataFrame) -> dict:
    """Compute the ``accuracy`` and the ``confusion`` matrix, keyed by actual and then predicted class."""
    confusion = {
        actual: dict.fromkeys(APPRECIATION_CLASSES, 0)
        for actual in APPRECIATION_CLASSES
    }
    for actual, predicted, count in (
        predictions.groupBy("actual_class", "predicted_class").count().collect()
    ):
        confusion[actual][predicted] = count
    total = sum(sum(row.values()) for row in confusion.values())
    correct = sum(confusion[name][name] for name in APPRECIATION_CLASSES)
    return {
        "n_units": total,
        "accuracy": correct / total if total else None,
        "confusion": confusion,
    }


def attributions(predictions: DataFrame) -> DataFrame:
    """Return one row per unit key and measure, with its Shapley value for the predicted class's log-odds.

    The score is linear, so a measure's marginal contribution is the same in every coalition and equals
    its exact Shapley value. ``feature_rank`` orders the measures by mean absolute Shapley value.
    """
    importance_sql = _array_sql(
        f"avg(abs(contributions[{i}]))" for i in range(len(PROFILE_MEASURES))
    )

    def rank_sql(array_col: str) -> str:
        ranks_higher = f"abs(other) > abs({array_col}[at]) OR (abs(other) = abs({array_col}[at]) AND position < at)"
        return f"size(filter({array_col}, (other, position) -> {ranks_higher})) + 1"

    return (
        with_global_aggregates(predictions, importance=F.expr(importance_sql))
        .selectExpr("*", f"posexplode(array{PROFILE_MEASURES!r}) AS (at, feature_name)")
        .selectExpr(
            UNIT_KEY,
            "predicted_class",
            "feature_name",
            "measures[at] AS feature_value",
            "contributions[at] AS shapley_value",
            "base_value",
            "log_odds",
            f"{rank_sql('contributions')} AS rank_in_unit",
            "importance[at] AS mean_abs_shapley",
            f"{rank_sql('importance')} AS feature_rank",
        )
    )


def predict_held_out_prices(
    prices: DataFrame, units: DataFrame, features: DataFrame
) -> DataFrame:
    """Fit log price per square metre on four fifths of the prices and predict the held-out fifth.

    The model is a ridge regression on date, area, the unit's measures and their interactions with time.
    Variables are demeaned by property type, which gives each type a fixed effect regardless of
    cardinality. Types absent from the training set fall back to the global means.
    """
    measures = features.select("unit_fid", *PROFILE_MEASURES)
    price_columns = ["price_id", "log_price", "years", "area_m2", "property_type"]
    examples = materialize(
        join_points_to_polygons(
            project_points_to_utm(filter_valid_prices(prices), layer_utm(units)),
            units,
            ["unit_fid"],
        )
        .join(measures, "unit_fid")
        .groupBy(*price_columns)
        .agg(F.min(F.struct(*measures.columns)).alias("unit"))
        .selectExpr(
            *price_columns, "unit.*", f"price_id % {NUM_FOLDS} = 0 AS is_held_out"
        )
    )
    output_exprs = ["price_id", "unit_fid", "log_price AS actual_log_price"]
    mean_years = examples.filter("NOT is_held_out").agg(F.avg("years")).first()[0]
    if mean_years is None:
        return examples.selectExpr(*output_exprs, "double(NULL) AS predicted_log_price")

    time_sql = f"(years - {mean_years!r}D)"
    terms = [
        "log_price",
        time_sql,
        "ln(area_m2)",
        *_PREDICTOR_EXPRS,
        *(f"{time_sql} * {expr}" for expr in _PREDICTOR_EXPRS),
    ]
    examples = examples.selectExpr(
        "*", "struct(property_type) AS kind", f"{_array_sql(terms)} AS terms"
    )
    training = examples.filter("NOT is_held_out")
    held_out = examples.filter("is_held_out")
    means = F.expr(_array_sql(f"avg(terms[{i}])" for i in range(len(terms)))).alias(
        "means"
    )
    type_means = broadcast_if_small(
        materialize(training.groupBy("kind").agg(means)), _MAX_BROADCAST_TYPES
    )
    centred_sql = (
        f"slice(zip_with(terms, means, (value, mean) -> value - mean), 2, {len(terms)})"
    )
    demeaned = training.join(type_means, "kind").select(
        F.expr("log_price - means[0]"), array_to_vector(F.expr(centred_sql))
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        demeaned.toDF("label", "features")
    )

    global_means = F.expr(_array_sql(training.agg(means).first()[0]))
    effects_sql = f"zip_with({centred_sql}, {_array_sql(model.coefficients.toArray())}, (value, weight) -> value * weight)"
    held_out_with_means = held_out.join(type_means, "kind", "left").withColumn(
        "means", F.coalesce("means", global_means)
    )
    return held_out_with_means.selectExpr(
        *output_exprs, f"means[0] + {_sum_sql(effects_sql)} AS predicted_log_price"
    )


def compute_regression_metrics(predictions: DataFrame) -> dict:
    """Compute the mean squared error, and the target variance as a constant-prediction baseline."""
    metrics = predictions.selectExpr(
        "count(*) AS n_prices",
        "avg(pow(predicted_log_price - actual_log_price, 2)) AS mean_squared_error",
        "var_pop(actual_log_price) AS variance",
    )
    return metrics.first().asDict()


def typology(features: DataFrame, n_clusters: int, restarts: int = 3) -> DataFrame:
    """Cluster units by k-means on their standardized measures, adding ``type_no`` and ``centre_distance``."""
    units = materialize(features.select("unit_fid", UNIT_KEY, *PROFILE_MEASURES))
    means = F.expr(_array_sql(f"avg({name})" for name in PROFILE_MEASURES))
    stddevs = F.expr(
        _array_sql(
            f"IF(min({name}) < max({name}), stddev_samp({name}), NULL)"
            for name in PROFILE_MEASURES
        )
    )
    z_scores = (
        _finite_or_zero_sql(f"try_divide({name} - means[{i}], spreads[{i}])")
        for i, name in enumerate(PROFILE_MEASURES)
    )
    profiles = materialize(
        with_global_aggregates(units, means=means, spreads=stddevs).selectExpr(
            *units.columns, f"{_array_sql(z_scores)} AS profile"
        )
    )
    if profiles.filter("exists(profile, score -> score != 0)").isEmpty():
        return profiles.selectExpr(
            *units.columns, "0 AS type_no", "0D AS centre_distance"
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    make_kmeans = partial(
        KMeans,
        k=n_clusters,
        predictionCol="type_no",
        initSteps=3,
        maxIter=100,
        tol=0.003,
    )
    models = run_in_parallel(
        units.sparkSession,
        *(partial(make_kmeans(seed=seed).fit, points) for seed in range(restarts)),
    )
    clustered = min(models, key=_clustering_sort_key).transform(points)

    centroid = F.expr(
        _array_sql(f"avg(profile[{i}])" for i in range(len(PROFILE_MEASURES)))
    )
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(clustered.groupBy("type_no").agg(centroid.alias("centre")))
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    return clustered.join(centroids, "type_no").selectExpr(
        *units.columns,
        "type_no",
        f"sqrt({_sum_sql(squared_diffs_sql)}) AS centre_distance",
    )


def _clustering_sort_key(model: KMeansModel) -> tuple[int, float]:
    return -np.count_nonzero(model.summary.clusterSizes), model.summary.trainingCost


def compute_cluster_profiles(clustered: DataFrame) -> list[dict]:
    """Return the unit count and the mean of each measure per cluster."""
    means = (F.avg(name).alias(name) for name in PROFILE_MEASURES)
    profiles = clustered.groupBy("type_no").agg(F.count("*").alias("n_units"), *means)
    return [row.asDict() for row in sorted(profiles.collect())]
