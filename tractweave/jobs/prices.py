"""Jobs that analyze property prices and model them from neighbourhood features."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tractweave.execution import run_in_parallel, materialize
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.plans import backtest, models, prices
from tractweave.plans.boundaries import UNIT_KEY, filter_keyed_units
from tractweave.plans.features import PROFILE_MEASURES
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import write_metrics, write_table
from tractweave.storage.folders import read_text


def appreciation_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit each neighbourhood's annual growth in price per square metre and classify it as low, medium or high."""
    territory = Territory(spark, data_dir, settings)
    return prices.appreciation(territory.read("property_prices"), territory.units())


def price_context_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each price to its zone's business and crime measures as of the observation date."""
    territory = Territory(spark, data_dir, settings)
    zones, business_history = run_in_parallel(
        spark, territory.zones, territory.business_history
    )
    return prices.join_context_as_of(
        territory.read("property_prices"),
        zones,
        business_history,
        territory.incidents(),
    )


def _get_modelling_territory(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Territory:
    """Return a territory that groups businesses by full zone key, since short codes collide across distant zones."""
    return Territory(spark, data_dir, replace(settings, business_key="cvegeo"))


def _predict_classes(territory: Territory) -> DataFrame:
    units, features = territory.units_and_features()
    return models.cross_validate(
        features, prices.appreciation(territory.read("property_prices"), units)
    )


def investment_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return out-of-fold appreciation class predictions per neighbourhood; write accuracy and the confusion matrix."""
    predictions = _predict_classes(_get_modelling_territory(spark, data_dir, settings))
    result = predictions.select(
        UNIT_KEY,
        "fold_no",
        "actual_class",
        "predicted_class",
        *models.PROBABILITY_COLUMNS,
    )
    write_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "models"),
        "classifier",
        models.compute_classification_metrics(result),
    )
    return result


def classifier_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute Shapley values for each appreciation class prediction and rank the features by them."""
    return models.attributions(
        materialize(
            _predict_classes(_get_modelling_territory(spark, data_dir, settings))
        )
    )


def rank_investment_potential(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save an appreciation classifier, then rank all neighbourhoods by probability of the top class.

    Neighbourhoods with too few prices to be labelled are also ranked. Scoring uses only the saved
    ``ranking_model.json`` and the features.
    """
    territory = _get_modelling_territory(spark, data_dir, settings)
    folder = resolve_output_folder(spark, output_dir, "models")
    units, features = territory.units_and_features()
    features = materialize(features.select(UNIT_KEY, *PROFILE_MEASURES))
    labels = prices.appreciation(territory.read("property_prices"), units)
    write_metrics(
        spark,
        folder,
        "ranking_model",
        models.train_classifier(features, labels)._asdict(),
    )

    model = models.SoftmaxClassifier(
        **json.loads(read_text(spark, f"{folder}/ranking_model.json"))
    )
    actual_classes = labels.selectExpr(UNIT_KEY, "appreciation_class AS actual_class")
    return write_table(
        actual_classes.join(models.rank_units(features, model), UNIT_KEY, "right"),
        folder,
        "investment_ranking",
    )


def backtest_balance_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate the point-in-time balance index at each snapshot with subsequent price growth."""
    territory = Territory(spark, data_dir, settings)
    (zones, units), business_history = run_in_parallel(
        spark, territory.zones_and_units, territory.business_history
    )
    index_history = backtest.index_by_snapshot(
        zones,
        units,
        territory.census(),
        business_history,
        territory.incidents(),
        settings,
    )
    return backtest.correlate_with_appreciation(
        index_history, territory.read("property_prices"), units
    )


def price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a regression on log price per square metre, predict the holdout set, and write error metrics."""
    territory = _get_modelling_territory(spark, data_dir, settings)
    units, features = territory.units_and_features()
    predictions = models.predict_held_out_prices(
        territory.read("property_prices"), filter_keyed_units(units), features
    )
    write_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "models"),
        "price_model",
        models.compute_regression_metrics(predictions),
    )
    return predictions


def unit_typology(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    n_types: int = 5,
) -> DataFrame:
    """Cluster neighbourhoods by their features, and write each cluster's size and feature means."""
    _, features = _get_modelling_territory(
        spark, data_dir, settings
    ).units_and_features()
    clustered = materialize(models.typology(features, n_types))
    write_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "models"),
        "typology",
        models.compute_cluster_profiles(clustered),
    )
    return clustered.select("unit_fid", UNIT_KEY, "type_no", "centre_distance")
