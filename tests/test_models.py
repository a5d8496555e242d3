"""Tests for the models, using synthetic units whose labels follow a known rule."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import box, make_dataframe, make_indexed_layer
from tractweave.plans import models
from tractweave.plans.features import PROFILE_MEASURES
from tractweave.plans.prices import APPRECIATION_CLASSES
from tractweave.sources.tables import SCHEMAS

FEATURES_SCHEMA = "unit_fid long, cve_unidad_territorial string, " + ", ".join(
    f"{name} double" for name in PROFILE_MEASURES
)
CLASSES_SCHEMA = "cve_unidad_territorial string, appreciation_class string"


def make_synthetic_units(count: int) -> list[tuple]:
    """Generate units with schooling between 6 and 15. The last feature is constant and the rest are noise."""
    rng = random.Random(1)
    return [
        (
            fid,
            f"u{fid}",
            rng.uniform(0, 9e3),
            rng.uniform(6, 15),
            *(rng.uniform(0, 90) for _ in range(5)),
            0.1,
        )
        for fid in range(count)
    ]


def label_by_schooling(units: list[tuple]) -> list[tuple]:
    return [(unit[1], APPRECIATION_CLASSES[int((unit[3] - 6) // 3)]) for unit in units]


@pytest.fixture(scope="module")
def predictions(spark):
    units = make_synthetic_units(300)
    return models.cross_validate(
        make_dataframe(spark, units + units[:5], FEATURES_SCHEMA),
        make_dataframe(spark, label_by_schooling(units), CLASSES_SCHEMA),
    )


def test_classifier_learns_classes_and_probabilities_sum_to_one(predictions):
    metrics = models.compute_classification_metrics(predictions)
    assert (
        metrics["n_units"] == 300
        and metrics["accuracy"] > 0.85
        and metrics["confusion"]["Bajo"]["Alto"] == 0
    )
    for row in predictions.collect():
        probabilities = [row[name] for name in models.PROBABILITY_COLUMNS]
        assert (
            sum(probabilities) == pytest.approx(1)
            and row.predicted_class == APPRECIATION_CLASSES[np.argmax(probabilities)]
        )


def test_cross_validation_does_not_leak_held_out_labels(spark, predictions):
    units = make_synthetic_units(300)
    corrupted_labels = [
        (key, "Alto" if ord(key[-1]) % 5 == 0 else label)
        for key, label in label_by_schooling(units)
    ]
    rerun_df = models.cross_validate(
        make_dataframe(spark, units, FEATURES_SCHEMA),
        make_dataframe(spark, corrupted_labels, CLASSES_SCHEMA),
    )
    before, after = (
        dict(
            df.where("fold_no = 0").select("cve_unidad_territorial", "p_alto").collect()
        )
        for df in (predictions, rerun_df)
    )
    assert len(before) == 60 and after == pytest.approx(before, abs=1e-6)


def test_insufficient_training_data_falls_back_to_class_priors(spark):
    def predict(labels: dict) -> dict:
        units = [(0, key, *make_synthetic_units(1)[0][2:]) for key in labels]
        classes_df = make_dataframe(spark, list(labels.items()), CLASSES_SCHEMA)
        rows = models.cross_validate(
            make_dataframe(spark, units, FEATURES_SCHEMA), classes_df
        ).collect()
        return {
            row.cve_unidad_territorial: (row.fold_no, round(row.p_alto, 6))
            for row in rows
        }

    assert predict({"añ": "Alto"}) == {"añ": (ord("ñ") % 5, 0.333333)}
    assert predict({"a𝟘": "Alto", "a3": "Bajo"}) == {
        "a𝟘": (ord("𝟘") % 5, 0.25),
        "a3": (1, 0.5),
    }


def test_shapley_values_are_additive_and_rank_informative_feature_first(predictions):
    attributions_pdf = models.attributions(predictions).toPandas()
    by_unit = attributions_pdf.groupby("cve_unidad_territorial")
    assert np.allclose(
        by_unit.shapley_value.sum() + by_unit.base_value.first(),
        by_unit.log_odds.first(),
    )
    assert (by_unit.rank_in_unit.apply(sorted).map(tuple) == tuple(range(1, 9))).all()
    importance_pdf = attributions_pdf.groupby("feature_name").first()
    assert importance_pdf.feature_rank["escolaridad_promedio"] == 1
    assert importance_pdf.mean_abs_shapley["tasa_delitos_km2"] == pytest.approx(
        0, abs=1e-9
    )
    for row in predictions.collect():
        log_probs = np.log([row[name] for name in models.PROBABILITY_COLUMNS])
        assert row.log_odds == pytest.approx(log_probs.max() - log_probs.mean())


def test_held_out_prices_are_excluded_from_training(spark):
    rng = random.Random(2)
    units = make_synthetic_units(20)
    unit_layer = make_indexed_layer(
        spark,
        [
            [[box(499_000, 11_053 * fid, 501_000, 11_053 * (fid + 1))]]
            for fid in range(21)
        ],
        "unit_fid",
    )
    prices = []
    for price_id in range(600):
        fid, days, property_type = (
            rng.randrange(20),
            rng.randrange(3000),
            rng.choice(["casa", "local", None]),
        )
        price_per_m2 = math.exp(
            8
            + 0.1 * units[fid][3]
            + days / 5000
            + 0.4 * (property_type is None)
            + 2.0 * (price_id % 5 == 0)
        )
        prices.append(
            (
                price_id,
                date(2015, 1, 1) + timedelta(days),
                property_type,
                50.0,
                50 * price_per_m2,
                0.1 * fid + 0.05,
                -99.0,
            )
        )
    edge_cases = [
        (1000, date(2020, 1, 1), None, 0.0, 9.0, 0.05, -99.0),
        (1005, date(2020, 1, 1), None, 1.0, 9.0, 2.05, -99.0),
    ]

    def predict(rows: list[tuple]) -> list:
        prices_df = make_dataframe(spark, rows, SCHEMAS["property_prices"])
        return models.predict_held_out_prices(
            prices_df, unit_layer, make_dataframe(spark, units, FEATURES_SCHEMA)
        ).collect()

    residuals = [
        row.actual_log_price - row.predicted_log_price
        for row in predict(prices + edge_cases)
    ]
    assert residuals == pytest.approx([2.0] * 120, abs=0.03)
    assert [row.predicted_log_price for row in predict(prices[:1])] == [None]
    assert math.isfinite(predict(prices[:2])[0].predicted_log_price)


def test_price_model_fits_separate_effects_for_fifty_property_types(spark):
    property_types = [None, *(f"type {i}" for i in range(1, 50))]
    levels = [level for level in range(50) for _ in range(5 + 5 * level)]
    prices = [
        (
            price_id,
            date(2020, 1, 1) + timedelta(price_id % 97),
            property_types[level],
            1.0,
            math.exp(level),
            0.05,
            -99.0,
        )
        for price_id, level in enumerate(levels)
    ]
    prices.append(
        (
            10**6,
            date(2020, 1, 1),
            "never seen",
            1.0,
            math.exp(np.mean(levels)),
            0.05,
            -99.0,
        )
    )
    unit_layer = make_indexed_layer(
        spark, [[[box(499_000, 0, 501_000, 11_000)]]], "unit_fid"
    )
    predictions_pdf = models.predict_held_out_prices(
        make_dataframe(spark, prices, SCHEMAS["property_prices"]),
        unit_layer,
        make_dataframe(spark, make_synthetic_units(1), FEATURES_SCHEMA),
    ).toPandas()
    assert predictions_pdf.actual_log_price.nunique() == 51
    assert np.allclose(
        predictions_pdf.predicted_log_price, predictions_pdf.actual_log_price, atol=0.01
    )


def test_unlabelled_units_are_ranked_by_features_only(spark):
    units = make_synthetic_units(120)
    unlabelled_copies = [
        (1000 + fid, f"twin of {key}", *feature_values)
        for fid, key, *feature_values in units[:10]
    ]
    features_df = make_dataframe(spark, units + unlabelled_copies, FEATURES_SCHEMA)
    model = models.train_classifier(
        features_df, make_dataframe(spark, label_by_schooling(units), CLASSES_SCHEMA)
    )
    ranked_by_key = {
        row[0]: row for row in models.rank_units(features_df, model).collect()
    }
    assert [
        row.rank_no
        for row in sorted(ranked_by_key.values(), key=lambda row: (-row.p_alto, row[0]))
    ] == [*range(1, 131)]
    assert all(
        ranked_by_key[key][1:-1] == ranked_by_key[f"twin of {key}"][1:-1]
        for _, key, *_ in units[:10]
    )
    untrained_ranking_df = models.rank_units(
        features_df,
        models.train_classifier(features_df, make_dataframe(spark, [], CLASSES_SCHEMA)),
    )
    assert {row[2:5] for row in untrained_ranking_df.collect()} == {
        (1 / 3, 1 / 3, 1 / 3)
    }


def test_typology_recovers_well_separated_clusters(spark):
    rng = random.Random(3)
    units = [
        (fid, "k", *(rng.gauss(9.0 * (i % 5 == fid % 5), 1) for i in range(7)), 0.1)
        for fid in range(200)
    ]
    assignments = (
        models.typology(make_dataframe(spark, units, FEATURES_SCHEMA), 5)
        .orderBy("unit_fid")
        .collect()
    )
    assert (
        len({(row.unit_fid % 5, row.type_no) for row in assignments})
        == len({row.type_no for row in assignments})
        == 5
    )
    values = np.array([unit[2:-1] for unit in units])
    z_scores = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
    assert assignments[7].centre_distance == pytest.approx(
        np.linalg.norm(z_scores[7] - z_scores[2::5].mean(axis=0))
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    assignments_df = models.typology(
        make_dataframe(spark, make_synthetic_units(distinct) * 4, FEATURES_SCHEMA), 5
    )
    assert [
        cluster["n_units"]
        for cluster in models.compute_cluster_profiles(assignments_df)
    ] == [4] * distinct
