"""Check approximate and model-based jobs against accuracy bounds on the sample tables."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from tractweave.jobs import (
    businesses,
    census,
    features,
    geometry,
    ingest,
    prices,
    profiles,
    publishing,
)
from tractweave.jobs.territory import Territory
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.plans.businesses import BusinessDirectory
from tractweave.plans.features import PROFILE_MEASURES
from tractweave.settings import DEFAULT_SETTINGS


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def records(sample) -> pd.DataFrame:
    return pd.read_parquet(f"{sample}/business_records.parquet")


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("output")


@pytest.fixture(scope="module")
def result_of(spark, data_root, sample, output):
    """Run the slower jobs in a thread pool and yield a function that returns a job's result by name."""
    jobs = {
        "smooth": partial(features.smooth_population_surface, spark, sample),
        "smoother": partial(
            features.smooth_population_surface, spark, sample, tolerance=1e-5
        ),
        "classifier": partial(prices.investment_classifier, spark, sample, str(output)),
        "larger classifier": partial(
            prices.investment_classifier, spark, str(data_root / "sf0.1")
        ),
        "attributions": partial(prices.classifier_attributions, spark, sample),
        "ranking": partial(
            prices.rank_investment_potential, spark, sample, str(output)
        ),
        "backtest": partial(prices.backtest_balance_index, spark, sample),
        "prices": partial(prices.price_model, spark, sample),
        "types": partial(prices.unit_typology, spark, sample, str(output)),
    }
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(lambda job=job: job().toPandas())
            for name, job in jobs.items()
        }
        yield lambda name: futures[name].result()


def test_classifier_out_of_fold_accuracy_beats_random_baseline(result_of, output):
    predictions = result_of("classifier")
    accuracy = (predictions.actual_class == predictions.predicted_class).mean()
    assert accuracy > 0.45
    assert json.loads((output / "classifier.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_classifier_meets_higher_accuracy_on_larger_dataset(result_of):
    predictions = result_of("larger classifier")
    assert (
        len(predictions) >= 1000
        and (predictions.actual_class == predictions.predicted_class).mean() >= 0.55
    )


def test_shapley_values_and_base_value_sum_to_log_odds(result_of):
    by_unit = result_of("attributions").groupby(UNIT_KEY)
    assert len(by_unit) > 100 and (by_unit.size() == 8).all()
    assert np.allclose(
        by_unit.shapley_value.sum() + by_unit.base_value.first(),
        by_unit.log_odds.first(),
    )


def test_saved_model_ranks_labeled_and_unlabeled_units(result_of, output):
    ranking = result_of("ranking").sort_values("rank_no")
    assert (
        ranking.rank_no.tolist() == list(range(1, len(ranking) + 1))
        and ranking.p_alto.is_monotonic_decreasing
    )
    labeled = ranking.dropna()
    assert (
        len(labeled) < len(ranking)
        and (labeled.actual_class == labeled.predicted_class).mean() > 0.45
    )
    assert len(pd.read_parquet(output / "investment_ranking")) == len(ranking)


def test_backtest_snapshot_matches_point_in_time_run(
    spark, sample, result_of, tmp_path
):
    backtest = result_of("backtest")
    month = sorted(backtest.snapshot.unique())[-3]
    territory = Territory(spark, sample)
    as_of = f"TIMESTAMP_NTZ '{month}'"
    tables = {
        name: territory.read(name)
        for name in ("zone_polygons", "unit_polygons", "census_blocks")
    } | {
        "business_records": BusinessDirectory(
            territory.read("business_records"), DEFAULT_SETTINGS
        )
        .dated()
        .where(f"snapshot = {as_of}"),
        "crime_reports": territory.read("crime_reports").where(
            f"received_at < {as_of}"
        ),
        "property_prices": territory.read("property_prices").where(
            f"observed_on >= date({as_of})"
        ),
    }
    for name, df in tables.items():
        df.drop("snapshot").write.parquet(str(tmp_path / f"{name}.parquet"))
    index_df = publishing.balance_index(spark, str(tmp_path))
    appreciation_df = prices.appreciation_classes(spark, str(tmp_path))
    expected = (
        index_df.join(appreciation_df, UNIT_KEY)
        .select(*backtest.columns[1:-1])
        .distinct()
        .toPandas()
    )
    expected["spearman"] = (
        expected[["indice_equilibrio", "appreciation"]]
        .round(6)
        .rank()
        .corr()
        .iloc[0, 1]
    )
    assert len(expected) > 50 and expected.indice_equilibrio.nunique() > 50
    assert_same_rows(
        backtest[backtest.snapshot == month].values[:, 1:].tolist(),
        expected.values.tolist(),
    )


def test_price_model_explains_most_holdout_variance(result_of):
    scored = result_of("prices")
    assert (scored.price_id % 5 == 0).all()
    assert (
        (scored.predicted_log_price - scored.actual_log_price) ** 2
    ).mean() < scored.actual_log_price.var() / 2


def test_five_typology_clusters_explain_substantial_variance(
    spark, sample, result_of, output
):
    assignments = result_of("types")
    assert (assignments.centre_distance**2).sum() < 0.55 * 8 * (len(assignments) - 1)
    cluster_sizes = [
        cluster["n_units"]
        for cluster in json.loads((output / "typology.json").read_text())
    ]
    assert (
        len(cluster_sizes) == 5
        and cluster_sizes == assignments.groupby("type_no").size().tolist()
    )

    _, features_df = Territory(
        spark, sample, replace(DEFAULT_SETTINGS, business_key="cvegeo")
    ).units_and_features()
    measures = (
        features_df.select("unit_fid", *PROFILE_MEASURES)
        .toPandas()
        .set_index("unit_fid")
        .loc[assignments.unit_fid]
    )
    z_scores = (measures - measures.mean()) / measures.std()
    centroids = z_scores.groupby(assignments.type_no.values).mean().values
    nearest_cluster = np.linalg.norm(
        z_scores.values[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == assignments.type_no).mean() >= 0.98


def test_smoothed_surface_converges(result_of):
    default_result, strict_result = (
        result_of(name).set_index(UNIT_KEY).pob_smooth.to_dict()
        for name in ("smooth", "smoother")
    )
    assert default_result == pytest.approx(strict_result, rel=0.005)


def test_sketches_are_close_to_exact_counts(spark, sample, records):
    estimates = (
        businesses.approx_business_diversity(spark, sample)
        .toPandas()
        .set_index("codigo_postal")
    )
    exact = records.groupby("codigo_postal").id_denue.nunique()
    assert estimates.approx_businesses.to_dict() == pytest.approx(
        exact.to_dict(), rel=0.02
    )

    names = {
        row[0] for row in businesses.approx_frequent_names(spark, sample).collect()
    }
    frequencies = records.nombre_establecimiento.value_counts(normalize=True)
    assert (
        set(frequencies[frequencies >= 0.005].index)
        <= names
        <= set(frequencies[frequencies >= 0.004].index)
    )

    edges = (
        census.approx_decile_edges(spark, sample)
        .toPandas()
        .sort_values("edge_no")
        .groupby("measure_name")
    )
    assert (
        edges.size().tolist() == [11] * 4
        and edges.edge_value.is_monotonic_increasing.all()
    )


def test_sampled_values_exist_in_source_column(spark, sample, records):
    sampled_rows = profiles.sample_non_null(spark, sample).collect()
    assert len(sampled_rows) == 60 and all(
        (records[column] == value).any() for column, _, value in sampled_rows
    )


def test_simplification_keeps_subset_of_original_vertices(spark, sample):
    simplified = geometry.simplify_unit_outlines(spark, sample).toPandas()
    original = geometry.reproject_unit_vertices(spark, sample).toPandas()
    assert len(simplified.merge(original)) == len(simplified) < len(original) / 2


def test_every_crime_file_is_read_or_reported_as_skipped(spark, sample, tmp_path):
    read_paths = {
        row.file_path
        for row in ingest.read_crime_files(spark, sample, str(tmp_path)).collect()
    }
    skipped_paths = set(pd.read_parquet(tmp_path / "skipped_files").path)
    assert read_paths and read_paths ^ skipped_paths == set(
        pd.read_parquet(f"{sample}/crime_files.parquet").file_path
    )
