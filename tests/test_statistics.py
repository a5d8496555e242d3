import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows
from tractweave.operators import classification, profiling, sketches, tabular
from tractweave.operators.correlation import correlation_matrix
from tractweave.operators.distribution import describe, quantile_edges


def test_exact_statistics_across_partitions(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([3.0, rng.gauss(0, 9)]) for _ in range(3000)],
        None: [1.0, 4.0],
        "flat": [0.1] * 7,
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]
    expected = [
        (
            group,
            len(v) + 3,
            2,
            len(set(v)) + 1,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, np.linspace(0, 1, 5)),
        )
        for group, v in groups.items()
    ]
    expected += [
        ("one", 1, 0, 1, 1, 5.0, None, *[5.0] * 5),
        ("none", 1, 1, 0, 0, *[None] * 7),
    ]
    df = make_dataframe(
        spark, [*rows, ("one", 5.0), ("none", None)], "g string, value double"
    )
    assert_same_rows(describe(df, ["g"]), expected)


def test_tied_decile_edges_are_deduplicated(spark):
    df = make_dataframe(
        spark,
        [("g", float(value)) for value in (0, 0, 0, 0, 1, 2, 7, 10)],
        "g string, value double",
    )
    assert quantile_edges(df, ["g"], 10).first().edges == pytest.approx(
        [0, 0.5, 1.2, 1.9, 5, 7.9, 10]
    )


def test_binning_and_scaling_handle_ties_constants_and_nulls(spark):
    rows = [(0, 0.1, 5.0), (1, 0.1, 5.0), (2, 0.3, 5.0), (3, 0.7, 5.0), (4, None, None)]
    df = make_dataframe(spark, rows, "id int, a double, b double")

    def collect_classes(classified_df, measure: str) -> list:
        return [
            row.class_no
            for row in classified_df.filter(F.col("measure_name") == measure)
            .orderBy("id")
            .collect()
        ]

    equal_width_df = classification.equal_width_classes(df, ["a", "b"], ["id"], 6, 2)
    quantile_df = classification.quantile_classes(df, ["a", "b"], ["id"], 3)
    assert collect_classes(equal_width_df, "a") == [0, 0, 2, 5, None]
    assert collect_classes(quantile_df, "a") == [0, 0, 1, 1, None]
    assert (
        collect_classes(equal_width_df, "b")
        == collect_classes(quantile_df, "b")
        == [0, 0, 0, 0, None]
    )
    scaled_df = (
        classification.minmax_scale(df, ["a", "b"])
        .filter("id > 1")
        .select("a_norm", "b_norm")
    )
    assert_same_rows(scaled_df, [(1 / 3, 0.0), (1.0, 0.0), (None, None)])


def test_correlation_uses_pairwise_complete_observations(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 5.0, 0.1),
        (None, 9.0, 0.1),
        (4.0, 2.0, 0.1),
        (7.0, math.inf, 0.1),
    ]
    df = make_dataframe(spark, rows, "a double, b double, c double")
    matrix = {
        (row.col_a, row.col_b): (row.n_pairs, row.r)
        for row in correlation_matrix(df, "abc").collect()
    }
    assert matrix["a", "b"] == matrix["b", "a"] == (3, pytest.approx(0.0524142418))
    assert (matrix["a", "a"], matrix["a", "c"], matrix["c", "c"]) == (
        (4, 1.0),
        (4, None),
        (5, None),
    )
    assert_same_rows(correlation_matrix(df.limit(0), "a"), [("a", "a", 0, None)])


def test_table_profile_counts_nan_as_null_only_in_numeric_columns(spark):
    rows = [
        ("NaN", math.nan, []),
        ("", -math.inf, None),
        (None, None, [None]),
        ("x", 1.0, [1]),
    ]
    expected = [
        ("text", 1, "string", 4, 3, 1, 0),
        ("size", 2, "double", 4, 2, 2, 1),
        ("items", 3, "array<int>", 4, 3, 1, 0),
    ]
    assert_same_rows(
        profiling.profile_table(
            make_dataframe(spark, rows, "text string, size double, items array<int>")
        ),
        expected,
    )


def test_sampling_is_independent_of_partitioning_and_without_replacement(spark):
    df = spark.range(3000).selectExpr(
        "string(id % 1000) AS many", "IF(id < 5, string(id % 2), NULL) AS few"
    )
    sample = sorted(profiling.sample_non_null(df, ["many", "few"]).collect())
    assert sample == sorted(
        profiling.sample_non_null(df.repartition(5, "few"), ["many", "few"]).collect()
    )
    assert [row.sample_no for row in sample] == [*range(1, 6), *range(1, 21)]
    assert Counter(row.sampled_value for row in sample[:5]) == {"0": 3, "1": 2}
    assert sample != sorted(
        profiling.sample_non_null(df, ["many", "few"], seed=2).collect()
    )


def test_sampling_is_uniform_over_rows(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 'hot', string(id)) AS value")
    value_counts = Counter(
        row.sampled_value
        for row in profiling.sample_non_null(df, ["value"], size=900).collect()
    )
    assert value_counts.total() == 900 and 255 < value_counts["hot"] < 345


def test_approx_distinct_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "length(string(id)) AS digits", "IF(id = 1, '', string(nullif(id, 0))) AS value"
    )

    def estimate_distinct_counts(input_df) -> dict:
        return dict(
            input_df.groupBy("digits").agg(sketches.approx_distinct("value")).collect()
        )

    baseline = estimate_distinct_counts(df.coalesce(1))
    assert baseline == pytest.approx(
        {1: 9, 2: 90, 3: 900, 4: 9000, 5: 90_000, 6: 200_000}, rel=0.02
    )
    assert baseline == estimate_distinct_counts(df.union(df).repartition(7))
    assert estimate_distinct_counts(df.filter("value IS NULL")) == {1: 0}


def test_approx_edges_have_bounded_rank_error(spark):
    df = spark.range(50_000).selectExpr(
        "double(id * id) AS square", "double('inf') AS endless"
    )
    edges = (
        sketches.approx_edges(df, ["square", "endless"]).orderBy("edge_no").collect()
    )
    assert [math.sqrt(row.edge_value) for row in edges] == pytest.approx(
        range(0, 50_001, 5000), abs=50
    )
    assert (edges[0].edge_value, edges[-1].edge_value, edges[0].n_values) == (
        0,
        49_999**2,
        50_000,
    )


def test_frequent_values_in_high_cardinality_column(spark, many_partitions):
    name_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just'
        WHEN id % 300 = 5 THEN 'not' ELSE string(id) END"""
    df = spark.range(330_000).selectExpr(f"IF(id < 300000, {name_expr}, NULL) AS name")
    actual = sketches.frequent_values(df, "name", 0.005, 0.001).collect()
    assert {row.name: row.approx_count for row in actual} == pytest.approx(
        {"hot": 100_000, "just": 1500}, abs=150
    )
    assert actual[0].n_total == 300_000
    assert sketches.frequent_values(
        df.filter("name IS NULL"), "name", 0.005, 0.001
    ).isEmpty()


def test_union_all_handles_schema_drift(spark):
    old_df = make_dataframe(spark, [("1", "x")], "id string, spare string")
    new_df = make_dataframe(spark, [("01000", "2")], "postal string, id string")
    dfs = (tabular.select_existing(df, ["id", "postal"]) for df in (old_df, new_df))
    assert_same_rows(tabular.union_all(dfs), [("1", None), ("2", "01000")])


def test_aggregates_by_specification(spark):
    df = make_dataframe(
        spark,
        [("a", None, None), ("b", 1.0, 2.0), ("b", 2.0, None), (None, 9.0, 9.0)],
        "k string, s double, m double",
    )
    assert_same_rows(
        tabular.aggregate_by_spec(df, "k", {"s": "sum", "m": "mean"}),
        [("a", 0.0, None), ("b", 3.0, 2.0)],
    )
    with pytest.raises(ValueError, match="median"):
        tabular.aggregate_by_spec(df, "k", {"s": "median"})
