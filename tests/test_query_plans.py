"""Tests for the physical plan properties that determine whether the jobs scale."""

import pytest

from tests.builders import box, configured, make_indexed_layer
from tractweave.jobs import businesses, features, geometry, profiles
from tractweave.operators import grid
from tractweave.operators.point_join import join_points_to_polygons


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(job) -> str:
        job(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [geometry.point_in_polygon_join, geometry.overlay_intersection]
)
def test_spatial_joins_are_equi_joins_that_broadcast_only_small_layers(
    plan_of, monkeypatch, job
):
    small_layer_plan = plan_of(job)
    monkeypatch.setattr(grid, "BROADCAST_EDGES", 10)
    large_layer_plan = plan_of(job)
    assert (
        "BroadcastHashJoin" in small_layer_plan
        and "SortMergeJoin" in large_layer_plan
        and "Broadcast" not in large_layer_plan
    )
    assert not any(
        node in small_layer_plan + large_layer_plan
        for node in ("NestedLoop", "Cartesian", "Python")
    )


def test_features_push_down_latest_release_filter_and_prune_columns(plan_of):
    plan = plan_of(features.economic_features)
    assert (
        "GreaterThanOrEqual(source_file" in plan
        and "nombre_establecimiento" not in plan
    )


def test_top_values_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(profiles.top_values)


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(businesses.dedupe_businesses)
    assert "partial_max" in plan and "Window" not in plan


def test_skewed_cell_is_split_across_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(grid, "BROADCAST_EDGES", 0)
    polygon_layer = make_indexed_layer(
        spark, [[[box(1024 * n, 0, 1024 * n + 1000, 1000)]] for n in range(100)]
    )
    points_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) * 1024 + 1000 * rand(1) AS x",
        "1000 * rand(2) AS y",
    )
    aqe_size_configs = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with configured(
        spark, {f"spark.sql.adaptive.{name}": "32KB" for name in aqe_size_configs}
    ):
        counts_df = (
            join_points_to_polygons(points_df, polygon_layer, ["fid"])
            .groupBy("fid")
            .count()
        )
        assert sum(count for _, count in counts_df.collect()) == 60_000
    counts_df.explain()
    assert "skew=true" in capsys.readouterr().out
