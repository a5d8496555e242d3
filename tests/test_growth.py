"""Scaling tests for spatial searches on dense data, measured with Spark's row-count metrics."""

import math
import random

import pytest

from tests.builders import make_dataframe, make_indexed_layer
from tests.comparison import count_operator_output_rows, collect_stage_metrics
from tractweave.operators import neighbours, union
from tractweave.plans import business_places
from tractweave.settings import DEFAULT_SETTINGS
from tractweave.sources.tables import SCHEMAS


def random_nearby_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Return random (latitude, longitude) pairs within a square about 300 metres wide."""
    rng = random.Random(seed)
    return [
        (19 + 0.0027 * rng.random(), -99.1 + 0.0028 * rng.random())
        for _ in range(count)
    ]


def exposure(spark, count: int):
    location_schema = "latitud double, longitud double"
    businesses_df = make_dataframe(
        spark,
        [(str(n), *point) for n, point in enumerate(random_nearby_points(1, count))],
        f"id_denue string, {location_schema}",
    )
    # Every report has two locations.
    reports_df = make_dataframe(
        spark,
        [(n // 2, *point) for n, point in enumerate(random_nearby_points(2, count))],
        f"report_id long, {location_schema}",
    )
    return business_places.crime_exposure(
        businesses_df, reports_df, DEFAULT_SETTINGS.utm, (100, 250)
    )


def linkage(spark, count: int):
    rows = [
        (
            "release",
            str(n) if n % 2 else None,
            "Abarrotes",
            "46",
            None,
            *map(repr, point),
            None,
            None,
            None,
        )
        for n, point in enumerate(random_nearby_points(3, 2 * count))
    ]
    return business_places.link_records_without_id(
        make_dataframe(spark, rows, SCHEMAS["business_records"]),
        DEFAULT_SETTINGS.utm,
        50,
    )


@pytest.mark.parametrize("search", [exposure, linkage])
def test_join_output_grows_subquadratically_on_dense_points(spark, search):
    small_row_count, large_row_count = (
        count_operator_output_rows(
            spark, "Join", lambda: search(spark, count).collect()
        )
        for count in (1000, 8000)
    )
    assert 2 < (large_row_count / small_row_count) ** (1 / 3) < 3.1


def test_shuffle_volume_is_bounded_for_colocated_similar_names(spark):
    rng, rows = random.Random(5), []
    for business_id in range(1500):
        name = "Fonda " + "".join(rng.choices("ABCDEFGHIJKL", k=5))
        coordinates = map(repr, rng.choice(random_nearby_points(6, 3)))
        record = (name, "46", None, *coordinates, None, None, None)
        rows += [("release", str(business_id), *record), ("release", None, *record)]
    records_df = make_dataframe(spark, rows, SCHEMAS["business_records"])
    linked_rows = []

    def run_linkage():
        linked_rows.extend(
            business_places.link_records_without_id(
                records_df, DEFAULT_SETTINGS.utm, 50
            ).collect()
        )

    assert sum(
        collect_stage_metrics(spark, "shuffleWriteRecords", run_linkage)
    ) < 40 * len(rows)
    assert len(linked_rows) == len({row[2:] for row in rows}) and {
        row.name_distance for row in linked_rows
    } == {0}


def test_union_edge_pairs_grow_near_linearly(spark):
    def count_edge_pairs(n_vertices: int) -> int:
        angles = [
            2 * math.pi * (i % n_vertices) / n_vertices for i in range(n_vertices + 1)
        ]
        circle = make_indexed_layer(
            spark,
            [
                [
                    [
                        [
                            (500 + 400 * math.cos(angle), 500 + 400 * math.sin(angle))
                            for angle in angles
                        ]
                    ]
                ]
            ],
        )
        assert union.union_centroid(circle).first() == pytest.approx(
            (math.pi * 400**2, 500, 500), rel=1e-4
        )
        lane_counts_df = (
            union._explode_edges_to_lanes(union._edges_by_cell(circle))
            .groupBy(*union._LANE_KEY)
            .count()
        )
        return lane_counts_df.selectExpr("sum(count * count)").first()[0]

    # Near-vertical edges share a lane, which adds a logarithmic factor. An all-pairs join would give an exponent of 2.
    assert math.log(count_edge_pairs(4000) / count_edge_pairs(1000), 4) < 1.25


def test_outlier_does_not_collapse_its_group_into_one_join_key(spark):
    rng = random.Random(4)
    points = [(rng.uniform(0, 3000), rng.uniform(0, 3000)) for _ in range(5000)] + [
        (400_000.0, 900_000.0)
    ]
    points_df = make_dataframe(spark, points, "x double, y double").selectExpr(
        "*", "'hot' AS kind", "1 AS rank_no"
    )
    with_radius_df = neighbours._with_search_radius(
        points_df, "kind", 3, 64
    ).checkpoint()
    probes_df, candidates_df = neighbours._build_probes_and_candidates(
        with_radius_df, "kind", 3, 64
    )
    assert (
        candidates_df.groupBy("cell_size", "cell_x", "cell_y")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        <= 2 * 64
    )
    assert candidates_df.count() < 3 * len(points) and probes_df.count() < 3 * len(
        points
    )
