import math
import random
from itertools import pairwise, product

import pytest

from tests.builders import (
    box,
    make_dataframe,
    make_indexed_layer,
    scale_and_translate,
    ring,
)
from tests.comparison import assert_same_rows
from tests.exact_geometry import holds, compute_area_and_centroid, random_star_polygon
from tractweave.operators import grid
from tractweave.operators.layers import explode_rings
from tractweave.operators.overlay import cut_by_grid, overlay, overlay_by_cell
from tractweave.operators.point_join import join_points_to_polygons, nearest_polygon
from tractweave.operators.simplify import simplified_ring_indices
from tractweave.operators.union import union_centroid

SQUARE = [[box(0, 0, 4, 4)]]
KNOWN_AREAS = [
    (SQUARE, SQUARE, 16),
    (SQUARE, [[box(2, 2, 6, 6)]], 4),
    (SQUARE, [[box(0, 4, 4, 8)]], 0),
    ([[ring(0, 0, 4, 0, 0, 4)]], [[ring(4, 0, 4, 4, 0, 4)]], 0),
    (SQUARE, [[ring(2, -1, 5, 2, 2, 5, -1, 2)]], 14),
    ([[ring(0, 0, 4, 0, 4, 2, 2, 2, 2, 4, 0, 4)]], [[box(1, 1, 3, 3)]], 3),
    ([[box(0, 0, 4, 4), box(1, 1, 3, 3)]], [[box(0, 0, 2, 4)]], 6),
    ([[box(0, 0, 1, 1)], [box(3, 3, 5, 5)]], SQUARE, 2),
]


def random_polygons(seed: int, count: int = 7) -> list:
    """Return polygons around the origin: `count` simple ones, one with many vertices, a very large one and a box."""
    rng = random.Random(seed)
    simple_polygons = [
        random_star_polygon(rng, rng.uniform(-600, 600), rng.uniform(-600, 600), 400, 7)
        for _ in range(count)
    ]
    return [
        *simple_polygons,
        random_star_polygon(rng, 0, 0, 700, 40),
        random_star_polygon(rng, 9_000, 0, 40_000, 6),
        [[box(-512, 0, 0, 256)]],
    ]


def distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    offset = complex(*point) - complex(*start)
    segment = complex(*end) - complex(*start)
    return (
        abs(offset - segment * min(max((offset / segment).real, 0), 1))
        if segment
        else abs(offset)
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(grid, "BROADCAST_EDGES", 0)


def test_known_overlap_areas(spark):
    left, right = (
        [
            scale_and_translate(case[side], east=480_000 + 50 * i)
            for i, case in enumerate(KNOWN_AREAS)
        ]
        for side in (0, 1)
    )
    pairs = overlay(
        make_indexed_layer(spark, left, "a"),
        make_indexed_layer(spark, right, "b"),
        ["a"],
        ["b"],
    ).filter("abs(shared_m2) > 1e-9")
    assert_same_rows(
        pairs, [(i, i, float(case[2])) for i, case in enumerate(KNOWN_AREAS) if case[2]]
    )


@pytest.mark.parametrize("cells", [(1024, 1024), (16, 256)])
def test_overlay_is_exact_for_any_cell_size(spark, either_join, cells):
    left = random_polygons(1)
    right = random_polygons(2)
    areas = (
        (a, b, compute_area_and_centroid([left[a], right[b]], all)[0])
        for a, b in product(range(len(left)), range(len(right)))
    )
    pairs = overlay(
        make_indexed_layer(spark, left, "a", cells[0]),
        make_indexed_layer(spark, right, "b", cells[1]),
        ["a"],
        ["b"],
    )
    assert_same_rows(
        pairs.filter("abs(shared_m2) > 1e-5"), [row for row in areas if row[2]]
    )


def test_areas_split_exactly_over_regular_grid(spark):
    left = random_polygons(3, 1)[:2]
    right = random_polygons(4, 1)[:2]
    cells = {
        (i, j): [[box(300 * i, 300 * j, 300 * i + 300, 300 * j + 300)]]
        for i, j in product(range(-4, 4), repeat=2)
    }
    left_layer = make_indexed_layer(spark, left[:1], "a", 256)
    right_layer = make_indexed_layer(spark, right[1:], "b")
    pieces = [
        (0, *cell, compute_area_and_centroid([left[0], square], all)[0])
        for cell, square in cells.items()
    ]
    pieces = [row for row in pieces if row[-1]]
    assert_same_rows(
        cut_by_grid(left_layer, ["a"], 300).filter("abs(shared_m2) > 1e-6"), pieces
    )
    intersections = [
        (
            0,
            0,
            i,
            j,
            compute_area_and_centroid([left[0], right[1], cells[i, j]], all)[0],
        )
        for _, i, j, _ in pieces
    ]
    assert any(row[-1] for row in intersections)
    assert_same_rows(
        overlay_by_cell(left_layer, right_layer, ["a"], ["b"], 300).filter(
            "abs(shared_m2) > 1e-6"
        ),
        [r for r in intersections if r[-1]],
    )


@pytest.mark.parametrize("cell_m", [16, 1024])
def test_point_join_matches_all_containing_or_touching_polygons(
    spark, either_join, cell_m
):
    rng = random.Random(6)
    polygons = [
        *random_polygons(5),
        [[ring(0, 0, 800, 800, 800, 0, 0, 800)]],
        [[box(0, 0, 500, 500)], [box(250, 250, 750, 750)]],
    ]
    rings = [vertices for polygon in polygons for part in polygon for vertices in part]
    points = {point for vertices in rings for point in vertices}
    points |= {
        ((x0 + x1) / 2, (y0 + y1) / 2)
        for vertices in rings
        for (x0, y0), (x1, y1) in pairwise(vertices)
    }
    points |= {(x, y - 3) for x, y in points} | {
        (rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(200)
    }
    expected = [
        (x, y, fid)
        for x, y in points
        for fid, polygon in enumerate(polygons)
        if holds(polygon, x, y)
    ]
    points_df = make_dataframe(
        spark, [*points, (None, 1.0), (math.nan, math.nan)], "x double, y double"
    )
    assert_same_rows(
        join_points_to_polygons(
            points_df,
            make_indexed_layer(spark, [*polygons, None, []], cell_m=cell_m),
            ["fid"],
        ),
        expected,
    )


def test_outlier_vertex_keeps_grid_cell_count_bounded(spark):
    outlier_layer = make_indexed_layer(
        spark, [[[ring(0, 0, 100, 0, 1e15, 1e15, 0, 100)]], [[box(0, 0, 100, 100)]]]
    )
    assert (
        grid.polygon_cells(outlier_layer, ["fid"]).count()
        <= (grid.MAX_CELLS_ACROSS + 1) ** 2 + 1
    )
    assert (
        join_points_to_polygons(
            make_dataframe(spark, [(50.0, 40.0)], "x double, y double"),
            outlier_layer,
            ["fid"],
        ).count()
        == 2
    )


def test_indexing_detects_heavily_duplicated_polygons(spark):
    assert grid.has_many_duplicates(
        make_indexed_layer(
            spark, [SQUARE] * grid.MANY_DUPLICATES_THRESHOLD + [None] * 99
        )
    )
    assert not grid.has_many_duplicates(
        make_indexed_layer(spark, [SQUARE] * 2 + [None] * 99)
    )


def test_join_rejects_unindexed_layer(spark):
    with pytest.raises(ValueError, match="not indexed"):
        join_points_to_polygons(
            make_dataframe(spark, [], "x double, y double"),
            make_indexed_layer(spark, [SQUARE]).drop("strips"),
            ["fid"],
        )


def test_nearest_polygon_within_max_distance(spark):
    rng = random.Random(7)
    polygons = random_polygons(8) * 2
    points = [(rng.uniform(-2500, 2500), rng.uniform(-2500, 2500)) for _ in range(150)]
    expected = []
    for point in points:
        distance, fid = min(
            (distance_to_segment(point, *edge), fid)
            for fid, (part,) in enumerate(polygons)
            for vertices in part
            for edge in pairwise(vertices)
        )
        expected += [(*point, fid, distance)] if distance <= 600 else []
    assert 0 < len(expected) < len(points)
    actual = nearest_polygon(
        make_dataframe(spark, points, "x double, y double"),
        make_indexed_layer(spark, polygons, cell_m=128),
        "fid",
        600,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("cell_m", [16, 1024])
def test_union_counts_overlapping_area_once(spark, cell_m):
    polygons = [*random_polygons(9), [[box(0, 0, 512, 256)]]]
    assert_same_rows(
        union_centroid(
            make_indexed_layer(spark, polygons + polygons[:3] * 20, cell_m=cell_m)
        ),
        [compute_area_and_centroid(polygons, any)],
    )


def test_union_of_empty_layer(spark):
    assert_same_rows(union_centroid(make_indexed_layer(spark, [])), [(0.0, None, None)])


def test_simplified_rings_are_within_tolerance_and_have_no_redundant_vertices(spark):
    rng = random.Random(10)
    polygons = [
        random_star_polygon(rng, 0, 0, radius, n_vertices)
        for radius in (10, 60, 500)
        for n_vertices in (5, 30, 400)
    ]
    polygons += [
        [[ring(0, 0, 9, 0, 0, 9)]],
        [[ring(0, 0, 0, 0, 50, 0, 100, 0, 100, 100, 100, 100)]],
    ]
    rings = explode_rings(
        make_indexed_layer(spark, polygons), "geometry", ["fid"]
    ).withColumn("kept", simplified_ring_indices("ring", 20))
    for row in rings.collect():
        points, kept_indices = [tuple(point) for point in row.ring], row.kept

        def is_within_tolerance(first: int, last: int, points: list = points) -> bool:
            return all(
                distance_to_segment(point, points[first], points[last]) <= 20
                for point in points[first:last]
            )

        assert (
            kept_indices == sorted(set(kept_indices))
            and (kept_indices[0], kept_indices[-1]) == (0, len(points) - 1)
            and len(kept_indices) >= 4
        )
        assert all(
            is_within_tolerance(first, last) for first, last in pairwise(kept_indices)
        )
        assert len(kept_indices) == 4 or not any(
            is_within_tolerance(first, last)
            for first, last in zip(kept_indices, kept_indices[2:])
        )
