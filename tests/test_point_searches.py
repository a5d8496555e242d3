"""Compare point searches and fuzzy name joins with brute force. Low thresholds force the code paths for dense data."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows
from tractweave.operators.density_clusters import density_clusters
from tractweave.operators.neighbours import nearest_neighbours
from tractweave.operators.proximity import count_within_radii, nearest_within
from tractweave.operators.similar_names import fuzzy_join_names


def make_skewed_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate a mix of coincident points, lattice points with many ties, dense clusters and sparse points."""
    rng = random.Random(seed)
    samplers = [
        lambda: (10.0, 10.0),
        lambda: (25.0 * rng.randrange(-9, 9), 25.0 * rng.randrange(12, 20)),
        lambda: (rng.gauss(0, 25), rng.gauss(0, 25)),
        lambda: (rng.gauss(rng.choice([300, 361, 425]), 3), rng.gauss(-200, 3)),
        lambda: (rng.uniform(-900, 900), rng.uniform(-900, 900)),
    ]
    return [
        (480_000 + x, 2_140_000 + y)
        for x, y in (rng.choice(samplers)() for _ in range(count))
    ]


@pytest.mark.parametrize("leaf_size", [512, 6])
def test_radius_searches_match_brute_force(spark, leaf_size):
    centres = make_skewed_points(1, 150)
    points = [
        (i % 520 if i % 7 else 0, *point)
        for i, point in enumerate(make_skewed_points(2, 600))
    ]
    expected_counts, expected_nearest = [], []
    for centre, radius in product(set(centres), (100.0, 250.0)):
        matches = [
            (distance, point_id, y)
            for point_id, x, y in points
            if (distance := math.dist(centre, (x, y))) <= radius
        ]
        if matches:
            distances, point_ids, northings = zip(*matches)
            expected_counts.append(
                (*centre, radius, len(set(point_ids)), min(northings))
            )
            expected_nearest += [(*centre, min(distances))] if radius == 250 else []
    input_dfs = make_dataframe(spark, centres, "x double, y double"), make_dataframe(
        spark, points, "id long, x double, y double"
    )
    assert_same_rows(
        count_within_radii(
            *input_dfs, "id", (100, 250), lowest_of=F.col("y"), leaf_size=leaf_size
        ),
        expected_counts,
    )
    assert_same_rows(nearest_within(*input_dfs, 250, leaf_size), expected_nearest)


@pytest.mark.parametrize("cell_limit", [64, 6])
def test_nearest_neighbours_match_brute_force_at_any_distance(
    spark, many_partitions, cell_limit
):
    points = [
        (f"p{i}", "hot" if i % 2 else f"g{i % 11}", *point)
        for i, point in enumerate(make_skewed_points(3, 500))
    ]
    points += [("far", "hot", 200_000.0, 9_000_000.0), ("alone", "one", 5.0, 5.0)]
    points += [("west", "two", 170_000.0, 0.0), ("east", "two", 830_000.0, 9_000_000.0)]
    expected = []
    for point_id, group, *coords in points:
        candidates = [
            (math.dist(coords, other_coords), other_id)
            for other_id, other_group, *other_coords in points
            if other_group == group and other_id != point_id
        ]
        nearest = sorted(
            candidates, key=lambda candidate: (round(candidate[0], 3), candidate[1])
        )[:3]
        expected += [
            (point_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(nearest, 1)
        ]
    points_df = make_dataframe(
        spark, points, "id string, kind string, x double, y double"
    )
    assert_same_rows(
        nearest_neighbours(points_df, "id", "kind", 3, cell_limit), expected
    )


@pytest.mark.parametrize("crowd_size", [1000, 5])
def test_density_clusters_match_brute_force_dbscan(spark, crowd_size):
    points = dict(
        enumerate(
            make_skewed_points(4, 500)
            + [(470_000.0 + 20 * step, 2_140_000.0) for step in range(120)]
        )
    )
    neighbours = {
        a: [b for b in points if math.dist(points[a], points[b]) <= 50] for a in points
    }
    core_ids = {a for a in points if len(neighbours[a]) >= 5}
    cluster_by_point = {}
    for seed in sorted(core_ids):
        stack = [seed]
        while stack:
            point_id = stack.pop()
            if point_id not in cluster_by_point:
                cluster_by_point[point_id] = seed
                stack += neighbours[point_id] if point_id in core_ids else []
    roles = {
        a: "core" if a in core_ids else "border" if a in cluster_by_point else "noise"
        for a in points
    }
    assert len(set(roles.values())) == 3
    points_df = make_dataframe(
        spark,
        [(point_id, *point) for point_id, point in points.items()],
        "id long, x double, y double",
    )
    assert_same_rows(
        density_clusters(points_df, "id", 50, 5, crowd_size),
        [(a, roles[a], cluster_by_point.get(a)) for a in points],
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                    previous_row[j] + (char_a != char_b),
                )
            )
    return row[-1]


@pytest.mark.parametrize("block_size", [1000, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, block_size):
    rng = random.Random(5)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", "A", "Ñ"])
                + name[position + rng.randrange(2) :]
            )
        return name

    base_names = [
        "".join(rng.choices("ABÑ ", k=length))
        for length in (0, 1, 2, 3, 5, 9, 10, 11, 23, 64)
    ]
    left, right = (
        {(1, add_typos(base_name)) for base_name in base_names * 14} | {(2, "AB")}
        for _ in range(2)
    )
    pairs = (
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in product(left, right)
        if block == other_block
    )
    matches_df = fuzzy_join_names(
        make_dataframe(spark, list(left), "block int, name string"),
        make_dataframe(spark, list(right), "block int, other_name string"),
        ["block"],
        block_size,
    )
    assert_same_rows(matches_df, [pair for pair in pairs if pair[-1] <= 2])


@pytest.mark.parametrize("scan_size", [1000, 10])
def test_fuzzy_join_returns_all_matching_rows_for_any_block_size(spark, scan_size):
    rng = random.Random(6)

    def make_name_rows(block: int, count: int) -> list[tuple[int, str]]:
        suffixes = (
            "".join(rng.choices("AÑ?\n\U0001f32e", k=rng.randrange(6)))
            for _ in range(count)
        )
        return [
            (block, rng.choice(["", "TAQUERIA LA "]) + suffix) for suffix in suffixes
        ]

    left, right = (
        make_name_rows(1, 3) + make_name_rows(2, 10) + make_name_rows(3, 120)
        for _ in range(2)
    )
    right += 600 * [(3, "TAQUERIA LA AAAA")]
    distances = {
        (a, b): edit_distance(a[1], b[1])
        for a, b in product(set(left), set(right))
        if a[0] == b[0]
    }
    input_dfs = make_dataframe(spark, left, "block int, name string"), make_dataframe(
        spark, right, "block int, other_name string"
    )
    expected = [
        (*a, b[1], distances[a, b])
        for a, b in product(left, right)
        if distances.get((a, b), 3) <= 2
    ]
    assert_same_rows(fuzzy_join_names(*input_dfs, ["block"], 3, scan_size), expected)
