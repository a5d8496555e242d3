"""Compare tiled smoothing with a pure-Python reference implementation and check its shuffle cost."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_stage_metrics
from tractweave.operators import smoothing

PIECES_SCHEMA = (
    "zone bigint, people double, cell_x bigint, cell_y bigint, shared_m2 double"
)


def make_zone_grid(zones_per_side: int) -> list[tuple]:
    """Return pieces for a grid of 4x4-cell zones around the origin, with adjacent zones sharing border cells."""
    rng, pieces = random.Random(1), []
    for zone, (column, row) in enumerate(product(range(zones_per_side), repeat=2)):
        population = rng.uniform(10, 5000)
        cells = product(
            range(3 * column - 7, 3 * column - 3), range(3 * row - 7, 3 * row - 3)
        )
        pieces += [(zone, population, x, y, rng.uniform(1, 100)) for x, y in cells]
    return pieces


def reference_smoothing(pieces: list[tuple], tolerance: float) -> list[tuple]:
    def weighted_sum_by_zone(values) -> Counter:
        sums = Counter()
        for (zone, *_, area), value in zip(pieces, values):
            sums[zone] += value * area
        return sums

    def rescale_to_zone_totals(raw_densities: list[float]) -> list[float]:
        weights = weighted_sum_by_zone(raw_densities)
        return [
            (
                density * population / weights[zone]
                if population is not None and weights[zone]
                else 0.0
            )
            for (zone, population, *_), density in zip(pieces, raw_densities)
        ]

    densities = rescale_to_zone_totals([1.0] * len(pieces))
    while True:
        mass_sums, area_sums = Counter(), Counter()
        for (*_, x, y, area), density in zip(pieces, densities):
            for cell in ((x, y), (x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                mass_sums[cell] += abs(density) * area
                area_sums[cell] += area
        previous, densities = densities, rescale_to_zone_totals(
            [mass_sums[x, y] / area_sums[x, y] for *_, x, y, _ in pieces]
        )
        moved_mass, total_mass = weighted_sum_by_zone(
            abs(a - b) / 2 for a, b in zip(densities, previous)
        ), weighted_sum_by_zone(map(abs, densities))
        if not any(
            total_mass[zone] and moved_mass[zone] / total_mass[zone] >= tolerance
            for zone in total_mass
        ):
            return [(*piece, density) for piece, density in zip(pieces, densities)]


@pytest.mark.parametrize("tile_cells, pieces_per_tile", [(4, 1000), (1000, 40)])
def test_tiled_smoothing_matches_reference(
    spark, monkeypatch, tile_cells, pieces_per_tile
):
    monkeypatch.setattr(smoothing, "PIECES_PER_TILE", pieces_per_tile)
    edge_case_totals = {3: None, 7: 0.0, 12: -300.0}
    pieces = [
        (zone, edge_case_totals.get(zone, population), *rest)
        for zone, population, *rest in make_zone_grid(5)
    ]
    noncontiguous_zone = [
        (90, 700.0, x, y, 50.0) for x, y in ((-7, -7), (8, 8), (8, 8), (2**40, 0))
    ]
    isolated_zones = [
        (91, 0.0, 50, 50, 1.0),
        (92, math.inf, 63, 0, 1.0),
        (93, 5.0, 64, 0, 1.0),
        (94, None, 65, 0, 1.0),
    ]
    pieces += noncontiguous_zone + isolated_zones
    actual = smoothing.smooth_density(
        make_dataframe(spark, pieces, PIECES_SCHEMA),
        "zone",
        "people",
        0.005,
        100,
        tile_cells,
    )
    assert_same_rows(actual, reference_smoothing(pieces, 0.005))


def test_empty_input_returns_no_rows(spark):
    assert (
        smoothing.smooth_density(
            make_dataframe(spark, [], PIECES_SCHEMA), "zone", "people", 0.01, 1
        ).collect()
        == []
    )


def test_extra_iterations_do_not_reshuffle_surface(spark):
    pieces_df = make_dataframe(spark, make_zone_grid(30), PIECES_SCHEMA)

    def measure_shuffle_bytes(tolerance: float) -> int:
        def run():
            smoothing.smooth_density(
                pieces_df, "zone", "people", tolerance, 100
            ).collect()

        return sum(collect_stage_metrics(spark, "shuffleWriteBytes", run))

    assert measure_shuffle_bytes(0.005) < 1.5 * measure_shuffle_bytes(1.0)
