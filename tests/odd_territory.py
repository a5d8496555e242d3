"""Synthetic test data for a small territory with a high proportion of edge-case rows."""

import math
import random
from datetime import date, datetime, timedelta

from tests.builders import DEGREES, METRES, TABLE_SCHEMAS, box, file_rows, ring
from tractweave.settings import HIGH_IMPACT_CATEGORIES

GRID_SIZE = 5
RELEASES = (
    "denue_09_2010_csv.zip",
    "denue_inegi_09.zip",
    "denue_09_1118_csv.zip",
    "old/denue_09_202305_csv(2).zip",
    "denue_09_csv.zip",
    "denue_09_csv (1).zip",
    "denue_09_1114_csv.zip",
)


def grid_corner(column: int, row: int) -> tuple[float, float]:
    """Return the (lon, lat) of a zone grid corner, with deterministic jitter."""
    rng = random.Random(100 * column + row)
    return -99.2 + 0.004 * column + rng.uniform(
        -1e-3, 1e-3
    ), 19.4 + 0.004 * row + rng.uniform(-1e-3, 1e-3)


def _cell_ring(column: int, row: int) -> list:
    return ring(
        *grid_corner(column, row),
        *grid_corner(column + 1, row),
        *grid_corner(column + 1, row + 1),
        *grid_corner(column, row + 1),
    )


def _random_location(rng: random.Random) -> tuple[float, float]:
    """Sample a skewed (lon, lat): a third of points share one hotspot, and many others are near it or on grid corners."""
    draw = rng.random()
    if draw < 0.33:
        return -99.1941, 19.4061
    if draw < 0.5:
        return round(rng.gauss(-99.1941, 5e-4), 6), round(rng.gauss(19.4061, 5e-4), 6)
    if draw < 0.56:
        return grid_corner(rng.randrange(GRID_SIZE), rng.randrange(GRID_SIZE))
    return round(rng.uniform(-99.215, -99.175), 6), round(
        rng.uniform(19.395, 19.425), 6
    )


def _invalid_geometries() -> list[tuple]:
    west, south = grid_corner(1, 1)
    square = box(west, south, west + 0.003, south + 0.003)
    return [
        (DEGREES, None),
        (DEGREES, []),
        (DEGREES, [[]]),
        (DEGREES, [None]),
        (DEGREES, [[square, []]]),
        (DEGREES, [[square[:-1]]]),
        (DEGREES, [[[square[0], None, *square[2:]]]]),
        (DEGREES, [[[square[0], (math.nan, south), *square[2:]]]]),
        (
            DEGREES,
            [[[square[0], square[2], square[1], (west, south + 0.004), square[0]]]],
        ),
        (None, [[square]]),
        ("EPSG:3857", [[square]]),
    ]


def _make_zone_rows() -> list[tuple]:
    rows = [
        (
            "9" if row % 2 else "09",
            str(1 + column // 3),
            "1",
            f"{column % 3}{row}A",
            DEGREES,
            [[_cell_ring(column, row)]],
        )
        for column in range(GRID_SIZE)
        for row in range(GRID_SIZE)
    ]
    rows += [
        rows[3],
        rows[3],
        (*rows[1][:4], *rows[20][4:]),
        (None, "1", "1", "77", DEGREES, [[_cell_ring(GRID_SIZE, 0)]]),
        ("09", "1", "1", None, DEGREES, [[_cell_ring(GRID_SIZE, 1)]]),
    ]
    rows.append(
        (
            "09",
            "7",
            "1",
            "12345",
            METRES,
            [[box(481_500, 2_100_000, 560_000, 2_190_000)]],
        )
    )
    rows += [
        ("09", "1", "1", "01A", *crs_and_geom) for crs_and_geom in _invalid_geometries()
    ]
    return [(100 - i, *row) for i, row in enumerate(rows)]


def _make_unit_rows() -> list[tuple]:
    rows = [
        (
            f"U-{column}{row}",
            f'Peña "{column}"',
            METRES,
            [[box(x, y, x + 700, y + 650)[:: 1 if column % 2 else -1]]],
        )
        for column, x in enumerate(range(478_900, 481_000, 650))
        for row, y in enumerate(range(2_145_100, 2_147_000, 650))
    ]
    rows += [
        rows[0],
        (None, "No key", *rows[1][2:]),
        ("U-00", None, DEGREES, [[_cell_ring(4, 4)]]),
        ("U-ñ", "Two zones", DEGREES, [[_cell_ring(1, 1)], [_cell_ring(3, 1)]]),
        (
            "U-9",
            "Vast",
            METRES,
            [
                [
                    box(440_000, 2_110_000, 520_000, 2_180_000),
                    box(479_300, 2_145_500, 480_200, 2_146_300),
                ]
            ],
        ),
        ("U-8", "Far", METRES, [[box(300_000, 2_000_000, 300_400, 2_000_400)]]),
    ]
    rows += [
        ("U-11", "Broken", *crs_and_geom) for crs_and_geom in _invalid_geometries()
    ]
    return [
        (500 - i, key, name, "District", crs, geom)
        for i, (key, name, crs, geom) in enumerate(rows)
    ]


def _make_census_rows(rng: random.Random) -> list[tuple]:
    def to_noisy_string(value: object) -> str | None:
        dirty_values = [
            "*",
            "N/D",
            "",
            None,
            " 12 ",
            "1e2",
            "1d",
            "1,200",
            "NaN",
            "+7",
            ".5",
        ]
        return rng.choice(dirty_values) if rng.random() < 0.2 else str(value)

    rows = []
    for i, zone in enumerate(
        [*_make_zone_rows()[1:29], (0, "09", "8", "1", "1"), (0, "09", "1", "1", "0")]
    ):
        for block in ("0", "000", "", "1", "002", "3", None, "0000"):
            schooling = "*" if i < 14 else to_noisy_string(round(rng.uniform(6, 15), 2))
            counts = [
                to_noisy_string(rng.randrange(upper_bound))
                for upper_bound in (400, 150, 90)
            ]
            rows.append(
                (
                    *zone[1:4],
                    "Cañada",
                    zone[4],
                    block,
                    counts[0],
                    schooling,
                    *counts[1:],
                )
            )
    return rows + rows[:20] + [(None,) * 10]


def _make_business_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(260):
        location = _random_location(rng)
        activity_code = rng.choice(["461110", "461110", "722511", "812110", "4", None])
        name = rng.choice(
            [
                "CAFÉ LUNA",
                "cafe  luna ",
                "CAFE LUNAS",
                "CAFE DUNAS",
                "SIN NOMBRE",
                f"TALLER {i}",
                "",
                None,
            ]
        )
        for release in rng.sample(RELEASES, rng.randrange(1, len(RELEASES) + 1)):
            location = _random_location(rng) if rng.random() < 0.15 else location
            lon, lat = map(repr, location)
            if rng.random() < 0.1:
                lon, lat = rng.choice(
                    [
                        ("0", "0.0"),
                        (lat, lon),
                        (None, lat),
                        ("inf", lat),
                        ("n/d", lat),
                        (f" {lon}", "0"),
                    ]
                )
            business_id = None if "2010" in release or rng.random() < 0.05 else str(i)
            size_band = rng.choice(
                [
                    "1",
                    "1",
                    "1",
                    "0 A 5 PERSONAS",
                    "251 y MÁS personas",
                    "13",
                    "1 ",
                    "1.0",
                    None,
                ]
            )
            zone_code = rng.choice(["11A", "11A", "011A", "11A", "12.0", "", None])
            rows.append(
                (
                    release,
                    business_id,
                    name,
                    activity_code,
                    size_band,
                    lat,
                    lon,
                    rng.choice(["01000", "", None]),
                    zone_code,
                    None,
                )
            )
    # The latest release has no valid records, so the previous release should be used instead.
    return (
        rows
        + rows[:40]
        + [
            (
                "denue_09_0127_csv.zip",
                "1",
                "LOST",
                "461110",
                "1",
                "0",
                "0",
                None,
                "1",
                None,
            )
        ]
    )


def _make_crime_report_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(900):
        occurred_at = datetime(2023, 1, 2) + timedelta(hours=24 * rng.randrange(730))
        for _ in range(rng.choice([1, 1, 2, 3])):
            lon, lat = _random_location(rng)
            if rng.random() < 0.1:
                lon, lat = rng.choice(
                    [
                        (None, None),
                        (lon, math.nan),
                        (math.inf, lat),
                        (0.0, 0.0),
                        (lat, lon),
                    ]
                )
            category = rng.choice(
                [*HIGH_IMPACT_CATEGORIES[:5], "violación", "HURTO MENOR", None]
            )
            received_at = occurred_at + timedelta(
                days=rng.choice([0, 0, 7, 28, 365, -3])
            )
            rows.append(
                (
                    7 if i % 3 == 0 else i,
                    rng.choice([occurred_at] * 9 + [None]),
                    received_at,
                    category,
                    None,
                    lat,
                    lon,
                )
            )
    return rows + rows[:50]


def _make_price_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(500):
        price_date = rng.choice(
            [
                None,
                date(2025, 5, 1),
                date(2009, 1, 1),
                *(date(2023, 1, 1) + timedelta(rng.randrange(900)) for _ in range(17)),
            ]
        )
        area, price = (
            (
                rng.choice([None, 0.0, -5.0, math.nan, math.inf])
                if rng.random() < 0.1
                else float(rng.randrange(upper_bound // 5, upper_bound))
            )
            for upper_bound in (200, 4_000_000)
        )
        rows.append(
            (
                i,
                price_date,
                rng.choice(["casa", "local", None]),
                area,
                price,
                *_random_location(rng)[::-1],
            )
        )
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    return dict.fromkeys(TABLE_SCHEMAS, []) | {
        "zone_polygons": _make_zone_rows(),
        "unit_polygons": _make_unit_rows(),
        "census_blocks": _make_census_rows(rng),
        "business_records": _make_business_rows(rng),
        "crime_reports": _make_crime_report_rows(rng),
        "property_prices": _make_price_rows(rng),
        "business_archives": file_rows(
            dict.fromkeys([*RELEASES, "Denue_2010.zip", "denue_2010/x.zip"], b"")
        ),
    }


def with_duplicate_polygons(
    tables: dict[str, list[tuple]], num_copies: int
) -> dict[str, list[tuple]]:
    """Return the tables with the hotspot zone and unit polygons duplicated under several keys."""
    zones = tables["zone_polygons"]
    units = tables["unit_polygons"]
    return tables | {
        "zone_polygons": zones
        + [(i, *zones[i % 3 * 6][1:5], *zones[6][5:]) for i in range(num_copies)],
        "unit_polygons": units
        + [(i, *units[i % 3][1:4], *units[1][4:]) for i in range(num_copies)],
    }
