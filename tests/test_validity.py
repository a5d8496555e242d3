import math
import random
from collections import Counter

from tests.builders import (
    METRES,
    append_rows,
    box,
    make_dataframe,
    scale_and_translate,
    ring,
)
from tests.comparison import assert_matches_sql
from tractweave.functions.polygons import POLYGON_TYPE
from tractweave.jobs.geometry import geometry_validity
from tractweave.operators.layers import with_validity_status
from tractweave.settings import DEFAULT_SETTINGS

SHELL = box(0, 0, 10, 10)
CASES = {
    "empty": {"null": None, "no pieces": []},
    "malformed": {
        "no rings": [[]],
        "no points": [[[]]],
        "open ring": [[SHELL[:-1]]],
        "infinite point": [[ring(0, 0, math.inf, 0, 1, 1)]],
        "two distinct points": [[ring(0, 0, 5, 5, 0, 0, 5, 5)]],
        "one distinct point": [[SHELL, ring(1, 1, 1, 1, 1, 1)]],
    },
    "self_intersection": {
        "bow tie": [[ring(0, 0, 10, 10, 10, 0, 0, 10)]],
        "spike": [[ring(0, 0, 10, 0, 15, 5, 10, 0, 10, 10)]],
        "flat triangle": [[ring(0, 0, 5, 0, 10, 0)]],
        "upright flat triangle": [[ring(0, 0, 0, 5, 0, 10)]],
        "vertex on its own edge": [[ring(0, 0, 10, 0, 10, 10, 5, 0, 0, 10)]],
        "vertex visited twice": [[ring(0, 0, 5, 5, 10, 0, 10, 10, 5, 5, 0, 10)]],
        "bow tie hole outside": [[SHELL, ring(20, 20, 24, 24, 24, 20, 20, 24)]],
    },
    "bad_topology": {
        "hole outside": [[SHELL, box(20, 20, 22, 22)]],
        "hole around the shell": [[box(2, 2, 4, 4), SHELL]],
        "hole crossing the shell": [[SHELL, box(8, 4, 12, 6)]],
        "hole crossing at vertices": [[SHELL, ring(8, 5, 10, 4, 12, 5, 10, 6)]],
        "hole along the shell": [[SHELL, box(0, 4, 3, 6)]],
        "hole in a hole": [[SHELL, box(1, 1, 9, 9), box(3, 3, 5, 5)]],
        "hole across the interior": [[SHELL, ring(0, 5, 5, 4, 10, 5, 5, 6)]],
        "chain of holes across the interior": [
            [SHELL, ring(0, 5, 5, 5, 2, 7), ring(5, 5, 10, 5, 8, 7)]
        ],
        "hole in the other piece": [[SHELL, box(22, 2, 24, 4)], [box(20, 0, 30, 10)]],
        "piece in a piece": [[SHELL], [box(2, 2, 4, 4)]],
        "piece touching from inside": [[SHELL], [ring(0, 5, 4, 4, 4, 6)]],
        "pieces crossing at vertices": [[SHELL], [ring(10, 4, 12, 5, 10, 6, 8, 5)]],
        "pieces sharing an edge": [[SHELL], [box(10, 0, 20, 10)]],
        "the same piece twice": [[SHELL], [SHELL]],
    },
    "valid": {
        "square": [[SHELL]],
        "repeated and in-line points": [
            [ring(0, 0, 0, 0, 5, 0, 10, 0, 10, 10, 10, 10)]
        ],
        "hole touching the shell": [[SHELL, ring(0, 5, 4, 4, 4, 6)]],
        "three holes touching in one point": [
            [
                SHELL,
                ring(5, 5, 2, 4, 2, 6),
                ring(5, 5, 8, 4, 8, 6),
                ring(5, 5, 4, 8, 6, 8),
            ]
        ],
        "pieces touching at a corner": [[SHELL], [box(10, 10, 20, 20)]],
        "pieces touching twice": [[SHELL], [ring(10, 0, 20, 5, 10, 10, 15, 5)]],
        "island with a pond in a lake": [
            [SHELL, box(1, 1, 9, 9)],
            [box(3, 3, 7, 7), box(4, 4, 5, 5)],
        ],
        "island touching all shores": [
            [SHELL, box(2, 2, 8, 8)],
            [ring(2, 5, 5, 2, 8, 5, 5, 8)],
        ],
    },
}


def get_validity_verdicts(spark, polygons: dict) -> dict:
    rows = [(name, METRES, polygon) for name, polygon in polygons.items()]
    polygons_df = make_dataframe(
        spark, rows, f"name string, crs string, geom {POLYGON_TYPE}"
    )
    return dict(
        with_validity_status(polygons_df, DEFAULT_SETTINGS.utm)
        .select("name", "verdict")
        .collect()
    )


def test_validity_rules_hold_for_both_ring_orientations(spark):
    polygons = {
        name: polygon for cases in CASES.values() for name, polygon in cases.items()
    }
    expected = {name: verdict for verdict, cases in CASES.items() for name in cases}
    reversed_polygons = {
        name: polygon
        and scale_and_translate([[r[::-1] for r in part] for part in polygon])
        for name, polygon in polygons.items()
    }
    assert get_validity_verdicts(spark, polygons) == expected
    assert get_validity_verdicts(spark, reversed_polygons) == expected


def test_vertex_one_ulp_from_edge_is_not_a_self_intersection(spark):
    def make_notched_polygon(tip_y: float) -> list:
        return [[ring(0.5, 0.5, 24, 24, 12, 30, 12, tip_y, 0, 20)]]

    verdicts = get_validity_verdicts(
        spark,
        {
            "touch": make_notched_polygon(12.0),
            "miss": make_notched_polygon(math.nextafter(12.0, 13.0)),
        },
    )
    assert verdicts == {"touch": "self_intersection", "miss": "valid"}


def test_random_lattice_polygons_match_brute_force_reference(spark, tmp_path):
    rng = random.Random(5)

    def make_random_ring(n_points: int, extent: int) -> list:
        x = rng.randrange(7 - extent)
        y = rng.randrange(7 - extent)
        return ring(
            *(
                offset + rng.randrange(extent + 1)
                for _ in range(n_points)
                for offset in (x, y)
            )
        )

    polygons = [[[make_random_ring(rng.randrange(3, 7), 4)]] for _ in range(1500)]
    polygons += [
        [
            [
                box(0, 0, 6, 6),
                *(make_random_ring(3, 3) for _ in range(rng.randrange(1, 4))),
            ]
        ]
        for _ in range(3000)
    ]
    polygons += [
        [[make_random_ring(3, 5)], [make_random_ring(3, 3)]] for _ in range(2000)
    ]
    polygons += [
        [[box(-1, -1, 7, 7), make_random_ring(4, 6)], [make_random_ring(3, 1)]]
        for _ in range(2000)
    ]
    unit_rows = [
        (fid, None, None, None, METRES, polygon) for fid, polygon in enumerate(polygons)
    ]
    data_dir = append_rows(tmp_path, zone_polygons=[], unit_polygons=unit_rows)

    verdicts_df = geometry_validity(spark, data_dir)
    assert_matches_sql(verdicts_df, "geometry_validity", data_dir)
    assert min(Counter(row.verdict for row in verdicts_df.collect()).values()) > 500
