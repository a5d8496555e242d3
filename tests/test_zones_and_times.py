"""Tests for reprojection between UTM zones and for profiling date and timestamp columns."""

from datetime import date, datetime

import numpy as np
import pytest

from tests.builders import DEGREES, append_rows, box, make_dataframe
from tests.comparison import assert_same_rows
from tractweave.jobs import geometry, profiles
from tractweave.operators.layers import layer_utm
from tractweave.operators.profiling import profile_time_columns


def run_utm_conversion(spark, work_dir, polygons, target_crs):
    unit_rows = [
        (fid, None, None, None, *polygon) for fid, polygon in enumerate(polygons)
    ]
    data_dir = append_rows(work_dir, unit_polygons=unit_rows, zone_polygons=[])
    geometry.convert_layers_between_utm_zones(
        spark, data_dir, str(work_dir), target_crs
    )
    converted_df = spark.read.parquet(str(work_dir / "converted_layers"))
    assert layer_utm(converted_df).crs == target_crs
    return converted_df.orderBy("fid").collect()


def test_reprojects_each_row_from_its_source_crs(spark, tmp_path):
    square = [[box(486_017.331, 2_148_700.220, 487_000, 2_149_000)]]
    valid_inputs = [(f"EPSG:{code}", square) for code in (32614, 32615, 32715)] + [
        (DEGREES, [[box(-93, 0, -92, 1)]])
    ]
    invalid_inputs = [
        ("EPSG:32661", square),
        ("EPSG:32614\n", square),
        (None, square),
        ("EPSG:32614", [[square[0][0][:4]]]),
    ]
    rows = run_utm_conversion(
        spark, tmp_path, valid_inputs + invalid_inputs, "EPSG:32615"
    )
    expected_corners = [
        (-144_797.663, 2_160_207.539),
        square[0][0][0],
        (486_017.331, -7_851_299.780),
        (500_000, 0),
    ]
    assert np.array([row.geometry[0][0][0] for row in rows[:4]]) == pytest.approx(
        np.array(expected_corners), abs=1e-3
    )
    assert rows[1].geometry == square
    assert [(row.source_crs, row.area_m2, row.min_x) for row in rows[4:]] == [
        (crs, None, None) for crs, _ in invalid_inputs
    ]


@pytest.mark.parametrize(
    ("home", "away"),
    [
        ("EPSG:32614", "EPSG:32618"),
        ("EPSG:32760", "EPSG:32701"),
        ("EPSG:32733", "EPSG:32632"),
    ],
)
def test_round_trip_error_is_within_one_millimetre(spark, tmp_path, home, away):
    polygon = [[box(300_000, 1_500_000, 700_000, 8_800_000)]]
    [converted_row] = run_utm_conversion(
        spark, tmp_path / "there", [(home, polygon)], away
    )
    [round_trip_row] = run_utm_conversion(
        spark, tmp_path / "back", [(away, converted_row.geometry)], home
    )
    assert np.array(round_trip_row.geometry) == pytest.approx(
        np.array(polygon), abs=1e-3, rel=0
    )


def test_time_profile_is_exact_with_mean_and_quartiles_floored_to_seconds(spark):
    # The first timestamp falls in a daylight saving time gap in the session time zone.
    dst_gap_ts = datetime(2021, 4, 4, 2, 30)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 58, 500_000)
    rows = [
        (dst_gap_ts, date(2020, 1, 1), pre_epoch_ts, None),
        (dst_gap_ts, date(2020, 1, 2), None, None),
        (max_ts, None, None, None),
    ]
    df = make_dataframe(spark, rows, "a timestamp_ntz, b date, c timestamp_ntz, d date")

    def interpolate_to_max(divisor: int) -> datetime:
        return (dst_gap_ts + (max_ts - dst_gap_ts) // divisor).replace(microsecond=0)

    date_stats = [datetime(2020, 1, 1, hour) for hour in (12, 0, 6, 12, 18)]
    floored_ts = pre_epoch_ts.replace(microsecond=0)
    expected = [
        (
            "a",
            3,
            3,
            0,
            2,
            interpolate_to_max(3),
            dst_gap_ts,
            dst_gap_ts,
            dst_gap_ts,
            interpolate_to_max(2),
            max_ts,
        ),
        ("b", 3, 2, 1, 2, *date_stats, datetime(2020, 1, 2)),
        (
            "c",
            3,
            1,
            2,
            1,
            floored_ts,
            pre_epoch_ts,
            floored_ts,
            floored_ts,
            floored_ts,
            pre_epoch_ts,
        ),
        ("d", 3, 0, 3, 0, *6 * [None]),
    ]
    assert_same_rows(profile_time_columns(df, "abcd"), expected)
    assert_same_rows(
        profile_time_columns(df.limit(0), "a"), [("a", 0, 0, 0, 0, *6 * [None])]
    )


def test_date_column_profile_covers_all_four_time_columns(spark, data_root):
    rows = profiles.date_column_profile(spark, str(data_root / "sf0.001")).collect()
    assert sorted(row.column_name for row in rows) == [
        "fecha_hecho",
        "observed_on",
        "received_at",
        "snapshot",
    ]
    assert all(
        list(row[-5:]) == sorted(row[-5:])
        and row.n_total == row.n_null + row.n_non_null
        for row in rows
    )
