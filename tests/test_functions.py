import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tractweave.functions import numbers, text
from tractweave.functions.projection import (
    UtmZone,
    reproject_points,
    reproject_polygon,
    project_points_to_utm,
)
from tractweave.functions.snapshots import with_snapshot
from tractweave.settings import DEFAULT_SETTINGS, STAFF_BANDS, Settings


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    rows = (
        make_dataframe(spark, [(value,) for value in cases], f"value {data_type}")
        .select(column_fn(F.col("value")))
        .collect()
    )
    assert [row[0] for row in rows] == list(cases.values())


def test_parse_number_accepts_only_decimal_literals_and_infinities(spark):
    valid_cases = {
        " 12 ": 12.0,
        "1e3": 1000.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "inf": math.inf,
        "-inf": -math.inf,
    }
    invalid_inputs = [
        "*",
        "N/D",
        "1d",
        "1f",
        "NaN",
        "1,200",
        "",
        "0x1p3",
        "1e",
        "12\n",
        "\t12",
        "-Infinity",
        "١٢",
        None,
    ]
    assert_column_results(
        spark,
        lambda _: numbers.parse_number("value"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_value_kind_infers_type_from_string(spark):
    cases = {
        None: "null",
        " -3 ": "integer",
        "9" * 40: "integer",
        "12.0": "decimal",
        "1e2": "decimal",
    }
    assert_column_results(
        spark,
        numbers.value_kind,
        cases | dict.fromkeys(["", "inf", "NaN", "1,200"], "text"),
    )


def test_rounding_is_half_even_on_the_scaled_double(spark):
    cases = {
        1.015: 1.01,
        0.125: 0.12,
        2.345: 2.35,
        2.675: 2.68,
        8.345: 8.35,
        None: None,
    }
    assert_column_results(
        spark, lambda value: numbers.round_half_even(value, 2), cases, "double"
    )


def test_codes_are_zero_padded_but_never_truncated(spark):
    assert_column_results(
        spark,
        text.normalize_code,
        {"12.0": "0012", "045A": "045A", "1A": "001A", "12345": "12345", None: None},
    )
    codes_df = make_dataframe(
        spark,
        [("9", "2", "1", "10"), ("9", None, "1", "10")],
        "a string, b string, c string, d string",
    )
    assert [row[0] for row in codes_df.select(text.geo_key(*"abcd")).collect()] == [
        "0900200010010",
        None,
    ]


def test_recode_lowercases_but_does_not_trim(spark):
    cases = {
        "1": "0-5",
        "0 A 5 PERSONAS": "0-5",
        "251 Y MÁS PERSONAS": "251 y más",
        "1.0": None,
        "1 ": None,
    }
    assert_column_results(spark, lambda value: text.recode(value, STAFF_BANDS), cases)
    assert_column_results(spark, lambda value: text.recode(value, {}), {"1": None})


def test_fold_name_normalizes_case_whitespace_and_unicode(spark):
    decomposed = "Cafe\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\n ñu "
    assert_column_results(
        spark,
        text.fold_name,
        {"CAFÉ ÑU": "CAFE NU", decomposed: "CAFE NU", "": "", None: None},
    )


def test_match_headers_returns_first_match():
    aliases = {"postal": ["cod_postal", "codigo postal"], "id": ["id"]}
    assert text.match_headers(["x", " CÓDIGO Postal ", "cod_postal"], aliases) == {
        "postal": 1,
        "id": None,
    }


def test_snapshot_date_is_parsed_from_file_name_by_first_matching_rule(spark):
    cases = {
        "2019/denue_09_csv (1).zip": (datetime(2025, 5, 1), "exception"),
        "denue_09_25022015_csv.zip": (datetime(2015, 2, 1), "exception"),
        "denue_09_1124_csv.zip": (datetime(2024, 11, 1), "month_year"),
        "denue_09_052023_csv.zip": (datetime(2020, 5, 1), "month_year"),
        "denue_09_202305_csv(2).zip": (datetime(2023, 1, 1), "year"),
        "denue_09_1114_csv.zip": (None, "none"),
        "denue_09_2026_2020.zip": (None, "none"),
        "denue_09 (2020).zip": (None, "none"),
        "denue_09_csv (1) (1).zip": (None, "none"),
    }
    snapshots_df = with_snapshot(
        make_dataframe(spark, [(name,) for name in cases], "path string"),
        "path",
        DEFAULT_SETTINGS,
    )
    assert {
        row.path: (row.snapshot, row.dated_by) for row in snapshots_df.collect()
    } == cases


@pytest.mark.parametrize(
    ("crs", "lon", "lat", "x", "y"),
    [
        ("EPSG:32614", -99.0, 0.0, 500000.0, 0.0),
        ("EPSG:32614", -99.1332, 19.4326, 486017.331, 2148700.220),
        ("EPSG:32615", -92.9, 19.6, 510486.696, 2167221.367),
        ("EPSG:32714", -99.0, -19.0, 500000.0, 10_000_000 - 2100827.452),
    ],
)
def test_projection_matches_known_coordinates_and_round_trips(
    spark, crs, lon, lat, x, y
):
    projected_df = project_points_to_utm(
        make_dataframe(spark, [(lon, lat)], "longitud double, latitud double"),
        UtmZone(crs),
    )
    point = reproject_points(
        projected_df, UtmZone(crs).to_degrees(), ("x", "y"), ("lon", "lat")
    ).first()
    assert (point.x, point.y) == pytest.approx((x, y), abs=1e-3)
    assert (point.lon, point.lat) == pytest.approx((lon, lat), abs=1e-10)


def test_point_and_vertex_projections_are_bit_identical(spark):
    coordinates_df = spark.range(2000).selectExpr(
        "-102 + id * 0.003D AS longitud", "id * 0.0417D AS latitud"
    )
    points_df = project_points_to_utm(coordinates_df, DEFAULT_SETTINGS.utm).selectExpr(
        "*", "array(array(array(struct(longitud AS x, latitud AS y)))) AS g"
    )
    vertex = reproject_polygon("g", DEFAULT_SETTINGS.utm.to_metres())[0][0][0]
    assert points_df.filter(vertex == F.struct("x", "y")).count() == 2000


@pytest.mark.parametrize(
    "wrong",
    [{"crs": "EPSG:3857"}, {"epsilon": "1e-6"}, {"epsilon": 0}, {"business_key": "id"}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_settings_round_trip_through_json():
    custom_settings = Settings.from_json(
        '{"crs": "EPSG:32613", "high_impact_categories": ["A"]}'
    )
    assert (
        Settings.from_json(custom_settings.to_json()).to_json()
        == custom_settings.to_json()
        != DEFAULT_SETTINGS.to_json()
    )
