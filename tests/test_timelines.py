"""Test the business, crime and price time-series jobs on synthetic rows with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.builders import DEGREES, append_rows, box
from tests.comparison import assert_same_rows
from tractweave.jobs import businesses, crime, prices, streams
from tractweave.operators import grid

WEST = (19.005, -99.005)
EAST = (19.005, -98.995)
BORDER = (19.0, -99.0)
NOWHERE = (20.0, -99.5)
SQUARES = [[[box(-99.01, 19, -99, 19.01)]], [[box(-99, 19, -98.99, 19.01)]]]
Y1, Y2, Y3 = (datetime(year, 1, 1) for year in (2020, 2021, 2022))
SECOND = timedelta(seconds=1)
SERIOUS = "SECUESTRO"

# "back" is missing from the second snapshot, "mover" changes zone and then activity, and "gone" closes permanently.
LISTINGS = [
    (2020, "back", "461110", WEST),
    (2022, "back", "461110", WEST),
    (2020, "mover", "461110", WEST),
    (2021, "mover", "461110", EAST),
    (2021, "mover", "461110", EAST),
    (2022, "mover", "722511", NOWHERE),
    (2020, "gone", "462000", WEST),
    (2021, "new", None, EAST),
    (2021, None, "811111", EAST),
]


def make_crime_report(
    report_id, occurred_at, received_at=None, place=WEST, category=SERIOUS
):
    return report_id, occurred_at, received_at or occurred_at, category, None, *place


@pytest.fixture
def town(spark, tmp_path):
    def append_tables(**tables):
        return append_rows(tmp_path, **tables)

    append_tables(
        zone_polygons=[
            (fid, "09", f"00{fid}", "1", "1", DEGREES, shape)
            for fid, shape in enumerate(SQUARES, 1)
        ],
        unit_polygons=[
            (fid, "both", None, None, DEGREES, shape)
            for fid, shape in enumerate(SQUARES, 1)
        ],
        census_blocks=[
            ("9", "1", "1", None, code, "1", "1000", "9", "1", "1")
            for code in ("1", "no polygon")
        ],
        business_records=[
            (
                f"denue_{year}.zip",
                business_id,
                "Shop",
                activity,
                None,
                *map(repr, place),
                None,
                "1",
                None,
            )
            for year, business_id, activity, place in LISTINGS
        ],
    )
    return append_tables


@pytest.mark.parametrize("broadcast_edges", [grid.BROADCAST_EDGES, 0])
def test_churn_counts_reappearance_after_gap_as_opening(
    spark, town, monkeypatch, broadcast_edges
):
    monkeypatch.setattr(grid, "BROADCAST_EDGES", broadcast_edges)
    # Count columns: before, after, opened, closed, moved in, moved out.
    expected = [
        (1, Y2, 3, 0, 0, 2, 0, 1),
        (2, Y2, 0, 2, 1, 0, 1, 0),
        (1, Y3, 0, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(
        businesses.business_churn(spark, town()), [*expected, (2, Y3, 2, 0, 0, 1, 0, 1)]
    )


def test_new_version_starts_on_gap_or_activity_change_but_not_relocation(spark, town):
    assert_same_rows(
        businesses.business_versions(spark, town()).drop(
            "estrato_personal", "cve_ageb"
        ),
        [
            ("back", 1, Y1, Y2, 1, "461110"),
            ("back", 2, Y3, None, 1, "461110"),
            ("mover", 1, Y1, Y3, 2, "461110"),
            ("mover", 2, Y3, None, 1, "722511"),
            ("gone", 1, Y1, Y2, 1, "462000"),
            ("new", 1, Y2, Y3, 1, None),
        ],
    )


def test_survival_does_not_count_gap_as_closure(spark, town):
    retail_cohort = [
        (Y1, "46", Y1, 3, 3, 3, 1.0),
        (Y1, "46", Y2, 3, 1, 2, 2 / 3),
        (Y1, "46", Y3, 3, 2, 2, 2 / 3),
    ]
    unknown_cohort = [
        (Y2, "unknown", Y2, 1, 1, 1, 1.0),
        (Y2, "unknown", Y3, 1, 0, 0, 0.0),
    ]
    assert_same_rows(
        businesses.business_survival(spark, town()), retail_cohort + unknown_cohort
    )


def test_panel_counts_duplicates_and_includes_every_zone_in_every_snapshot(spark, town):
    west = [(1, Y1, 3, 3, 2, None), (1, Y2, 0, 0, 0, -3), (1, Y3, 1, 1, 1, 1)]
    east = [(2, Y1, 0, 0, 0, None), (2, Y2, 4, 3, 2, 4), (2, Y3, 0, 0, 0, -4)]
    assert_same_rows(
        businesses.economic_panel(spark, town()).drop("densidad_negocios"), west + east
    )


@pytest.mark.parametrize("broadcast_edges", [grid.BROADCAST_EDGES, 0])
def test_price_context_uses_exact_365_day_lookback(
    spark, town, monkeypatch, broadcast_edges
):
    monkeypatch.setattr(grid, "BROADCAST_EDGES", broadcast_edges)
    window_start = Y2 - timedelta(365)
    arrivals = [
        (1, window_start - SECOND),
        (2, window_start),
        (3, Y2 - 2 * SECOND),
        (3, Y2 - SECOND),
        (4, Y2),
    ]
    observations = [
        (Y2.date(), BORDER),
        (Y2.date(), EAST),
        (date(2020, 12, 31), WEST),
        (date(2019, 1, 1), WEST),
    ]
    input_dir = town(
        crime_reports=[
            make_crime_report(report_id, None, received_at)
            for report_id, received_at in arrivals
        ],
        property_prices=[
            (price_id, observed_on, None, None, None, *place)
            for price_id, (observed_on, place) in enumerate(observations)
        ],
    )
    expected = [
        (0, 1, Y2, 0, 2),
        (1, 2, Y2, 2, 0),
        (2, 1, Y1, 3, 2),
        (3, 1, None, None, 0),
    ]
    assert_same_rows(prices.price_context_as_of(spark, input_dir), expected)


def test_trailing_year_window_uses_calendar_months(spark, town):
    event_times = [
        Y1,
        datetime(2020, 2, 1) - SECOND,
        datetime(2020, 2, 1),
        Y2 - SECOND,
        Y2,
    ]
    reports = [
        make_crime_report(report_id, event_time, Y3, BORDER)
        for report_id, event_time in enumerate(event_times)
    ]
    expected_months = [
        (Y1.date(), 2, 2, 0),
        (date(2020, 2, 1), 1, 3, 0),
        (date(2020, 12, 1), 1, 4, 0),
        (Y2.date(), 1, 3, 2),
    ]
    trend = crime.monthly_crime_trend(spark, town(crime_reports=2 * reports))
    assert_same_rows(trend, [("both", *month) for month in expected_months])


def test_crime_rates_use_latest_report_versions_and_total_municipal_population(
    spark, town
):
    reclassified = [
        make_crime_report(2, Y1),
        make_crime_report(2, Y1, Y2, category="OTRO"),
    ]
    relocated = [make_crime_report(3, Y1, place=EAST), make_crime_report(3, Y1, Y2)]
    rates = crime.crime_per_capita(
        spark,
        town(
            crime_reports=[
                make_crime_report(1, Y1, place=BORDER),
                *reclassified,
                *relocated,
            ]
        ),
    )
    assert_same_rows(
        rates,
        [
            ("09001", 2020, SERIOUS, 2, 2000.0, 100.0),
            ("09002", 2020, SERIOUS, 1, 0.0, None),
        ],
    )


def test_window_start_at_monday_midnight_is_inclusive(spark, town, tmp_path):
    monday = datetime(2024, 4, 1)
    week = timedelta(weeks=1)
    reports = [
        make_crime_report(1, monday, monday + week),
        make_crime_report(1, monday, monday + week),
        make_crime_report(2, monday - SECOND),
    ]
    counts_by_offset = {-4: (1, 0), -3: (2, 1), -2: (2, 0), -1: (2, 0), 0: (1, 0)}
    assert_same_rows(
        streams.stream_crime_windows(
            spark, town(crime_reports=reports), str(tmp_path / "out")
        ),
        [
            (monday + n * week, SERIOUS, monday + (n + 4) * week, *counts)
            for n, counts in counts_by_offset.items()
        ],
    )
    # Only the RocksDB state store writes changelog files.
    assert list((tmp_path / "out").rglob("*.changelog"))


def test_events_exactly_72_hours_apart_are_one_burst(spark, town):
    gap = timedelta(hours=72)
    event_times = [Y1, Y1 + gap, Y1 + 2 * gap, Y1 + 3 * gap + SECOND, Y1 + 4 * gap]
    reports = [
        make_crime_report(report_id, event_time)
        for report_id, event_time in enumerate(event_times)
    ] + [make_crime_report(4, event_times[4], Y2)]
    assert_same_rows(
        streams.stream_crime_bursts(spark, town(crime_reports=reports)),
        [(1, Y1, Y1 + 2 * gap, 3)],
    )


def test_appreciation_is_annual_growth_rate_and_ties_get_same_class(spark, tmp_path):
    growth_rates = [0.1, -0.2, 0.1, 0.5, 0.3, 0.4, 0.9]
    units = []
    price_rows = []
    for fid, growth_rate in enumerate(growth_rates):
        units.append(
            (fid, str(fid), None, None, DEGREES, [[box(-99, fid, -98, fid + 1)]])
        )
        for days in range(0, 1500 if growth_rate < 0.9 else 1200, 300):
            price = 50 * math.pow(1 + growth_rate, days / 365.25)
            price_rows.append(
                (
                    len(price_rows),
                    Y1.date() + timedelta(days),
                    None,
                    50.0,
                    price,
                    fid + 0.5,
                    -98.5,
                )
            )
    expected_classes = ["Bajo", "Bajo", "Bajo", "Alto", "Medio", "Alto"]
    assert_same_rows(
        prices.appreciation_classes(
            spark,
            append_rows(tmp_path, unit_polygons=units, property_prices=price_rows),
        ),
        [
            (str(fid), 5, growth_rate, label)
            for fid, (growth_rate, label) in enumerate(
                zip(growth_rates, expected_classes)
            )
        ],
    )
