"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import append_rows
from tests.comparison import assert_matches_sql
from tests.odd_territory import make_edge_case_tables, with_duplicate_polygons
from tractweave.__main__ import find_jobs
from tractweave.jobs import sql
from tractweave.operators.grid import MANY_DUPLICATES_THRESHOLD

JOBS = find_jobs()
BUILD_JOB = "build_unit_features"
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
SAMPLE_DATA_JOBS = [
    BUILD_JOB,
    "geometry_validity",
    "point_in_polygon_join",
    "overlay_intersection",
    "union_centroid",
]
DUPLICATE_POLYGON_JOBS = [
    "zone_features",
    "direct_vs_interpolated",
    "economic_panel",
    "business_churn",
    "declared_zone_check",
    "commercial_districts",
    "sector_location_quotients",
    "monthly_crime_trend",
    "crime_per_capita",
    "nearest_zone",
    "unit_overlaps",
    "appreciation_classes",
    "price_context_as_of",
    "stream_economic_features",
    "stream_security_features",
]
JOBS_BY_DATASET = {
    "odd": JOBS_WITH_SQL,
    "copies": DUPLICATE_POLYGON_JOBS,
    "sample": SAMPLE_DATA_JOBS,
}
CASES = [
    (dataset, name) for dataset, names in JOBS_BY_DATASET.items() for name in names
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons in a thread pool and yield their futures. Jobs on the stored table share one build."""
    data_dirs = {
        "odd": append_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables()),
        "copies": append_rows(
            tmp_path_factory.mktemp("copies"),
            **with_duplicate_polygons(
                make_edge_case_tables(), MANY_DUPLICATES_THRESHOLD
            )
        ),
        "sample": str(data_root / "sf0.01"),
    }
    build_dir = str(tmp_path_factory.mktemp("build"))

    def run_comparison(tables: str, name: str) -> None:
        options = {}
        if JOBS[name].__module__.endswith("publishing"):
            build_future.result()
            options["output_dir"] = build_dir
        result_df = JOBS[name](spark, data_dirs[tables], **options)
        assert_matches_sql(result_df, name, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        build_future = pool.submit(JOBS[BUILD_JOB], spark, data_dirs["odd"], build_dir)
        yield {
            (case["tables"], case["name"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
