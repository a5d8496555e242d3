"""Check that streaming and incremental jobs match a single batch run, however the input is batched or ordered."""

import random
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import append_rows, file_rows, make_dataframe, make_zip_archive
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    count_operator_output_rows,
)
from tests.odd_territory import make_edge_case_tables
from tractweave.jobs import streams, updates
from tractweave.operators import grid
from tractweave.plans import incremental
from tractweave.storage.commits import TableStore

LISTINGS_SCHEMA = (
    "id_denue string, snapshot timestamp_ntz, latitud double, longitud double, "
    "cve_scian string, estrato_personal string, cve_ageb string"
)


def run_with_injected_failure(
    job, spark, input_dir: str, output_dir: str, after_commit: bool
) -> None:
    """Run a streaming job and make it fail just before or just after it commits a batch."""
    original_commit = TableStore.commit

    def failing_commit(store, *args, **kwargs):
        if after_commit:
            original_commit(store, *args, **kwargs)
        raise OSError("the machine was lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine was lost"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        job(spark, input_dir, output_dir)


def stream_with_restarts(
    job, spark, tmp_path, table_name: str, batches: list[list[tuple]]
):
    """Stream three batches in three runs: the first fails after a commit, the second before one, the third succeeds."""
    input_dir = append_rows(
        tmp_path, **make_edge_case_tables() | {table_name: batches[0]}
    )
    output_dir = str(tmp_path / "out")
    run_with_injected_failure(job, spark, input_dir, output_dir, after_commit=True)
    append_rows(tmp_path, **{table_name: batches[1]})
    run_with_injected_failure(job, spark, input_dir, output_dir, after_commit=False)
    append_rows(tmp_path, **{table_name: batches[2]})
    return job(spark, input_dir, output_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_security_features,
        streams.stream_crime_windows,
        streams.stream_crime_bursts,
    ],
)
def test_report_streams_handle_out_of_order_data_and_restarts(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(grid, "BROADCAST_EDGES", 0)
    reports = make_edge_case_tables()["crime_reports"]
    random.Random(2).shuffle(reports)
    result = stream_with_restarts(
        job,
        spark,
        tmp_path,
        "crime_reports",
        [reports[::3], reports[1::3], reports[2::3] + reports[:99]],
    )
    assert_matches_sql(result, job.__name__, tmp_path)


def test_older_snapshots_do_not_affect_economic_features(spark, tmp_path):
    records = make_edge_case_tables()["business_records"]
    latest_records = [row for row in records if row[0].startswith("denue_09_csv")]
    older_records = [row for row in records if not row[0].startswith("denue_09_csv")]
    batches = [
        older_records[::3],
        latest_records[::2],
        latest_records[1::2] + older_records[1::3],
    ]
    stream_with_restarts(
        streams.stream_economic_features, spark, tmp_path, "business_records", batches
    )
    input_dir = append_rows(tmp_path, business_records=older_records[2::3])
    result = streams.stream_economic_features(spark, input_dir, str(tmp_path / "out"))
    assert_matches_sql(result, "stream_economic_features", input_dir)


def release(*zone_codes: str) -> bytes:
    return make_zip_archive(
        {
            "a.csv": "\n".join(
                ["latitud,longitud,ageb", *(f"19,-99,{code}" for code in zone_codes)]
            ).encode()
        }
    )


def test_streamed_archives_are_loaded_exactly_once(spark, tmp_path):
    batches = [
        {
            "a/denue_2020.zip": release("1", "2", ""),
            "a/denue_2021.zip": b"made-up damaged archive",
        },
        {"a/denue_2020 (1).zip": release("1"), "a/denue_2022.zip": release()},
        {"b/denue_2010.zip": release("", "3")},
    ]
    result = stream_with_restarts(
        streams.stream_archive_ingest,
        spark,
        tmp_path,
        "business_archives",
        list(map(file_rows, batches)),
    )
    expected = [(2020, 2, 4, 3), (2022, 1, 0, 0), (2010, 1, 2, 1)]
    assert_same_rows(
        result, [(datetime(year, 1, 1), *counts) for year, *counts in expected]
    )


def test_incremental_load_extracts_only_new_archives(spark, tmp_path, monkeypatch):
    first_batch = file_rows(
        {"denue_2020.zip": release("1", "2"), "denue_none.zip": release("1")},
        datetime(2024, 12, 31, 23),
    )
    second_batch = file_rows({"denue_2010.zip": release()}, datetime(2025, 1, 1))
    archive_counts = []
    read_archives = incremental.read_archives
    monkeypatch.setattr(
        incremental,
        "read_archives",
        lambda files, s: archive_counts.append(files.count())
        or read_archives(files, s),
    )
    result = updates.incremental_snapshot_load(
        spark, append_rows(tmp_path, business_archives=first_batch + second_batch)
    )
    assert_same_rows(
        result,
        [
            ("denue_2020.zip", datetime(2020, 1, 1), 1, 2),
            ("denue_2010.zip", datetime(2010, 1, 1), 2, 0),
        ],
    )
    assert archive_counts == [2, 1]


def test_registry_merge_handles_out_of_order_and_duplicate_snapshots(spark, tmp_path):
    old_ts = datetime(2020, 1, 1)
    new_ts = datetime(2021, 1, 1)
    old_rows = [
        ("a", old_ts, 9.0, 9.0, "old", "0-5", "0001"),
        ("b", old_ts, 2.0, 2.0, None, None, "0002"),
    ]
    new_rows = [("a", new_ts, 1.0, 1.0, None, None, "0003")]
    store = TableStore(spark, str(tmp_path))
    for snapshot in (new_rows, old_rows, new_rows):
        incremental.merge_listings(
            store, make_dataframe(spark, snapshot, LISTINGS_SCHEMA)
        )
    expected = [
        ("a", old_ts, new_ts, 2, *new_rows[0][2:], True),
        ("b", old_ts, old_ts, 1, *old_rows[1][2:], False),
    ]
    assert_same_rows(incremental.read_registry(store), expected)


@pytest.mark.parametrize(
    "job", [updates.refresh_unit_crime_rates, updates.upsert_crime_reports]
)
def test_update_jobs_are_idempotent(spark, tmp_path, job):
    input_dir = append_rows(tmp_path, **make_edge_case_tables())
    output_dir = str(tmp_path / "out")
    first_result = job(spark, input_dir, output_dir).collect()
    assert_same_rows(job(spark, input_dir, output_dir), first_result)


def test_finds_unprocessed_archives_without_full_scan(spark, tmp_path):
    for year in range(2015, 2025):
        batch = {f"{folder}/denue_{year}.zip": b"" for folder in range(50)}
        append_rows(tmp_path, business_archives=file_rows(batch, datetime(year, 6, 1)))
    files_df = spark.read.parquet(str(tmp_path / "business_archives.parquet"))
    new_paths = ["3/denue_2016.zip", "7/denue_2024.zip"]
    unprocessed_df = incremental.find_unprocessed_files(
        files_df,
        files_df.filter(~files_df.file_path.isin(new_paths)).select("file_path"),
    )
    assert (
        sorted(row.file_path for row in unprocessed_df.select("file_path").collect())
        == new_paths
    )
    assert (
        count_operator_output_rows(spark, "Scan parquet", unprocessed_df.collect) == 100
    )
    assert (
        incremental.find_unprocessed_files(files_df, files_df.select("file_path"))
        is None
    )
