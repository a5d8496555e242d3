from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, count_operator_output_rows
from tractweave.sources.outputs import write_table
from tractweave.storage import commits, folders
from tractweave.storage.commits import Table, TableStore
from tractweave.storage.stages import StageStore

LOG_TABLE = Table("log", "key int, value int")
LATEST_TABLE = Table("latest", LOG_TABLE.schema, key=("key",))


def rows(spark, *pairs):
    return make_dataframe(spark, list(pairs), LOG_TABLE.schema)


def make_failing_dataframe(spark):
    """Return a DataFrame whose last partition raises an error, possibly after the others have been written."""
    return spark.range(100, numPartitions=4).selectExpr(
        "int(id) AS key", "IF(id = 99, raise_error('lost'), 1) AS value"
    )


def test_commits_append_or_upsert_and_are_idempotent(spark, tmp_path):
    assert TableStore(spark, str(tmp_path)).read(LATEST_TABLE).collect() == []
    for label, batch in [
        ("a/1", [(1, 10), (1, 11), (2, 20)]),
        ("b", [(1, 12)]),
        ("a/1", [(2, 99)]),
    ]:
        TableStore(spark, str(tmp_path)).commit(
            label, add=dict.fromkeys([LOG_TABLE, LATEST_TABLE], rows(spark, *batch))
        )
    store = TableStore(spark, str(tmp_path))
    assert_same_rows(store.read(LOG_TABLE), [(1, 10), (1, 11), (2, 20), (1, 12)])
    assert_same_rows(store.read(LATEST_TABLE), [(1, 12), (2, 20)])
    assert_same_rows(
        store.read(LATEST_TABLE, only=rows(spark, (2, 0)).select("key")), [(2, 20)]
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(add={LATEST_TABLE: rows(spark, (1, 10))})
    with pytest.raises(PySparkException):
        store.commit(
            "second",
            add={LOG_TABLE: rows(spark, (5, 5))},
            replace={LATEST_TABLE: make_failing_dataframe(spark)},
        )
    store = TableStore(spark, str(tmp_path))
    assert (store.read(LOG_TABLE).collect(), store.read(LATEST_TABLE).collect()) == (
        [],
        [(1, 10)],
    )
    store.commit("second", add={LOG_TABLE: rows(spark, (5, 5))})
    assert store.read(LOG_TABLE).collect() == [(5, 5)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit("mine", add={LOG_TABLE: rows(spark, (1, 1))})
    with pytest.raises(FileExistsError):
        second_writer.commit("yours", add={LOG_TABLE: rows(spark, (2, 2))})
    assert TableStore(spark, str(tmp_path)).read(LOG_TABLE).collect() == [(1, 1)]


def test_keyed_table_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    for value in range(4):
        store.commit(add={LATEST_TABLE: rows(spark, (value % 3, value))})
    assert_same_rows(store.read(LATEST_TABLE), [(0, 3), (1, 1), (2, 2)])
    assert (
        len({path.split("/")[-2] for path in store.read(LATEST_TABLE).inputFiles()})
        == 2
    )


def test_small_batches_avoid_rewrite_and_full_scan_of_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_PARTS", 3)
    store = TableStore(spark, str(tmp_path))
    store.commit(
        add={
            LATEST_TABLE: spark.range(1_000_000)
            .selectExpr("int(id) AS key", "0 AS value")
            .repartition(2)
        }
    )
    base_files = set(store.read(LATEST_TABLE).inputFiles())
    for value in range(1, 4):
        store.commit(add={LATEST_TABLE: rows(spark, (7, value))})
    assert (
        base_files < set(store.read(LATEST_TABLE).inputFiles())
        and store.read(LATEST_TABLE).count() == 1_000_000
    )

    filtered_df = store.read(
        LATEST_TABLE, only=rows(spark, (7, 0), (999_999, 0)).select("key")
    )
    n_scanned = count_operator_output_rows(
        spark,
        "Scan parquet",
        lambda: assert_same_rows(filtered_df, [(7, 3), (999_999, 0)]),
    )
    assert 0 < n_scanned < 100_000


def test_only_complete_stages_with_unchanged_inputs_are_reused(spark, tmp_path):
    def run_stage(build, source: str = "v1") -> int:
        stages = StageStore(spark, str(tmp_path), {"source": source}, reuse=True)
        assert_same_rows(stages.table("stage", ["source"], build), [(1, 1)])
        return stages.completion("stage").run_no

    def build_valid_df():
        return rows(spark, (1, 1))

    assert [run_stage(build_valid_df), run_stage(build_valid_df)] == [1, 1]
    with pytest.raises(PySparkException):
        run_stage(lambda: make_failing_dataframe(spark), "v2")
    assert run_stage(build_valid_df) == 4
    next((tmp_path / "stage").glob("part-*")).unlink()
    assert [run_stage(build_valid_df), run_stage(build_valid_df, "v2")] == [5, 6]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(rows(spark, (1, 1)), str(tmp_path), "table")
    assert (tmp_path / "table" / "notes.txt").exists()


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert folders.new_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_is_rejected(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(fake_session)
