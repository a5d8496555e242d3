"""Helpers for comparing results with expected rows and reference SQL queries, and for reading Spark metrics."""

import math
import re
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tractweave.jobs import sql


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    return non_float_key, tuple(
        f"{value + 0.0:.8g}" if isinstance(value, float) else "" for value in row
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a tolerance for doubles."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def run_sql(query_name: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a named query in DuckDB over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        result = connection.sql(sql.build_statement(query_name))
        return result.columns, result.fetchall()


def assert_matches_sql(
    actual: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    columns, rows = run_sql(query_name, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def count_operator_output_rows(
    spark: SparkSession, operator: str, action: Callable[[], object]
) -> int:
    """Return the total output rows of all plan nodes matching ``operator`` while ``action`` runs."""

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_execution_id = store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    counts = {}
    for execution_id in range(
        first_execution_id, store.executionsList().last().executionId() + 1
    ):
        metric_values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)", store.executionMetrics(execution_id).mkString(" ")
            )
        )
        nodes = (
            node
            for node in to_list(store.planGraph(execution_id).allNodes())
            if operator in node.name()
        )
        for metric in (metric for node in nodes for metric in to_list(node.metrics())):
            if metric.name() == "number of output rows":
                counts[metric.accumulatorId()] = int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
    return sum(counts.values())


def collect_stage_metrics(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> list[int]:
    """Return the per-stage totals of a Spark task metric for the stages that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        getattr(store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
