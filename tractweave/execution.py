"""Helpers for checkpointing, partitioning, join hints and concurrent Spark actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tractweave.storage.folders import new_temp_path, get_shared_root

BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, using shared storage that survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` with :func:`materialize` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        ),
        observation.get,
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as temporary Parquet, so that readers can prune columns and split large files."""
    path = new_temp_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism, unless it already has more partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, *keys)
    )


def repartition_in_row_ranges(df: DataFrame, rows_per_range: int = 8192) -> DataFrame:
    """Repartition a scan of one or two partitions in contiguous row ranges, so a partitioned write creates few files."""
    if df.rdd.getNumPartitions() > 2:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    with_partition_id = df.withColumn(
        "_turn",
        F.expr(
            f"int(monotonically_increasing_id() div {rows_per_range:d} % {parallelism})"
        ),
    )
    return with_partition_id.repartitionById(parallelism, "_turn").drop("_turn")


def find_skewed_keys(
    df: DataFrame, key_columns: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, which need separate skew handling, or None if there are none."""
    skewed_keys = (
        df.groupBy(*key_columns)
        .count()
        .filter(F.col("count") > max_rows)
        .select(*key_columns)
    )
    materialized_keys, metrics = materialize_with_metrics(
        skewed_keys, n_groups=F.count("*")
    )
    return materialized_keys if metrics["n_groups"] else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, already materialized DataFrame if its row count is at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so exploded rows are not broadcast. Spark estimates their size from the pre-explode input."""
    return df.hint("merge")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it.
    Generator output cannot be inlined, and a single-row generator stays inside whole-stage code generation.
    """
    values_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(values_struct)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)
