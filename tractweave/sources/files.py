"""Load raw files as DataFrames and decode them on executors.

A *file table* has one row per file, with ``file_path``, ``landed_at`` and ``file_bytes``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tractweave.execution import broadcast_if_small, stage
from tractweave.sources.outputs import write_table

log = logging.getLogger(__name__)

OK = "ok"
ROWS_PER_BATCH = 10_000

ColumnBatch = dict[str, Sequence | pa.Array]
Decoder = Callable[..., Iterator[ColumnBatch]]


class UnreadableFileError(Exception):
    """Raised by a decoder at any point to reject a file and its records. The message becomes the file's outcome."""


class DecodeResult(NamedTuple):
    """The ``records`` of all readable files, and an ``audit`` with the ``outcome`` of every file."""

    records: DataFrame
    audit: DataFrame


def read_binary_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Recursively load the files whose names match a glob pattern into a file table."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return files.selectExpr(
        "path AS file_path",
        "CAST(modificationTime AS timestamp_ntz) AS landed_at",
        "content AS file_bytes",
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Balance file paths and contents across cores, largest first. Large scans are already partitioned by size."""
    files, n_cores = (
        files.select("file_path", "file_bytes"),
        files.sparkSession.sparkContext.defaultParallelism,
    )
    if files.rdd.getNumPartitions() > n_cores:
        return files
    sorted_files = files.sortWithinPartitions(
        F.length("file_bytes").desc(), "file_path"
    )
    slot = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(2 * n_cores)
    )
    assigned_files = sorted_files.withColumn("turn", slot.cast("int"))
    return assigned_files.repartitionById(
        n_cores, F.least("turn", 2 * n_cores - 1 - F.col("turn"))
    ).drop("turn")


def run_decoder(files: DataFrame, decoder: Decoder, columns: str) -> DataFrame:
    """Call ``decoder`` with the binary columns of each row and concatenate its output.

    The decoder yields record batches followed by one audit row with an ``outcome``, each as a dictionary
    mapping a subset of ``columns`` to equal-length sequences. The other columns of ``files`` are repeated
    on every row. If it raises :class:`UnreadableFileError`, the file's audit row records the reason.
    """
    binary_columns = [
        field.name for field in files.schema if isinstance(field.dataType, BinaryType)
    ]
    decoder_schema = StructType.fromDDL(
        f"outcome string, is_withdrawn boolean, {columns}"
    )
    schema = StructType(
        [*files.drop(*binary_columns).schema, *decoder_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file_row: dict[str, pa.Scalar]) -> Iterator[pa.RecordBatch]:
        has_output = False
        try:
            for batch in decoder(*(file_row[name].as_py() for name in binary_columns)):
                has_output = True
                yield _to_record_batch(batch, file_row, arrow_schema)
        except UnreadableFileError as error:
            yield _to_record_batch(
                {"outcome": [str(error)], "is_withdrawn": [has_output]},
                file_row,
                arrow_schema,
            )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(batch.schema.names, values))
            for batch in batches
            for values in zip(*batch.columns)
        )
        return _coalesce_batches(chain.from_iterable(map(decode_file, rows)))

    return files.mapInArrow(decode_partition, schema)


def count_batch_rows(batch: ColumnBatch) -> int:
    return len(next(iter(batch.values())))


def _to_record_batch(
    batch: ColumnBatch, file_row: dict[str, pa.Scalar], schema: pa.Schema
) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        if field.name in batch:
            return pa.array(batch[field.name], field.type)
        if field.name in file_row:
            return pa.repeat(file_row[field.name], count_batch_rows(batch))
        return pa.nulls(count_batch_rows(batch), field.type)

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches to amortize the fixed per-batch cost of transferring them to the JVM."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def decode_files(
    files: DataFrame, decoder: Decoder, record_columns: str, audit_columns: str
) -> DecodeResult:
    """Decode each file once into a staged table that backs both the records and the audit.

    A large file is decoded by a single task, but its staged records are split again for downstream work.
    The first column of ``files`` must be the path, which is used to drop the records of files that fail midway.
    """
    observation = Observation()
    decoded = run_decoder(files, decoder, f"{audit_columns}, {record_columns}")
    staged = stage(
        decoded.observe(observation, F.count_if("is_withdrawn").alias("n_withdrawn")),
        "decoded",
    )
    audit_names, record_names = (
        StructType.fromDDL(ddl).names for ddl in (audit_columns, record_columns)
    )
    records = staged.where("outcome IS NULL").drop(
        "outcome", "is_withdrawn", *audit_names
    )
    if observation.get["n_withdrawn"]:
        path_column = files.columns[0]
        records = records.join(
            broadcast_if_small(staged.where("is_withdrawn").select(path_column)),
            path_column,
            "left_anti",
        )
    return DecodeResult(
        records, staged.where("outcome IS NOT NULL").drop("is_withdrawn", *record_names)
    )


def skipped_files(audit: DataFrame) -> DataFrame:
    """Return the ``path`` and ``reason`` of each skipped file in an audit."""
    path_column = "layer_path" if "layer_path" in audit.columns else "file_path"
    return audit.where(F.col("outcome") != OK).selectExpr(
        f"{path_column} AS path", "outcome AS reason"
    )


def log_skipped(skipped: DataFrame) -> None:
    for reason, n_files, example_path in (
        skipped.groupBy("reason").agg(F.count("*"), F.min("path")).collect()
    ):
        log.warning(
            "Skipped %d file(s) as %s, such as %s", n_files, reason, example_path
        )


def report_skipped(skipped: DataFrame, output_dir: str) -> None:
    """Write the full list to the ``skipped_files`` table and log the file count per reason."""
    log_skipped(write_table(skipped.hint("rebalance"), output_dir, "skipped_files"))
