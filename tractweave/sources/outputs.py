"""Read and write published tables and map layers, each stored by name under a job's output folder."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tractweave.storage.folders import exists, list_names, write_text

log = logging.getLogger(__name__)

FEATURE_TABLE = "build_unit_features"


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return a DataFrame that reads it back."""
    _create_overwrite_writer(df, f"{output_dir}/{name}", partition_by).parquet(
        f"{output_dir}/{name}"
    )
    # An explicit schema preserves partition column types, which would otherwise be inferred from folder names.
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")
    return stored_df.select(*(f"`{column}`" for column in df.columns))


def read_feature_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feature table of a previous build. The CRS is stored in the ``geometry`` column's metadata."""
    path = f"{output_dir}/{FEATURE_TABLE}"
    if not exists(spark, path):
        raise FileNotFoundError(
            f"There is no feature table at {path}; run the build first"
        )
    return spark.read.parquet(path)


def write_geojson(
    features: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the folder ``name`` with UTF-8 text files containing one ``feature_json`` per line."""
    lines = features.select(*partition_by, "feature_json")
    _create_overwrite_writer(lines, f"{output_dir}/{name}", partition_by).text(
        f"{output_dir}/{name}"
    )


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` contains anything other than Spark output."""
    spark_prefixes = (
        "part-",
        "_SUCCESS",
        "_temporary",
        ".spark-staging",
        *(f"{column}=" for column in partition_by),
    )
    existing_names = list_names(df.sparkSession, path)
    unexpected_names = [
        name
        for name in existing_names
        if not name.startswith(spark_prefixes) and not name.endswith(".crc")
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]}, which is no earlier output; choose another output folder"
        )
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def write_metrics(
    spark: SparkSession, output_dir: str, name: str, metrics: dict | list
) -> None:
    """Log metrics and write them to ``<name>.json`` in the job's output folder."""
    log.info("%s: %s", name, metrics)
    write_text(spark, f"{output_dir}/{name}.json", json.dumps(metrics, indent=2))
