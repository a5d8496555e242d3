"""Parquet tables with atomic, idempotent commits.

A commit writes only its own rows to new folders, then publishes a small manifest listing the
folders of every table. A failure before that point leaves the previous state intact. A commit
may have a label, and each label is applied only once, which makes replays idempotent. A store
supports one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractweave.execution import broadcast_if_small, run_in_parallel
from tractweave.operators.tabular import covering_range_filter
from tractweave.storage import folders

# Once a keyed table has this many parts, the newer ones are compacted.
MAX_PARTS = 16


@dataclass(frozen=True)
class Table:
    """A table in a :class:`TableStore`.

    Without a ``key``, new rows are appended. With one, they are upserted, replacing all existing rows for that key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()


class TableStore:
    """A set of tables in one folder that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._commits = self._published()
        self._parts: dict[str, list[str]] = {}
        if self._commits:
            self._parts = json.loads(
                folders.read_text(spark, f"{folder}/_commits/{self._commits[-1]}")
            )

    @property
    def n_commits(self) -> int:
        return len(self._commits)

    def has_applied(self, label: str) -> bool:
        return any(
            name.partition("-")[2] == _commit_file_name(label) for name in self._commits
        )

    def has(self, table: Table) -> bool:
        return table.name in self._parts

    def read(
        self, table: Table, only: DataFrame | None = None, skip_parts: int = 0
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``only``, whose columns must be key columns.

        Parts are sorted by key, so filtering with ``only`` skips most data outside the matching key ranges.
        """
        schema = StructType.fromDDL(table.schema)
        part_paths = [
            f"{self.folder}/{table.name}/{part}"
            for part in self._parts.get(table.name, ())[skip_parts:]
        ]
        if not part_paths:
            return (
                self.spark.range(0)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        df = self.spark.read.schema(schema).parquet(*part_paths)
        df = df.withColumn(
            "_part", F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        )
        if only is not None:
            df = df.filter(covering_range_filter(only, only.columns[0]))
            df = df.join(broadcast_if_small(only), only.columns, "left_semi")
        if table.key and len(part_paths) > 1:
            recency_rank = F.rank().over(
                Window.partitionBy(*table.key).orderBy(F.desc("_part"))
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.select(*schema.names)

    def commit(
        self,
        label: str = "",
        add: Mapping[Table, DataFrame] | None = None,
        replace: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Atomically append or upsert rows into the ``add`` tables and overwrite the ``replace`` tables."""
        if label and self.has_applied(label):
            return
        add, replace = dict(add or {}), dict(replace or {})
        retained_parts = {table: self._parts.get(table.name, []) for table in add} | {
            table: [] for table in replace
        }
        self._publish(label, add | replace, retained_parts)
        for table in add:
            if table.key and len(self._parts[table.name]) >= MAX_PARTS:
                self._compact(table)

    def _compact(self, table: Table) -> None:
        """Compact the newer parts. An old part is retained while it is larger than all later parts combined."""
        parts = self._parts[table.name]
        sizes = [
            folders.get_total_bytes(self.spark, f"{self.folder}/{table.name}/{part}")
            for part in parts
        ]
        n_retained = next(
            i
            for i in range(len(parts))
            if i == len(parts) // 2 or sizes[i] <= sum(sizes[i + 1 :])
        )
        compacted_df = self.read(table, skip_parts=n_retained).repartitionByRange(
            *table.key
        )
        self._publish("", {table: compacted_df}, {table: parts[:n_retained]})

    def _publish(
        self,
        label: str,
        changes: Mapping[Table, DataFrame],
        kept: Mapping[Table, list[str]],
    ) -> None:
        # A failed attempt may have left orphaned files, so each attempt writes to a unique folder.
        part = f"{self.n_commits:08d}-{uuid.uuid4().hex[:12]}"
        run_in_parallel(
            self.spark,
            *(partial(self._write, table, df, part) for table, df in changes.items()),
        )

        parts = self._parts | {table.name: [*kept[table], part] for table in changes}
        manifest_name = f"{self.n_commits:08d}-{_commit_file_name(label)}"
        if self._published() != self._commits:
            raise FileExistsError(
                f"Another writer has committed to {self.folder} in the meantime"
            )
        folders.write_text_atomic(
            self.spark, f"{self.folder}/_commits/{manifest_name}", json.dumps(parts)
        )
        self._parts, self._commits = parts, [*self._commits, manifest_name]

    def _published(self) -> list[str]:
        return [
            name
            for name in folders.list_names(self.spark, f"{self.folder}/_commits")
            if name.endswith(".json")
        ]

    def _write(self, table: Table, df: DataFrame, part: str) -> None:
        df = df.to(StructType.fromDDL(table.schema))
        sorted_df = df.sortWithinPartitions(*table.key) if table.key else df
        sorted_df.write.parquet(f"{self.folder}/{table.name}/{part}")


def _commit_file_name(label: str) -> str:
    return f"{quote(label, safe='')}.json"
