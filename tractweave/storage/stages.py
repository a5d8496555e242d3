"""Persisted batch job stages that later runs can reuse."""

import hashlib
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractweave.operators.tabular import union_all
from tractweave.sources.outputs import write_table
from tractweave.storage import folders

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompletionMarker:
    """Metadata recorded once a stage has been fully written."""

    run_no: int
    fingerprint: str
    n_bytes: int
    schema: dict


class StageStore:
    """Read and write the stage tables in a directory for a single run.

    ``fingerprints`` maps each of the run's inputs and parameters to a hash of its content.
    With ``reuse``, a stage is skipped if it was already completed with matching fingerprints.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fingerprints: Mapping[str, str],
        reuse: bool,
    ):
        self.spark = spark
        self.folder = folder
        self.reuse = reuse
        self._fingerprints = dict(fingerprints)
        self.run_no = len(folders.list_names(spark, f"{folder}/_runs")) + 1
        folders.write_text(
            spark, f"{folder}/_runs/{self.run_no}.json", json.dumps(self._fingerprints)
        )

    def can_reuse(self, name: str, inputs: Sequence[str]) -> bool:
        """Return whether reuse is enabled and the stage's marker matches its current inputs and size."""
        marker = self.completion(name) if self.reuse else None
        if marker is None or marker.fingerprint != self._fingerprint(inputs):
            return False
        return self._size(name) == marker.n_bytes

    def table(
        self,
        name: str,
        inputs: Sequence[str],
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stage ``name``, building and persisting it unless it is reusable for ``inputs``."""
        if self.can_reuse(name, inputs):
            log.info("Reusing the stage %s", name)
            return self.read(name)

        # Invalidate the old marker first, so an interrupted write cannot leave a partial table marked complete.
        folders.write_text(self.spark, self._record_path(name), "")
        df = write_table(build_fn(), self.folder, name, partition_by)
        marker = CompletionMarker(
            self.run_no,
            self._fingerprint(inputs),
            self._size(name),
            df.schema.jsonValue(),
        )
        self.record(name, marker)
        return df

    def record(self, name: str, marker: CompletionMarker) -> None:
        folders.write_text(
            self.spark, self._record_path(name), json.dumps(asdict(marker))
        )

    def completion(self, name: str) -> CompletionMarker | None:
        """Return the stage's completion marker, or None if the stage is incomplete or its table is missing."""
        if not all(
            folders.exists(self.spark, path)
            for path in (self._record_path(name), f"{self.folder}/{name}")
        ):
            return None
        try:
            return CompletionMarker(
                **json.loads(folders.read_text(self.spark, self._record_path(name)))
            )
        except json.JSONDecodeError:
            return None

    def read(self, name: str) -> DataFrame:
        """Read a completed stage using the schema it was written with."""
        marker = self.completion(name)
        if marker is None:
            raise FileNotFoundError(
                f"The stage {name} in {self.folder} has not been completed"
            )
        schema = StructType.fromJson(marker.schema)
        return (
            self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").to(schema)
        )

    def inventory(self, names: Sequence[str]) -> DataFrame:
        """Summarize each of the given completed stages with the run that wrote it and its row count."""
        return union_all(
            self.read(name).agg(
                F.lit(stage_no).alias("stage_no"),
                F.lit(name).alias("stage_name"),
                F.lit(self.completion(name).run_no).alias("written_in_run"),
                F.count("*").alias("n_rows"),
            )
            for stage_no, name in enumerate(names, 1)
        )

    def _fingerprint(self, inputs: Sequence[str]) -> str:
        return hashlib.sha256(
            json.dumps([self._fingerprints[name] for name in inputs]).encode()
        ).hexdigest()

    def _size(self, name: str) -> int:
        return folders.get_total_bytes(self.spark, f"{self.folder}/{name}")

    def _record_path(self, name: str) -> str:
        return f"{self.folder}/_stages/{name}.json"
