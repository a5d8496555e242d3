"""Clean raw business directory records into a snapshot history."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import (
    BROADCAST_ROWS,
    evaluate_once,
    materialize_with_metrics,
    repartition_in_row_ranges,
)
from tractweave.functions.numbers import parse_number
from tractweave.functions.snapshots import timestamp_ntz_literal, with_snapshot
from tractweave.functions.text import normalize_code, recode
from tractweave.operators.tabular import select_existing
from tractweave.settings import Settings

CLEAN_COLUMNS = (
    "id_denue",
    "snapshot",
    "latitud",
    "longitud",
    "cve_ageb",
    "codigo_postal",
    "cve_scian",
    "estrato_personal",
)
# Deduplication order: for each business and snapshot, keep the record that sorts highest on these columns.
LISTING_COLUMNS = (
    "latitud",
    "longitud",
    "cve_scian",
    "estrato_personal",
    "cve_ageb",
    "codigo_postal",
)


def has_valid_coordinates(
    lat_col: str = "latitud", lon_col: str = "longitud"
) -> Column:
    return F.col(lat_col).between(-90, 90) & F.col(lon_col).between(-180, 180)


def is_null_island(lat_col: str = "latitud", lon_col: str = "longitud") -> Column:
    """Check whether both coordinates are 0, which some releases use as a placeholder for an unknown location."""
    return F.col(lat_col).eqNullSafe(0) & F.col(lon_col).eqNullSafe(0)


class BusinessDirectory:
    """Raw business directory records, with the snapshot derived from ``source_file``.

    Dates are parsed once per file name rather than per row. A single snapshot is read with a range
    filter on its file names, which is pushed down to the Parquet scan.
    """

    def __init__(self, records: DataFrame, settings: Settings):
        self.records, self.settings = records, settings

    @cached_property
    def _releases(self) -> tuple[DataFrame, dict]:
        """The file-to-snapshot lookup table and its ``n_names`` and ``months`` metrics."""
        source_files = with_snapshot(
            self.records.select("source_file").distinct(), "source_file", self.settings
        )
        file_snapshots = source_files.select("source_file", "snapshot").filter(
            "snapshot IS NOT NULL"
        )
        return materialize_with_metrics(
            file_snapshots,
            n_names=F.count("*"),
            months=F.collect_set(F.col("snapshot").cast("string")),
        )

    def dated(self) -> DataFrame:
        """Return the records with a ``snapshot`` column, which is null if the file name has no date."""
        return self._date(self.records, self._releases[0], "left")

    def _date(
        self, records: DataFrame, file_snapshots: DataFrame, how: str = "inner"
    ) -> DataFrame:
        file_snapshots = (
            F.broadcast(file_snapshots)
            if self._releases[1]["n_names"] <= BROADCAST_ROWS
            else file_snapshots
        )
        return records.drop("snapshot").join(file_snapshots, "source_file", how)

    def cleaned(self) -> DataFrame:
        """Return the cleaned records for all snapshots."""
        return clean_business_records(
            consolidate(
                self._date(repartition_in_row_ranges(self.records), self._releases[0])
            ),
            self.settings,
        )

    def newest(self, condition: str = "true") -> DataFrame:
        """Return the cleaned records matching ``condition`` from the latest snapshot that has a match."""
        file_snapshots, metrics = self._releases
        for month in sorted(metrics["months"], reverse=True):
            month_files = file_snapshots.filter(
                F.col("snapshot") == timestamp_ntz_literal(month)
            )
            min_file, max_file = month_files.agg(
                F.min("source_file"), F.max("source_file")
            ).first()
            month_records = self._date(
                self.records.filter(F.col("source_file").between(min_file, max_file)),
                month_files,
            )
            matching_records = clean_business_records(
                consolidate(month_records), self.settings
            ).filter(condition)
            if not matching_records.isEmpty():
                return matching_records
        return self.cleaned().limit(0)


def consolidate(dated: DataFrame) -> DataFrame:
    """Build the history: parse coordinates as doubles and keep records with a snapshot and valid coordinates."""
    coordinates = {name: parse_number(name) for name in ("latitud", "longitud")}
    parsed = evaluate_once(dated.filter("snapshot IS NOT NULL"), **coordinates)
    return parsed.filter(has_valid_coordinates()).select(
        *(name for name in dated.columns if name != "snapshot"), "snapshot"
    )


def clean_business_records(history: DataFrame, settings: Settings) -> DataFrame:
    """Drop records at (0, 0) or without a zone code, and normalize zone codes and staff bands."""
    valid_records = history.filter(~is_null_island() & F.col("cve_ageb").isNotNull())
    normalized_cols = {"cve_ageb": normalize_code(F.col("cve_ageb"))}
    if "personal_ocupado_estrato" in history.columns:
        normalized_cols["estrato_personal"] = recode(
            F.col("personal_ocupado_estrato"), settings.staff_bands
        )
    return select_existing(valid_records.withColumns(normalized_cols), CLEAN_COLUMNS)


def with_cleaning_outcome(records: DataFrame, settings: Settings) -> DataFrame:
    """Add an ``outcome`` column to the raw records: the first validation rule each one fails, or ``kept``."""
    dated = BusinessDirectory(records, settings).dated()
    parsed = evaluate_once(
        dated, lat=parse_number("latitud"), lon=parse_number("longitud")
    )
    outcome = (
        F.when(F.col("snapshot").isNull(), "undated")
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "no_coordinates")
        .when(~has_valid_coordinates("lat", "lon"), "out_of_range")
        .when(is_null_island("lat", "lon"), "zero_coordinates")
        .when(F.col("cve_ageb").isNull(), "no_zone_code")
        .otherwise("kept")
    )
    return parsed.select(*records.columns, outcome.alias("outcome"))


def filter_identified(df: DataFrame) -> DataFrame:
    return df.filter(F.col("id_denue").isNotNull())


def listings(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per non-null business ID and snapshot, with the source row count in ``n_records``."""
    return (
        filter_identified(history)
        .groupBy("id_denue", "snapshot")
        .agg(
            F.max(F.struct(*LISTING_COLUMNS)).alias("chosen"),
            F.count("*").alias("n_records"),
        )
        .select("id_denue", "snapshot", "chosen.*", "n_records")
    )


def sector_code(activity_col: str = "cve_scian") -> Column:
    return F.substring(activity_col, 1, 2)
