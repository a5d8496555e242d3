"""Input loading and preparation steps shared by most jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractweave.execution import run_in_parallel, materialize, spread
from tractweave.operators.grid import index_layer
from tractweave.plans import boundaries, businesses, census, crime, features
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import FEATURE_TABLE, write_table
from tractweave.sources.tables import InputTables
from tractweave.storage.folders import new_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Territory(InputTables):
    """Reads and prepares the input tables in a folder using the given settings."""

    settings: Settings = DEFAULT_SETTINGS

    def zone_polygons(self) -> DataFrame:
        return spread(self.read("zone_polygons"))

    def unit_polygons(self) -> DataFrame:
        return spread(self.read("unit_polygons"))

    def zones(self, validate: bool = False) -> DataFrame:
        """Return the zone layer, materialized and indexed for spatial joins."""
        layer = boundaries.prepare_zones(
            self.zone_polygons(), self.settings.utm, validate
        )
        return index_layer(layer, self.settings.cell_m)

    def units(self, validate: bool = False) -> DataFrame:
        """Return the unit layer, materialized and indexed for spatial joins."""
        layer = boundaries.prepare_units(
            self.unit_polygons(), self.settings.utm, validate
        )
        return index_layer(layer, self.settings.cell_m)

    def zones_and_units(self) -> tuple[DataFrame, DataFrame]:
        """Return the zone and unit layers, validated as required for a spatial overlay."""
        return run_in_parallel(
            self.spark,
            lambda: self.zones(validate=True),
            lambda: self.units(validate=True),
        )

    def zones_with_links(self) -> tuple[DataFrame, DataFrame]:
        return boundaries.zones_with_links(
            self.zone_polygons(), self.settings.utm, self.settings.cell_m
        )

    def census_blocks(self) -> DataFrame:
        return census.parse_block_rows(self.read("census_blocks"), self.settings)

    def census(self) -> DataFrame:
        """Return census data aggregated by zone key."""
        return census.aggregate_by_zone(self.read("census_blocks"), self.settings)

    def _directory(self) -> businesses.BusinessDirectory:
        return businesses.BusinessDirectory(
            self.read("business_records"), self.settings
        )

    def business_history(self) -> DataFrame:
        """Return the cleaned business records from all snapshots."""
        return self._directory().cleaned()

    def newest_businesses(self) -> DataFrame:
        """Return the cleaned business records from the latest snapshot."""
        return self._directory().newest()

    def current_businesses(self) -> DataFrame:
        """Return one row per business ID from the latest snapshot that has non-null IDs."""
        return businesses.listings(self._directory().newest("id_denue IS NOT NULL"))

    def incidents(self) -> DataFrame:
        """Return all received versions of the high-impact crime reports."""
        return crime.incidents(self.read("crime_reports"), self.settings)

    def current_incidents(self) -> DataFrame:
        """Return the crime reports whose latest version is high-impact."""
        return crime.incidents(
            crime.deduplicate_reports(self.read("crime_reports")), self.settings
        )

    def units_and_fragments(self) -> tuple[DataFrame, DataFrame]:
        """Return the unit layer and its weighted fragments without publishing intermediate tables."""
        (zones, units), latest_businesses, zone_census, incidents = run_in_parallel(
            self.spark,
            self.zones_and_units,
            self.newest_businesses,
            self.census,
            self.incidents,
        )
        crosswalk, zone_features = run_in_parallel(
            self.spark,
            lambda: materialize(features.crosswalk(units, zones)),
            lambda: materialize(
                features.zone_features(
                    zones, zone_census, latest_businesses, incidents, self.settings
                )
            ),
        )
        return units, features.apportion_fragments(crosswalk, zone_features)

    def units_and_features(self) -> tuple[DataFrame, DataFrame]:
        """Return the unit layer and the final feature table."""
        units, fragments = self.units_and_fragments()
        return units, features.assemble_units(
            units, features.aggregate_unit_measures(fragments, self.settings)
        )

    def build_folder(self, existing_dir: str | None) -> str:
        """Return ``existing_dir`` if set; otherwise build the feature table and return its output folder."""
        if existing_dir:
            return existing_dir
        folder = resolve_output_folder(self.spark, None, "build")
        write_table(self.units_and_features()[1], folder, FEATURE_TABLE)
        return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary path in the shared folder."""
    folder = str(output_dir) if output_dir else new_temp_path(spark, job_name)
    log.info("Writing to %s", folder)
    return folder
