"""End-to-end feature pipeline that turns raw inputs into one row per neighbourhood."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel, materialize, spread
from tractweave.operators.grid import index_layer
from tractweave.operators.tabular import latest_rows, union_all
from tractweave.plans import businesses, census, crime, features, maps, reports
from tractweave.plans.boundaries import prepare_units, prepare_zones
from tractweave.settings import Settings
from tractweave.sources.delimited import CRIME_COLUMNS
from tractweave.sources.files import DecodeResult, skipped_files
from tractweave.sources.outputs import FEATURE_TABLE, write_metrics, write_geojson
from tractweave.sources.tables import InputTables
from tractweave.storage.stages import StageStore

# Pipeline stages in order, mapped to their input dependencies.
STAGES = {
    "prepare_zones": ("settings", "zones"),
    "census_by_zone": ("settings", "census"),
    "prepare_units": ("settings", "units"),
    "clean_businesses": ("settings", "businesses"),
    "prepare_incidents": ("settings", "crime"),
    "zone_features": ("settings", "zones", "census", "businesses", "crime"),
    "weighted_fragments": (
        "settings",
        "zones",
        "census",
        "businesses",
        "crime",
        "units",
    ),
    FEATURE_TABLE: ("settings", "zones", "census", "businesses", "crime", "units"),
}
# Source table for each input, for row-based and file-based builds respectively.
ROW_TABLES = {
    "zones": "zone_polygons",
    "units": "unit_polygons",
    "census": "census_blocks",
    "businesses": "business_records",
    "crime": "crime_reports",
}
FILE_TABLES = {
    "zones": "layer_files",
    "units": "layer_files",
    "census": "census_files",
    "businesses": "business_archives",
    "crime": "crime_files",
}
ZONE_FIELDS = ("cve_ent", "cve_mun", "cve_loc", "cve_ageb")
UNIT_FIELDS = ("cveut", "nomut", "nomdt")


class Inputs(NamedTuple):
    """The five raw inputs. ``businesses`` holds unparsed directory records with a ``snapshot`` column."""

    zones: DataFrame
    units: DataFrame
    census: DataFrame
    businesses: DataFrame
    crime: DataFrame


def inputs_from_rows(tables: InputTables, settings: Settings) -> Inputs:
    def read_input(name: str) -> DataFrame:
        df = tables.read(ROW_TABLES[name])
        return (
            businesses.BusinessDirectory(df, settings).dated()
            if name == "businesses"
            else df
        )

    return Inputs(
        *run_in_parallel(
            tables.spark, *(partial(read_input, name) for name in Inputs._fields)
        )
    )


def inputs_from_files(
    layer_result: DecodeResult,
    census_result: DecodeResult,
    business_result: DecodeResult,
    crime_result: DecodeResult,
    settings: Settings,
) -> tuple[Inputs, DataFrame]:
    """Build the inputs from four kinds of decoded files. Also return the skipped files with their skip reasons."""

    def extract_layer(name: str, fid_col: str, fields: tuple[str, ...]) -> DataFrame:
        layer_df = layer_result.records.filter(F.col("layer_path").endswith(f"/{name}"))
        columns = {field: F.col("attributes")[field] for field in fields}
        other_attributes = F.map_filter(
            "attributes", lambda field, _: ~field.isin(*fields)
        )
        return layer_df.withColumns(
            {
                fid_col: F.struct("layer_path", "record_no"),
                **columns,
                "attributes": other_attributes,
            }
        )

    inputs = Inputs(
        zones=extract_layer(settings.zone_layer, "zone_fid", ZONE_FIELDS),
        units=extract_layer(settings.unit_layer, "unit_fid", UNIT_FIELDS),
        census=census_result.records,
        businesses=business_result.records,
        crime=crime_result.records,
    )
    return inputs, union_all(
        skipped_files(result.audit)
        for result in (layer_result, census_result, business_result, crime_result)
    )


def fingerprints(
    tables: InputTables, source_tables: dict[str, str], settings: Settings
) -> dict[str, str]:
    """Return the input and settings fingerprints that :class:`StageStore` uses to detect changes."""
    digests = tables.fingerprints(*set(source_tables.values()))
    return {name: digests[table] for name, table in source_tables.items()} | {
        "settings": settings.to_json()
    }


def materialize_stages(
    inputs: Inputs, stage_store: StageStore, settings: Settings
) -> DataFrame:
    """Write or reuse the full business history and each of the ``STAGES``, and return the feature table."""

    def run_stage(
        name: str, build_fn: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return stage_store.table(name, STAGES[name], build_fn, partition_by)

    def build_indexed_layer(
        name: str, prepare_fn: Callable[..., DataFrame], raw_df: DataFrame
    ) -> DataFrame:
        return index_layer(
            run_stage(
                name, lambda: prepare_fn(spread(raw_df), settings.utm, validate=True)
            ),
            settings.cell_m,
        )

    def clean_history() -> DataFrame:
        consolidate = partial(businesses.consolidate, inputs.businesses)
        history = stage_store.table(
            "consolidate_snapshots",
            STAGES["clean_businesses"],
            consolidate,
            ["snapshot"],
        )
        return run_stage(
            "clean_businesses",
            lambda: businesses.clean_business_records(history, settings),
            partition_by=["snapshot"],
        )

    zones, units, business_history, census_by_zone, incidents = run_in_parallel(
        stage_store.spark,
        lambda: build_indexed_layer("prepare_zones", prepare_zones, inputs.zones),
        lambda: build_indexed_layer("prepare_units", prepare_units, inputs.units),
        clean_history,
        lambda: run_stage(
            "census_by_zone", lambda: census.aggregate_by_zone(inputs.census, settings)
        ),
        lambda: run_stage(
            "prepare_incidents",
            lambda: crime.incidents(inputs.crime, settings).select(*CRIME_COLUMNS),
        ),
    )

    def build_zone_features() -> DataFrame:
        return features.zone_features(
            zones,
            census_by_zone,
            latest_rows(business_history, "snapshot"),
            incidents,
            settings,
        )

    def build_crosswalk_if_needed() -> DataFrame | None:
        is_needed = not stage_store.can_reuse(
            "weighted_fragments", STAGES["weighted_fragments"]
        )
        return materialize(features.crosswalk(units, zones)) if is_needed else None

    zone_features, crosswalk = run_in_parallel(
        stage_store.spark,
        lambda: run_stage("zone_features", build_zone_features),
        build_crosswalk_if_needed,
    )
    fragments = run_stage(
        "weighted_fragments",
        lambda: features.apportion_fragments(crosswalk, zone_features),
    )
    return run_stage(
        FEATURE_TABLE,
        lambda: features.assemble_units(
            units, features.aggregate_unit_measures(fragments, settings)
        ),
    )


def run_build(inputs: Inputs, stage_store: StageStore, settings: Settings) -> DataFrame:
    """Write the full history, all stages, the demographic map layers and two reports. Return the feature table."""
    feature_table = materialize_stages(inputs, stage_store, settings)
    _, match_metrics, population_metrics = run_in_parallel(
        stage_store.spark,
        lambda: write_demographic_layers(feature_table, stage_store.folder),
        lambda: census.match_summary(
            stage_store.read("prepare_zones"), stage_store.read("census_by_zone")
        ).first(),
        lambda: reports.compute_population_gap(
            feature_table, settings.control_total
        ).first(),
    )
    write_metrics(
        stage_store.spark, stage_store.folder, "census_matches", match_metrics.asDict()
    )
    write_metrics(
        stage_store.spark, stage_store.folder, "population", population_metrics.asDict()
    )
    return feature_table


def write_demographic_layers(feature_table: DataFrame, output_dir: str) -> DataFrame:
    """Write the demographic layers as GeoJSON and return their class assignments."""
    classified = maps.assign_demographic_classes(feature_table)
    write_geojson(
        maps.build_layer_geojson(classified, feature_table),
        output_dir,
        "demographic_layers",
        ["layer_name"],
    )
    return classified
