"""Jobs that run the feature pipeline end to end or one stage at a time."""

import uuid
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel, materialize, stage
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators.tabular import with_global_aggregates
from tractweave.plans import apportionment, build, census, crime, features
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.plans.reports import FEATURE_COLUMNS
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.archives import read_archives
from tractweave.sources.csv_folders import scan_census_folder, scan_crime_folder
from tractweave.sources.delimited import read_census_files, read_crime_files
from tractweave.sources.files import (
    DecodeResult,
    read_binary_files,
    log_skipped,
    report_skipped,
    skipped_files,
)
from tractweave.sources.outputs import write_metrics
from tractweave.sources.shapefiles import read_shapefiles
from tractweave.sources.tables import InputTables
from tractweave.storage.stages import CompletionMarker, StageStore


def build_unit_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    resume: bool = False,
) -> DataFrame:
    """Build neighbourhood features from boundaries, census blocks, business snapshots and crime reports.

    Writes both business history tables, every stage, the final table with its geometry, the
    demographic map layers, and reports on zones without census data and on the total
    population. Existing outputs are overwritten. With ``resume``, stages already completed with the
    same inputs and settings are reused.
    """
    inputs, fingerprints = _load_inputs_and_fingerprints(
        InputTables(spark, data_dir), settings
    )
    stage_store = StageStore(
        spark,
        resolve_output_folder(spark, output_dir, "build"),
        fingerprints,
        reuse=resume,
    )
    return build.run_build(inputs, stage_store, settings).select(*FEATURE_COLUMNS)


def _load_inputs_and_fingerprints(
    tables: InputTables, settings: Settings
) -> tuple[build.Inputs, dict[str, str]]:
    return run_in_parallel(
        tables.spark,
        lambda: build.inputs_from_rows(tables, settings),
        lambda: build.fingerprints(tables, build.ROW_TABLES, settings),
    )


def build_unit_features_full_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the build with businesses grouped by full zone key to avoid collisions between short codes."""
    return build_unit_features(
        spark, data_dir, output_dir, replace(settings, business_key="cvegeo")
    )


def build_unit_features_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the build directly from raw shapefiles, CSV files and ZIP archives.

    Writes the same outputs as :func:`build_unit_features`, plus a report of skipped files and their reasons.
    """
    tables = InputTables(spark, data_dir)
    *decoded, fingerprints = run_in_parallel(
        spark,
        lambda: read_shapefiles(tables.read("layer_files"), settings.utm),
        lambda: read_census_files(
            tables.read("census_files"), list(settings.census_columns)
        ),
        lambda: read_archives(tables.read("business_archives"), settings),
        lambda: read_crime_files(tables.read("crime_files")),
        lambda: build.fingerprints(tables, build.FILE_TABLES, settings),
    )
    stage_store = StageStore(
        spark,
        resolve_output_folder(spark, output_dir, "build"),
        fingerprints,
        reuse=False,
    )
    return _build_from_decoded(decoded, stage_store, settings)


def build_unit_features_from_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    census_glob: str = "census*.csv",
    crime_glob: str = "reports*.csv",
    multi_line: bool = False,
) -> DataFrame:
    """Run the build on raw files found by searching a folder recursively with file name globs.

    CSV files can be any size and are split across tasks. Set ``multi_line`` if their fields can contain
    line breaks.
    """
    layer_glob = f"{{{settings.zone_layer},{settings.unit_layer}}}.*"
    decoded = run_in_parallel(
        spark,
        lambda: read_shapefiles(
            read_binary_files(spark, data_dir, layer_glob), settings.utm
        ),
        lambda: scan_census_folder(
            spark, data_dir, census_glob, list(settings.census_columns), multi_line
        ),
        lambda: read_archives(read_binary_files(spark, data_dir, "*.zip"), settings),
        lambda: scan_crime_folder(spark, data_dir, crime_glob, multi_line),
    )
    # These stages are never reused, so their fingerprints only need to be unique to this run.
    fingerprints = dict.fromkeys([*build.FILE_TABLES, "settings"], uuid.uuid4().hex)
    stage_store = StageStore(
        spark,
        resolve_output_folder(spark, output_dir, "build"),
        fingerprints,
        reuse=False,
    )
    return _build_from_decoded(decoded, stage_store, settings)


def _build_from_decoded(
    decoded: list[DecodeResult], stage_store: StageStore, settings: Settings
) -> DataFrame:
    inputs, skipped = build.inputs_from_files(*decoded, settings)
    feature_table, _ = run_in_parallel(
        stage_store.spark,
        lambda: build.run_build(inputs, stage_store, settings),
        lambda: report_skipped(skipped, stage_store.folder),
    )
    return feature_table.select("layer_path", "record_no", *FEATURE_COLUMNS[1:])


class _SimulatedFailure(Exception):
    """Raised to abort the first run when simulating failure recovery."""


class _FailingStages(StageStore):
    """Stage store that fails at ``stop_at``, after writing the data files but before the completion marker."""

    def __init__(self, stop_at: str, *args):
        super().__init__(*args, reuse=False)
        self.stop_at = stop_at

    def record(self, name: str, completion: CompletionMarker) -> None:
        if name == self.stop_at:
            raise _SimulatedFailure(name)
        super().record(name, completion)


def resume_feature_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stop_at: str = "zone_features",
) -> DataFrame:
    """Simulate a failure in the ``stop_at`` stage, resume the build, and report which run wrote each stage."""
    inputs, fingerprints = _load_inputs_and_fingerprints(
        InputTables(spark, data_dir), settings
    )
    store_args = spark, resolve_output_folder(spark, output_dir, "build"), fingerprints
    with suppress(_SimulatedFailure):
        build.materialize_stages(inputs, _FailingStages(stop_at, *store_args), settings)
    stage_store = StageStore(*store_args, reuse=True)
    build.materialize_stages(inputs, stage_store, settings)
    return stage_store.inventory(build.STAGES)


def economic_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count businesses and distinct activities by zone in the latest snapshot, in total and per square kilometre."""
    territory = Territory(spark, data_dir, settings)
    zones, latest_businesses = run_in_parallel(
        spark, territory.zones, territory.newest_businesses
    )
    features_df = features.with_economic_features(
        features.zone_attributes(zones), zones, latest_businesses, settings
    )
    measure_columns = (
        "num_negocios",
        "indice_diversidad",
        "densidad_negocios",
        "densidad_diversidad",
    )
    return features_df.select(
        "zone_fid", "cvegeo", "cve_ageb", "ageb_area_km2", *measure_columns
    )


def security_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count high-impact incidents by zone across all dates, in total and per square kilometre."""
    territory = Territory(spark, data_dir, settings)
    zones, incidents = run_in_parallel(spark, territory.zones, territory.incidents)
    features_df = features.with_security_features(
        features.zone_attributes(zones), zones, incidents, settings
    )
    return features_df.select(
        "zone_fid",
        "cvegeo",
        "ageb_area_km2",
        "conteo_delitos_alto_impacto",
        "tasa_delitos_km2",
    )


def zone_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Join census, business and crime measures by zone, and write metrics on zones without census data."""
    territory = Territory(spark, data_dir, settings)
    zones, latest_businesses, zone_census = run_in_parallel(
        spark,
        territory.zones,
        territory.newest_businesses,
        lambda: materialize(territory.census()),
    )
    match_metrics = census.match_summary(zones, zone_census).first()
    write_metrics(
        spark,
        resolve_output_folder(spark, output_dir, "zones"),
        "census_matches",
        match_metrics.asDict(),
    )
    return features.zone_features(
        zones, zone_census, latest_businesses, territory.incidents(), settings
    )


def zone_figures_from_csv(
    spark: SparkSession,
    data_dir: str,
    census_path: str,
    crime_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute census and crime measures by zone from two CSV files of any size, each split across tasks.

    Fields may contain line breaks. Every output row includes the record counts of both files.
    """
    zones, (blocks, _), (reports, audit) = run_in_parallel(
        spark,
        Territory(spark, data_dir, settings).zones,
        lambda: scan_census_folder(
            spark, census_path, "*", list(settings.census_columns), multi_line=True
        ),
        lambda: scan_crime_folder(spark, crime_path, "*", multi_line=True),
    )
    log_skipped(skipped_files(audit))
    blocks = stage(blocks, "census")
    localities = (
        census.parse_block_rows(blocks, settings, "nom_loc")
        .groupBy("cvegeo")
        .agg(F.max("nom_loc").alias("nom_loc"))
    )
    zone_census = localities.join(census.aggregate_by_zone(blocks, settings), "cvegeo")
    features_df = features.zone_attributes(zones).join(zone_census, "cvegeo", "left")
    features_df = features.with_security_features(
        features_df, zones, crime.incidents(reports, settings), settings
    )
    features_df = with_global_aggregates(
        features_df, of=blocks, n_census_records=F.count("*")
    )
    features_df = with_global_aggregates(
        features_df, of=reports, n_crime_records=F.count("*")
    )
    return features_df.select(
        "zone_fid",
        *zone_census.columns,
        "conteo_delitos_alto_impacto",
        "n_census_records",
        "n_crime_records",
    )


def weighted_fragments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each neighbourhood-zone intersection with its area-weighted share of the zone's counts."""
    apportioned_columns = [
        name + features.APPORTIONED_SUFFIX for name in features.COUNT_COLUMNS
    ]
    _, fragments = Territory(spark, data_dir, settings).units_and_fragments()
    return fragments.select(
        "unit_fid",
        "zone_fid",
        UNIT_KEY,
        "cvegeo",
        "fragmento_area",
        "peso_area",
        *apportioned_columns,
        "escolaridad_x_pob",
    )


def aggregate_to_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate fragments by neighbourhood key into the eleven measures, without rounding."""
    _, fragments = Territory(spark, data_dir, settings).units_and_fragments()
    return features.aggregate_unit_measures(fragments, settings)


def zone_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether each zone's population is unallocated or partially, fully or over-allocated to neighbourhoods."""
    territory = Territory(spark, data_dir, settings)
    (zones, units), zone_census = run_in_parallel(
        spark, territory.zones_and_units, territory.census
    )
    return apportionment.zone_coverage(zones, units, zone_census)


def direct_vs_interpolated(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare direct business counts per neighbourhood with counts interpolated using the short and full zone keys."""
    territory = Territory(spark, data_dir, settings)
    (zones, units), latest_businesses = run_in_parallel(
        spark, territory.zones_and_units, territory.newest_businesses
    )
    return apportionment.interpolation_error(
        zones, units, territory.census(), latest_businesses, settings
    )


def grid_population(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    cell_m: float = 500,
) -> DataFrame:
    """Apportion each zone's population and dwellings to the square grid cells it intersects."""
    territory = Territory(spark, data_dir, settings)
    return apportionment.grid_population(
        territory.zones(validate=True), territory.census(), cell_m
    )


def smooth_population_surface(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    cell_m: float = 200,
    tolerance: float = 1e-4,
    max_passes: int = 1000,
) -> DataFrame:
    """Estimate neighbourhood populations by pycnophylactic interpolation, which preserves zone totals.

    ``pob_smooth`` is the smoothed estimate, ``pob_even`` the uniform-density estimate, and ``pob_shift``
    their difference. Smoothing converges when the fraction of each zone's population moved in one pass
    is below ``tolerance``.
    """
    territory = Territory(spark, data_dir, settings)
    zones, units = territory.zones_and_units()
    return apportionment.smooth_population(
        zones, units, territory.census(), cell_m, tolerance, max_passes
    )
