"""Jobs that validate, summarize and export map layers from the persisted feature table.

``output_dir`` is the output folder of a previous build; a job raises a descriptive error if the table or a
required column is missing. If ``output_dir`` is omitted, the table is built and written first.
"""

from pyspark.sql import DataFrame, Row, SparkSession

from tractweave.execution import run_in_parallel, materialize, spread
from tractweave.functions.polygons import BOUNDS
from tractweave.jobs.territory import Territory
from tractweave.operators.grid import index_layer
from tractweave.operators.layers import layer_utm
from tractweave.operators.tabular import require_columns
from tractweave.plans import boundaries, build, maps, reports
from tractweave.plans.boundaries import UNIT_KEY
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import read_feature_table, write_metrics, write_geojson


def _load_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> tuple[DataFrame, str]:
    folder = Territory(spark, data_dir, settings).build_folder(output_dir)
    return read_feature_table(spark, folder), folder


def population_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile the total neighbourhood population against the official control total."""
    feature_table, _ = _load_feature_table(spark, data_dir, output_dir, settings)
    return reports.compute_population_gap(feature_table, settings.control_total)


def business_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top five neighbourhoods by business count, with the overall total and mean diversity."""
    feature_table, _ = _load_feature_table(spark, data_dir, output_dir, settings)
    return reports.build_business_summary(feature_table)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report on feature table quality: schema, missing values, statistics, correlations and rankings."""
    feature_table, folder = _load_feature_table(spark, data_dir, output_dir, settings)
    crs = layer_utm(feature_table).crs if "geometry" in feature_table.columns else None
    write_metrics(
        spark, folder, "structure", {"crs": crs, "columns": dict(feature_table.dtypes)}
    )
    return reports.build_quality_report(feature_table)


def unit_rankings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    k: int = 5,
) -> DataFrame:
    """Return the top ``k`` neighbourhoods by population, businesses and crime, each with all three measures."""
    feature_table, _ = _load_feature_table(spark, data_dir, output_dir, settings)
    return reports.build_leaderboard(feature_table, k)


def quantile_breaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute exact decile breaks of the story map's four measures, for its legends."""
    feature_table, _ = _load_feature_table(spark, data_dir, output_dir, settings)
    return maps.build_story_legend(maps.with_balance_index(feature_table))


def balance_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each neighbourhood on high business density and low crime, and format its map labels."""
    feature_table, _ = _load_feature_table(spark, data_dir, output_dir, settings)
    score_columns = (
        "densidad_negocios_norm",
        "tasa_delitos_km2_norm",
        "indice_equilibrio",
    )
    return maps.with_balance_index(feature_table).select(
        "unit_fid", UNIT_KEY, *score_columns, *maps.LABEL_COLUMNS
    )


def demographic_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bin schooling, internet share and population into six equal intervals, and write the layers as GeoJSON."""
    return build.write_demographic_layers(
        *_load_feature_table(spark, data_dir, output_dir, settings)
    )


def story_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bin the balance index, business, crime and schooling by decile; write the GeoJSON layers and map centre."""
    feature_table, folder = _load_feature_table(spark, data_dir, output_dir, settings)

    def write_layers() -> DataFrame:
        scored = materialize(maps.with_balance_index(feature_table))
        binned = materialize(maps.assign_story_classes(scored))
        write_geojson(
            maps.build_layer_geojson(binned, scored, maps.LABEL_COLUMNS),
            folder,
            "story_layers",
            ["layer_name"],
        )
        return binned

    def compute_map_centre() -> Row:
        return boundaries.map_centre(
            index_layer(spread(feature_table), settings.cell_m)
        ).first()

    require_columns(
        feature_table,
        ["geometry", "verdict", *BOUNDS, *reports.FEATURE_COLUMNS],
        "The feature table",
    )
    binned, centre = run_in_parallel(spark, write_layers, compute_map_centre)
    write_metrics(spark, folder, "map_centre", centre.asDict())
    return binned


def export_geojson_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export every neighbourhood with all its measures as newline-delimited GeoJSON in lon/lat coordinates."""
    feature_table, folder = _load_feature_table(spark, data_dir, output_dir, settings)
    geojson_df = materialize(maps.build_unit_geojson(feature_table))
    write_geojson(geojson_df, folder, "geojson_features")
    return geojson_df
