"""Jobs that profile the raw tables before downstream processing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractweave.execution import run_in_parallel
from tractweave.jobs.territory import Territory, resolve_output_folder
from tractweave.operators import profiling
from tractweave.operators.tabular import union_all
from tractweave.plans.build import ROW_TABLES
from tractweave.settings import DEFAULT_SETTINGS, Settings
from tractweave.sources.outputs import write_metrics, write_table
from tractweave.sources.tables import InputTables

# Raw string columns that are expected to contain numbers or codes.
MIXED_TYPE_COLUMNS = {
    "census_blocks": ("pobtot", "graproes", "vivtot", "vph_inter"),
    "business_records": ("latitud", "longitud", "cve_ageb", "personal_ocupado_estrato"),
}
PRICE_COLUMNS = ("property_type", "area_m2", "price", "latitud", "longitud")
DESCRIPTIVE_COLUMNS = (
    "nombre_establecimiento",
    "cve_scian",
    "personal_ocupado_estrato",
    "codigo_postal",
    "cve_ageb",
)
TIME_COLUMNS = {
    "crime_reports": ("fecha_hecho", "received_at"),
    "property_prices": ("observed_on",),
}
SAMPLED_COLUMNS = ("nombre_establecimiento", "latitud", "cve_ageb")


def table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw column's data type and null and infinite value counts, and write each layer's CRS counts."""
    folder = resolve_output_folder(spark, output_dir, "profile")

    def build_profile(table_name: str) -> DataFrame:
        df = InputTables(spark, data_dir).read_as_stored(table_name)
        if "geom" in df.columns:
            write_table(
                df.groupBy("crs").agg(F.count("*").alias("n_rows")),
                folder,
                f"{table_name}_crs",
            )
            write_metrics(
                spark,
                folder,
                table_name,
                {"geometry_column": "geom", "crs_table": f"{table_name}_crs"},
            )
        return profiling.profile_table(df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return union_all(
        run_in_parallel(
            spark,
            *(partial(build_profile, table_name) for table_name in ROW_TABLES.values()),
        )
    )


def column_profile(
    spark: SparkSession,
    data_dir: str,
    table: str = "property_prices",
    columns: tuple[str, ...] = PRICE_COLUMNS,
) -> DataFrame:
    """Profile the given columns: exact counts, plus quartiles or the most frequent value."""
    count_columns = ("n_total", "n_non_null", "n_null", "n_distinct")
    profile = profiling.profile_columns(
        InputTables(spark, data_dir).read_as_stored(table), columns
    )
    return profile.select(
        "column_name", *count_columns, *profiling.STATISTICS, "top_value", "top_count"
    )


def date_column_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile the date and timestamp columns as temporal values: exact counts, range, mean and quartiles."""
    territory = Territory(spark, data_dir, settings)

    def build_profile(table_name: str, columns: tuple[str, ...]) -> DataFrame:
        df = (
            territory.business_history()
            if table_name == "clean_businesses"
            else territory.read(table_name)
        )
        return profiling.profile_time_columns(df, columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    columns_by_table = TIME_COLUMNS | {"clean_businesses": ("snapshot",)}
    return union_all(
        run_in_parallel(
            spark, *(partial(build_profile, *item) for item in columns_by_table.items())
        )
    )


def value_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integer, decimal and other text values in raw columns to detect mixed types."""
    tables = InputTables(spark, data_dir)
    return union_all(
        profiling.count_value_types(tables.read(table_name), columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, columns in MIXED_TYPE_COLUMNS.items()
    )


def top_values(
    spark: SparkSession,
    data_dir: str,
    table: str = "business_records",
    columns: tuple[str, ...] = DESCRIPTIVE_COLUMNS,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` most frequent values of each column."""
    return profiling.top_values(
        InputTables(spark, data_dir).read_as_stored(table), columns, k
    )


def sample_non_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "business_records",
    columns: tuple[str, ...] = SAMPLED_COLUMNS,
    size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Return a random sample of each column's non-null values, deterministic for a given ``seed``."""
    return profiling.sample_non_null(
        InputTables(spark, data_dir).read_as_stored(table), columns, size, seed
    )


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 3) -> DataFrame:
    """Return the first ``n_rows`` neighbourhood records ordered by ID, without the geometry column."""
    return (
        InputTables(spark, data_dir)
        .read("unit_polygons")
        .drop("geom")
        .orderBy("unit_fid")
        .limit(n_rows)
    )
