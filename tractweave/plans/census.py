"""Parse census blocks and aggregate them to zones and higher geographic levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.functions.numbers import parse_number, sum_or_zero
from tractweave.functions.text import geo_key, extract_key_part, pad_code
from tractweave.operators.distribution import describe, unpivot_measures
from tractweave.operators.interpolation import ratio_of_sums
from tractweave.operators.profiling import STATISTICS
from tractweave.operators.tabular import aggregate_by_spec, select_renamed, union_all
from tractweave.settings import Settings

COUNT_COLUMNS = ("pob_total", "viviendas_totales", "viv_con_internet")
_LEVELS = ("locality", "municipality", "state")


def parse_rows(raw_df: DataFrame, settings: Settings, *extra_cols: str) -> DataFrame:
    """Parse census measures as numbers and drop rows without a zone key. Block 000 marks a subtotal."""
    return (
        evaluate_once(raw_df, cvegeo=geo_key("entidad", "mun", "loc", "ageb"))
        .select(
            "cvegeo",
            *extra_cols,
            pad_code(F.col("mza"), 3).eqNullSafe("000").alias("is_subtotal"),
            (pad_code(F.col("ageb"), 4) != "0000").alias("is_in_zone"),
            *(parse_number(name).alias(name) for name in settings.census_columns),
        )
        .filter("cvegeo IS NOT NULL")
    )


def parse_block_rows(
    raw_df: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Parse block-level rows, excluding subtotals to avoid double counting."""
    return (
        parse_rows(raw_df, settings, *extra_cols)
        .filter("NOT is_subtotal")
        .drop("is_subtotal", "is_in_zone")
    )


def _standardize_blocks(raw_df: DataFrame, settings: Settings) -> DataFrame:
    return select_renamed(
        parse_block_rows(raw_df, settings),
        {"cvegeo": "cvegeo", **settings.census_columns},
    )


def aggregate_by_zone(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate blocks to one row per zone key. A fully suppressed zone has sums of 0 and a null mean."""
    return aggregate_by_spec(
        _standardize_blocks(raw_df, settings), "cvegeo", settings.census_aggregation
    )


def attach_census(zones: DataFrame, census: DataFrame) -> DataFrame:
    """Inner join zones to census data. Zones that share a key each get the full values for that key."""
    return zones.join(census, "cvegeo")


def match_summary(zones: DataFrame, census: DataFrame) -> DataFrame:
    """Return a single row counting matched zones, unmatched zones and census keys without a zone."""
    tagged_dfs = zones.selectExpr("cvegeo", "true AS is_zone"), census.selectExpr(
        "cvegeo", "pob_total", "true AS is_census"
    )
    key_stats = (
        union_all(tagged_dfs)
        .groupBy("cvegeo")
        .agg(
            F.count("is_zone").alias("zones"),
            (F.count("is_census") > 0).alias("in_census"),
            F.sum("pob_total").alias("people"),
        )
    )
    return key_stats.agg(
        sum_or_zero("zones").alias("n_zones"),
        sum_or_zero(F.expr("IF(in_census, zones, 0)")).alias("n_matched"),
        sum_or_zero(F.expr("IF(in_census, 0, zones)")).alias("n_unmatched"),
        F.count_if(F.col("zones") == 0).alias("n_census_only"),
        sum_or_zero(F.expr("IF(zones = 0, people, 0)")).alias("population_census_only"),
    )


def reconcile_subtotals(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compare each zone's published population subtotal with the sum of its blocks."""
    totals = (
        parse_rows(raw_df, settings)
        .withColumnsRenamed(dict(settings.census_columns))
        .filter("is_in_zone")
        .groupBy("cvegeo")
        .agg(
            F.count_if(~F.col("is_subtotal")).alias("n_blocks"),
            sum_or_zero(F.expr("IF(is_subtotal, NULL, pob_total)")).alias(
                "block_population"
            ),
            F.max(F.expr("IF(is_subtotal, pob_total, NULL)")).alias(
                "subtotal_population"
            ),
        )
    )
    block_sum = F.col("block_population")
    subtotal = F.col("subtotal_population")
    outcome = (
        F.when(subtotal.isNull(), "no_subtotal")
        .when(block_sum == subtotal, "equal")
        .when(block_sum < subtotal, "blocks_lower")
        .otherwise("blocks_higher")
    )
    return totals.withColumn("outcome", outcome)


def roll_up(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute totals and weighted indicators per locality, municipality and state, and overall.

    Blocks are pre-aggregated by zone, so only zone rows are exploded across the four levels.
    """
    zone_totals = (
        _standardize_blocks(raw_df, settings)
        .groupBy("cvegeo")
        .agg(
            F.count("*").alias("n_blocks"),
            *(sum_or_zero(name).alias(name) for name in COUNT_COLUMNS),
            F.expr("sum(escolaridad_promedio * pob_total)").alias("school_years"),
            F.expr("sum(IF(escolaridad_promedio IS NULL, NULL, pob_total))").alias(
                "schooled_people"
            ),
        )
    )
    keys_by_level = {
        level: extract_key_part(F.col("cvegeo"), level) for level in _LEVELS
    } | {"total": F.lit("all")}
    levels = F.array(
        *(
            F.struct(F.lit(level).alias("geo_level"), key.alias("geo_key"))
            for level, key in keys_by_level.items()
        )
    )
    internet_pct = ratio_of_sums(
        "viv_con_internet", "viviendas_totales", settings.epsilon, 100
    )
    return (
        zone_totals.select("*", F.inline(levels))
        .groupBy("geo_level", "geo_key")
        .agg(
            F.sum("n_blocks").alias("n_blocks"),
            F.count("*").alias("n_zones"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            F.try_divide(F.sum("school_years"), F.sum("schooled_people")).alias(
                "escolaridad_ponderada"
            ),
            internet_pct.alias("porc_viv_con_internet"),
        )
    )


def describe_by_municipality(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute summary statistics for each raw block-level measure by municipality."""
    blocks = parse_block_rows(raw_df, settings).withColumn(
        "municipality", extract_key_part(F.col("cvegeo"), "municipality")
    )
    unpivoted = unpivot_measures(
        blocks, list(settings.census_columns), ["municipality"]
    )
    return describe(unpivoted, ["municipality", "measure_name"]).selectExpr(
        "municipality",
        "measure_name",
        "n_values",
        "n_total - n_values AS n_missing",
        *STATISTICS,
    )
