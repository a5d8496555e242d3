"""Map-ready layers from the final feature table: indices, labels, classes and GeoJSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once, spread
from tractweave.functions.geojson import (
    feature_json,
    to_geojson_geometry,
    geometry_type,
)
from tractweave.functions.polygons import count_parts, polygon_bounds, orient_polygon
from tractweave.functions.projection import reproject_polygon
from tractweave.operators.classification import (
    equal_width_classes,
    minmax_scale,
    quantile_classes,
)
from tractweave.operators.distribution import unpivot_measures, quantile_edges
from tractweave.operators.layers import layer_utm
from tractweave.operators.tabular import require_columns
from tractweave.plans.boundaries import UNIT_KEY, UNIT_NAME
from tractweave.plans.features import PUBLISHED_DECIMALS, UNIT_MEASURES
from tractweave.plans.reports import COMPARISON_DECIMALS, FEATURE_COLUMNS

STORY_MEASURES = (
    "indice_equilibrio",
    "densidad_negocios",
    "tasa_delitos_km2",
    "escolaridad_promedio",
)
DEMOGRAPHIC_MEASURES = ("escolaridad_promedio", "porc_viv_con_internet", "pob_total")

# Added to the scaled crime density so that the balance index is at most 10.
CRIME_OFFSET = 0.1
# Decimal places of each map label.
LABEL_DECIMALS = {
    "pob_total": 0,
    "escolaridad_promedio": 1,
    "num_negocios": 0,
    "densidad_negocios": 1,
    "tasa_delitos_km2": 1,
    "indice_equilibrio": 2,
}
LABEL_COLUMNS = tuple(f"{name}_str" for name in LABEL_DECIMALS)

_FEATURE_TABLE_LABEL = "The feature table"
_CLASS_COLUMNS = ("class_no", "lower_edge", "upper_edge")


def with_balance_index(features: DataFrame) -> DataFrame:
    """Add ``indice_equilibrio`` (scaled business density over scaled crime density) and the ``LABEL_COLUMNS``."""
    require_columns(features, FEATURE_COLUMNS, _FEATURE_TABLE_LABEL)
    scaled = minmax_scale(features, ["densidad_negocios", "tasa_delitos_km2"])
    balance_index = F.col("densidad_negocios_norm") / (
        F.col("tasa_delitos_km2_norm") + CRIME_OFFSET
    )
    labels = {
        label: F.format_number(name, decimals)
        for label, (name, decimals) in zip(LABEL_COLUMNS, LABEL_DECIMALS.items())
    }
    return scaled.withColumn("indice_equilibrio", balance_index).withColumns(labels)


def assign_story_classes(
    features_with_index: DataFrame, n_classes: int = 10
) -> DataFrame:
    """Assign each unit a quantile class for each of the ``STORY_MEASURES``."""
    exact_values = F.create_map(
        *(part for name in STORY_MEASURES for part in (F.lit(name), F.col(name)))
    )
    rounded = features_with_index.withColumns(
        {
            "exact": exact_values,
            **{name: F.round(name, COMPARISON_DECIMALS) for name in STORY_MEASURES},
        }
    )
    return quantile_classes(
        rounded, STORY_MEASURES, ["unit_fid", UNIT_KEY, "exact"], n_classes
    ).selectExpr(
        "unit_fid",
        "measure_name AS layer_name",
        UNIT_KEY,
        "exact[measure_name] AS layer_value",
        *_CLASS_COLUMNS,
    )


def build_story_legend(
    features_with_index: DataFrame, n_classes: int = 10
) -> DataFrame:
    """Return the class edges used by :func:`assign_story_classes`, numbered from 0 in each layer."""
    values = unpivot_measures(features_with_index, STORY_MEASURES).withColumn(
        "value", F.round("value", COMPARISON_DECIMALS)
    )
    edges = quantile_edges(values, ["measure_name"], n_classes)
    return edges.selectExpr(
        "measure_name AS layer_name", "posexplode(edges) AS (edge_no, edge_value)"
    )


def assign_demographic_classes(features: DataFrame, n_classes: int = 6) -> DataFrame:
    """Assign each unit an equal-width class for each of the ``DEMOGRAPHIC_MEASURES``."""
    require_columns(
        features, ["unit_fid", UNIT_KEY, *DEMOGRAPHIC_MEASURES], _FEATURE_TABLE_LABEL
    )
    decimals = max(PUBLISHED_DECIMALS.values())
    return equal_width_classes(
        features, DEMOGRAPHIC_MEASURES, ["unit_fid", UNIT_KEY], n_classes, decimals
    ).selectExpr(
        "unit_fid",
        "measure_name AS layer_name",
        UNIT_KEY,
        "value AS layer_value",
        *_CLASS_COLUMNS,
    )


def _with_lon_lat_outline(features: DataFrame) -> DataFrame:
    utm = layer_utm(require_columns(features, ["geometry"], _FEATURE_TABLE_LABEL))
    oriented = spread(features).withColumn("outline", orient_polygon("geometry"))
    return evaluate_once(
        oriented, outline=reproject_polygon("outline", utm.to_degrees())
    )


def build_unit_geojson(features: DataFrame) -> DataFrame:
    """Build one lon/lat GeoJSON feature per unit with all its measures, plus geometry summary columns."""
    reprojected = _with_lon_lat_outline(
        require_columns(features, FEATURE_COLUMNS, _FEATURE_TABLE_LABEL)
    )
    bounds = zip(
        ("min_lon", "min_lat", "max_lon", "max_lat"), polygon_bounds("outline").values()
    )
    key = F.col(UNIT_KEY).cast("string").alias(UNIT_KEY)
    return reprojected.select(
        "unit_fid",
        key,
        geometry_type("outline").alias("geometry_type"),
        count_parts("outline")["n_points"].alias("n_points"),
        *(bound.alias(name) for name, bound in bounds),
        feature_json(
            to_geojson_geometry("outline"), key, UNIT_NAME, *UNIT_MEASURES
        ).alias("feature_json"),
    )


def build_layer_geojson(
    unit_classes: DataFrame, features: DataFrame, properties: Sequence[str] = ()
) -> DataFrame:
    """Build one GeoJSON feature per unit and layer. Each geometry is converted once and reused across layers."""
    geometries = _with_lon_lat_outline(features).select(
        "unit_fid",
        UNIT_NAME,
        *properties,
        to_geojson_geometry("outline").alias("outline"),
    )
    key = F.col(UNIT_KEY).cast("string").alias(UNIT_KEY)
    geojson = feature_json(
        F.col("outline"),
        key,
        UNIT_NAME,
        "layer_name",
        "layer_value",
        *_CLASS_COLUMNS,
        *properties,
    )
    return (
        geometries.hint("merge")
        .join(unit_classes, "unit_fid")
        .select("layer_name", geojson.alias("feature_json"))
    )
