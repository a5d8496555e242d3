"""Conversion between WGS84 lon/lat and UTM metres, as Spark expressions.

The formulas are the fourth-order Krüger series, which is accurate to well under a micrometre
inside a zone (Karney, "Transverse Mercator with an accuracy of a few nanometers", 2011).

A conversion is a list of steps. Each step defines named SQL expressions and references those of the
previous step as ``p.<name>``, so none is evaluated twice. Points and polygon vertices go through the
same steps, so a point and a vertex that are equal in degrees are bitwise identical in metres.
"""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LON_LAT_CRS = "EPSG:4326"
UTM_CODE_PATTERN = "EPSG:32([67])(0[1-9]|[1-5][0-9]|60)"

ProjectionStep = dict[str, str]

# WGS84 ellipsoid parameters and UTM grid constants.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0
SOUTHERN_FALSE_NORTHING = 10_000_000.0

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RADIUS = SCALE_FACTOR * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_FORWARD_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_INVERSE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_LATITUDE_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)
_EAST_TERM = "cos({k} * p.xi) * sinh({k} * p.eta)"
_NORTH_TERM = "sin({k} * p.xi) * cosh({k} * p.eta)"


def _series_sql(coefficients: Sequence[float], term_template: str) -> str:
    terms = (
        f"{coefficient!r}D * {term_template.format(k=2 * order)}"
        for order, coefficient in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"


def _struct_sql(fields: Iterable[tuple[str, str]]) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for name, value in fields)})"


class UtmZone:
    """A WGS84 UTM zone identified by its EPSG code, such as ``EPSG:32614`` for zone 14N."""

    def __init__(self, crs: str):
        crs_match = re.fullmatch(UTM_CODE_PATTERN, crs)
        if not crs_match:
            raise ValueError(
                f"{crs!r} is not a WGS84 UTM zone (EPSG:32601-32660 or EPSG:32701-32760)"
            )
        is_southern = crs_match[1] == "7"
        self.crs = crs
        self.meridian = 6.0 * int(crs_match[2]) - 183
        self.false_northing = SOUTHERN_FALSE_NORTHING if is_southern else 0.0
        self.latitudes = (-80.0, 0.0) if is_southern else (0.0, 84.0)

    def covers(self, lon: str = "longitud", lat: str = "latitud") -> Column:
        """Check whether a lon/lat point lies within this zone's area of use."""
        west, east, (south, north) = (
            self.meridian - 3,
            self.meridian + 3,
            self.latitudes,
        )
        return F.expr(
            f"{lon} >= {west}D AND {lon} <= {east}D AND {lat} >= {south}D AND {lat} <= {north}D"
        )

    def to_metres(self) -> list[ProjectionStep]:
        isometric_latitude = (
            f"atanh(p.sine) - {_ECCENTRICITY!r}D * atanh({_ECCENTRICITY!r}D * p.sine)"
        )
        return [
            dict(sine="sin(radians(p.y))", turn=f"radians(p.x - ({self.meridian}D))"),
            dict(tangent=f"sinh({isometric_latitude})", turn="p.turn"),
            dict(
                xi="atan2(p.tangent, cos(p.turn))",
                eta="atanh(sin(p.turn) / sqrt(1 + p.tangent * p.tangent))",
            ),
            dict(
                x=f"{FALSE_EASTING}D + {_RADIUS!r}D * (p.eta + {_series_sql(_FORWARD_COEFFICIENTS, _EAST_TERM)})",
                y=f"{self.false_northing}D + {_RADIUS!r}D * (p.xi + {_series_sql(_FORWARD_COEFFICIENTS, _NORTH_TERM)})",
            ),
        ]

    def to_degrees(self) -> list[ProjectionStep]:
        return [
            dict(
                xi=f"(p.y - {self.false_northing}D) / {_RADIUS!r}D",
                eta=f"(p.x - {FALSE_EASTING}D) / {_RADIUS!r}D",
            ),
            dict(
                xi=f"p.xi - {_series_sql(_INVERSE_COEFFICIENTS, _NORTH_TERM)}",
                eta=f"p.eta - {_series_sql(_INVERSE_COEFFICIENTS, _EAST_TERM)}",
            ),
            dict(
                chi="asin(sin(p.xi) / cosh(p.eta))",
                turn="atan2(sinh(p.eta), cos(p.xi))",
            ),
            dict(
                x=f"{self.meridian}D + degrees(p.turn)",
                y=f"degrees(p.chi + {_series_sql(_LATITUDE_COEFFICIENTS, 'sin({k} * p.chi)')})",
            ),
        ]


def any_zone_to_degrees(crs: str) -> list[ProjectionStep]:
    """Return the :meth:`UtmZone.to_degrees` steps for the zone in each row's ``crs`` column.

    Zones differ only in their central meridian and false northing.
    """
    false_northing = (
        f"IF(startswith({crs}, 'EPSG:327'), {SOUTHERN_FALSE_NORTHING}D, 0D)"
    )
    return [
        dict(x="p.x", y=f"p.y - {false_northing}"),
        *UtmZone("EPSG:32631").to_degrees(),
        dict(x=f"p.x + 6 * (int(right({crs}, 2)) - 31)", y="p.y"),
    ]


def reproject_polygon(polygon: str, steps: Sequence[ProjectionStep]) -> Column:
    """Reproject every vertex of a polygon column."""
    ring_sql = "ring"
    for step in steps:
        ring_sql = f"transform({ring_sql}, p -> {_struct_sql(step.items())})"
    return F.expr(
        f"transform({polygon}, piece -> transform(piece, ring -> {ring_sql}))"
    )


def reproject_points(
    df: DataFrame,
    steps: Sequence[ProjectionStep],
    source: tuple[str, str],
    target: tuple[str, str],
) -> DataFrame:
    """Reproject the ``source`` columns into two new ``target`` columns, both in (x, y) order."""
    step_exprs = {
        f"_step{index}_{name}": (
            expr.replace("p.", f"_step{index - 1}_") if index else expr
        )
        for index, step in enumerate([dict(zip("xy", source)), *steps])
        for name, expr in step.items()
    }
    result_struct = _struct_sql(
        (name, step_exprs.pop(f"_step{len(steps)}_{axis}"))
        for name, axis in zip(target, "xy")
    )
    intermediate_df = df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in step_exprs.items())
    )
    # A single-row generator stops predicate pushdown from inlining the formula into downstream filters.
    return intermediate_df.selectExpr(
        f"* EXCEPT ({', '.join(step_exprs)})", f"inline(array({result_struct}))"
    )


def project_points_to_utm(
    df: DataFrame, utm: UtmZone, lon: str = "longitud", lat: str = "latitud"
) -> DataFrame:
    """Filter to the rows that ``utm`` covers and add their projected coordinates in metres as ``x`` and ``y``."""
    return reproject_points(
        df.filter(utm.covers(lon, lat)), utm.to_metres(), (lon, lat), ("x", "y")
    )


def aggregate_by_location(
    df: DataFrame, utm: UtmZone, *by: str, **aggregations: Column
) -> DataFrame:
    """Aggregate rows by coordinates and the ``by`` columns, then apply :func:`project_points_to_utm`.

    Pre-aggregating limits skew in downstream joins when many rows share a location, such as a market or office block.
    """
    locations_df = df.groupBy("longitud", "latitud", *by).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    return project_points_to_utm(locations_df, utm)
