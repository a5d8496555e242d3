"""Column expressions for parsing, validating and rounding numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# These patterns behave identically in the Java and Arrow regex engines.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = rf"\A *{_DECIMAL} *\z"
NUMBER_PATTERN = rf"\A *(?:{_DECIMAL}|-?inf) *\z"


def parse_number(column: str) -> Column:
    """Parse a decimal literal, ``inf`` or ``-inf`` as a double. Any other string yields null.

    This is stricter than a cast, which would also accept ``NaN``, ``1d``, ``7f`` and ``0x1p3``.
    A string that starts and ends like a number and contains no x cannot be any of those, so it takes
    a fast path that skips the much slower regex match.
    """
    quoted = f"`{column}`"
    is_safe_to_cast = f"""ascii({quoted}) >= ascii('-') AND ascii({quoted}) <= ascii('9')
        AND contains('0123456789', right({quoted}, 1)) AND NOT contains({quoted}, 'x') AND NOT contains({quoted}, 'X')"""
    return F.expr(
        f"IF(({is_safe_to_cast}) OR {quoted} RLIKE r'{NUMBER_PATTERN}', try_cast({quoted} AS double), NULL)"
    )


def value_kind(text: Column) -> Column:
    """Classify a raw string as ``null``, ``integer``, ``decimal`` or ``text``."""
    return (
        F.when(text.isNull(), "null")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("text")
    )


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def is_infinite(value: Column) -> Column:
    return F.abs(value) == math.inf


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Scale, round half to even and scale back, as NumPy does: 1.015 gives 1.01, not 1.02."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals


def per_km2(count: Column, area_m2: Column, epsilon: float) -> Column:
    """Compute a density per square kilometre. A null area is treated as 0, and ``epsilon`` keeps the divisor positive."""
    return count / (F.coalesce(area_m2, F.lit(0.0)) / 1e6 + epsilon)
