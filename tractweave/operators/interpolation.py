"""Areal interpolation: transfer measures from source polygons to the targets that overlap them.

A *fragment* is the intersection of one source polygon and one target polygon.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Added to the source area to avoid division by zero.
AREA_EPSILON = 1e-9


def area_weight(fragment_area: str, source_area: str) -> Column:
    """Return a fragment's share of its source's total area.

    Area not covered by any target is left unallocated, and overlapping targets are double-counted.
    """
    return F.col(fragment_area) / (F.col(source_area) + AREA_EPSILON)


def apportion(
    fragments: DataFrame, count_cols: Sequence[str], weight_col: str, suffix: str
) -> DataFrame:
    """Add each fragment's share of the source's counts, to be summed per target."""
    return fragments.withColumns(
        {name + suffix: F.col(name) * F.col(weight_col) for name in count_cols}
    )


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean over rows where both columns are non-null, or null if the weights sum to 0."""
    return F.expr(
        f"try_divide(sum({value_col} * {weight_col}), sum(IF({value_col} IS NULL, NULL, {weight_col})))"
    )


def ratio_of_sums(
    numerator: str, denominator: str, epsilon: float, scale: float = 1.0
) -> Column:
    """Return the scaled ratio of two column sums. ``epsilon`` makes it 0 rather than undefined when both are 0."""
    return scale * F.sum(numerator) / (F.sum(denominator) + epsilon)
