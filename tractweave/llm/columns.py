"""Column expression helpers shared by the corpus operators."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with duplicate or null IDs."""
    return F.struct(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )


def with_serial_id(df: DataFrame) -> DataFrame:
    """Add a ``serial`` ID that is unique even for duplicate rows. Sorting first keeps it stable across task retries."""
    return df.sortWithinPartitions(*df.columns).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def unpack_struct(
    row: Column, field_names: Iterable[str], overrides: Mapping[str, Column]
) -> list[Column]:
    """Expand a row struct into columns, adding or replacing those in ``overrides``."""
    columns = {name.lower(): row[name].alias(name) for name in field_names}
    return list(
        (
            columns
            | {name.lower(): value.alias(name) for name, value in overrides.items()}
        ).values()
    )


def nested_literal(value: object, schema: str) -> Column:
    """Convert a nested Python value to a single literal with the given schema."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), body)[0]


def positions(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(array, lambda _, index: index)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling, since appending to an accumulator takes quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
        )
        return F.aggregate(steps, values, add_shifted)

    return let(numbers, scan)
