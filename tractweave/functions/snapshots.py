"""Derive the snapshot date of a business directory release from its archive file name."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.functions.text import lookup_value
from tractweave.settings import Settings


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its extension or any duplicate-file suffix such as `` (1)``."""
    stem = F.regexp_replace(file_name(path), r"\.[^.]*\z", "")
    return F.when(
        stem.endswith(")"), F.regexp_replace(stem, r"(?U)\s*\([0-9]+\)\z", "")
    ).otherwise(stem)


def parse_month(text: Column) -> Column:
    """Parse ``YYYY-MM`` as the timestamp at the start of that month. An invalid date yields null."""
    return text.try_cast("timestamp_ntz")


def timestamp_ntz_literal(text: str) -> Column:
    """Convert an ISO date or timestamp to a literal that is independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.fromisoformat(text)}'")


def with_snapshot(df: DataFrame, path_column: str, settings: Settings) -> DataFrame:
    """Add the file ``stem``, ``snapshot`` month and matching rule (``dated_by``) derived from a path column.

    Overrides in ``settings.snapshot_exceptions`` take precedence. Otherwise the first four consecutive digits are
    parsed as ``MMYY``, falling back to a year. If no rule matches, ``snapshot`` is null and ``dated_by`` is ``none``.
    """
    parsed_df = df.withColumn("stem", file_stem(F.col(path_column)))
    parsed_df = parsed_df.withColumn(
        "digits", F.expr("int('0' || regexp_extract(stem, '[0-9]{4}', 0))")
    )
    first_year, last_year = settings.snapshot_years
    month_by_rule = {
        "exception": lookup_value(F.col("stem"), settings.snapshot_exceptions),
        "month_year": F.expr(f"""
            IF(digits div 100 BETWEEN 1 AND 12 AND digits % 100 >= {settings.first_short_year:d},
               concat(2000 + digits % 100, '-', digits div 100), NULL)"""),
        "year": F.expr(
            f"IF(digits BETWEEN {first_year:d} AND {last_year:d}, concat(digits, '-01'), NULL)"
        ),
    }
    rule_matches = [
        F.when(month.isNotNull(), rule) for rule, month in month_by_rule.items()
    ]
    snapshot_df = evaluate_once(
        parsed_df, snapshot=parse_month(F.coalesce(*month_by_rule.values()))
    )
    return snapshot_df.withColumn(
        "dated_by", F.coalesce(*rule_matches, F.lit("none"))
    ).drop("digits")
