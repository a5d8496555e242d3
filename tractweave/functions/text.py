"""String helpers for geographic codes, value mapping, and name and header normalization."""

import unicodedata
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Widths of the state, municipality, locality and zone codes in a zone key.
KEY_WIDTHS = (2, 3, 4, 4)


def pad_code(code: Column, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad``, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def geo_key(state: str, municipality: str, locality: str, zone: str) -> Column:
    """Build the full zone key from its four code columns. The key is null if any code is null."""
    codes = (state, municipality, locality, zone)
    return F.concat(
        *(pad_code(F.col(code), width) for code, width in zip(codes, KEY_WIDTHS))
    )


def extract_key_part(key: Column, level: str) -> Column:
    """Extract the prefix of a zone key that identifies its ``state``, ``municipality`` or ``locality``."""
    depth = ("state", "municipality", "locality").index(level) + 1
    return F.substring(key, 1, sum(KEY_WIDTHS[:depth]))


def normalize_code(code: Column, width: int = KEY_WIDTHS[-1]) -> Column:
    """Restore a zero-padded code that a spreadsheet coerced to a number: ``12.0`` becomes ``0012``."""
    return pad_code(F.substring_index(code, ".", 1), width)


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    keys, values = (
        F.lit(list(strings)).cast("array<string>")
        for strings in (mapping, mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the lower-cased, untrimmed text in ``mapping``. Unmapped values become null."""
    return lookup_value(F.lower(text), mapping)


@F.arrow_udf(StringType())
def _normalize_nfd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, form="NFD")


def fold_name(name: Column) -> Column:
    """Normalize a name for fuzzy matching: strip accents, convert to upper case and collapse whitespace."""
    unaccented = F.upper(F.regexp_replace(_normalize_nfd(name), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


def fold_header(header: str) -> str:
    """Normalize a column header: convert to lower case, trim, and strip accents and any byte order mark."""
    decomposed = unicodedata.normalize(
        "NFD", header.lstrip("\N{BYTE ORDER MARK}").lower().strip()
    )
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def match_headers(
    headers: Sequence[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, int | None]:
    """Map each canonical column name to the index of the first header matching one of its aliases, or None."""
    normalized_headers = [fold_header(header) for header in headers]
    return {
        name: min(
            (
                normalized_headers.index(alias)
                for alias in map(fold_header, column_aliases)
                if alias in normalized_headers
            ),
            default=None,
        )
        for name, column_aliases in aliases.items()
    }
