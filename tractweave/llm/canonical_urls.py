"""URL host and path canonicalization, based on section 6.2 of RFC 3986."""

import posixpath

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex codes of unreserved characters (letters, digits and "-._~"), which are safe to percent-decode.
_UNRESERVED = r"(?i:2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def canonicalize_host(authority: Column) -> Column:
    """Return the lowercase host without userinfo, port, unnecessary percent-encoding or trailing dots."""
    host = F.regexp_replace(F.substring_index(authority, "@", -1), r":\d*+\z", "")
    return F.rtrim(F.lower(_decode_unreserved(host)), F.lit("."))


def canonicalize_path(path: Column) -> Column:
    """Decode unreserved characters, collapse repeated slashes and resolve dot segments. An empty path becomes ``/``."""

    @F.arrow_udf("string")
    def resolve_dot_segments(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and _remove_dot_segments(path) for path in paths.to_pylist()],
            pa.string(),
        )

    path = F.regexp_replace(F.concat(F.lit("/"), _decode_unreserved(path)), "//+", "/")
    return F.coalesce(resolve_dot_segments(F.when(path.contains("/."), path)), path)


def _decode_unreserved(text: Column) -> Column:
    """Decode only unreserved characters. Other escapes and plus signs are re-escaped so ``url_decode`` preserves them."""
    escaped = F.regexp_replace(text, f"%(?!{_UNRESERVED})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def _remove_dot_segments(path: str) -> str:
    is_directory = path.endswith(("/", "/.", "/.."))
    return posixpath.normpath(path).rstrip("/") + "/" * is_directory
