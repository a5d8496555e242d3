"""Full-text secret scanning and redaction using only built-in Spark functions, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.llm.columns import let, prefix_sums, text_or_empty, unpack_struct
from tractweave.llm.credentials.features import (
    CANDIDATE_PATTERNS,
    CONTEXT_CHARS,
    detect_secret_format,
)
from tractweave.llm.credentials.forest import Forest

MASK = "[REDACTED]"


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    min_probability: float = 0.5,
    text_column: str = "text",
    path_column: str | None = "source",
) -> DataFrame:
    """Replace every secret in the text column with ``MASK``, and add or overwrite ``findings`` and ``n_secrets``.

    Each candidate produces a finding with its zero-based ``start`` and its ``length`` in characters of the
    original text, plus ``kind``, ``probability`` and ``is_secret``. The ``min_probability`` threshold is
    inclusive. Findings never contain the secret itself. They can overlap, e.g. a quoted value and its
    first word. Overlapping secrets share one mask and count once in ``n_secrets``.

    Texts without secrets, including null and empty ones, are unchanged. There is no length limit. A null
    path is treated as empty. Rows are scanned independently, and other columns are preserved.
    """
    # Wrap the row in an array to avoid nested column pruning, which drops fields between generators.
    df = docs.select(F.array(F.struct("*")).alias("row"))
    row = F.element_at("row", 1)
    text = text_or_empty(row[text_column])
    path = text_or_empty(row[path_column].cast("string")) if path_column else F.lit("")

    def build_finding(utf8: Column, candidate: Column) -> Column:
        value = candidate.value
        return let(
            let(
                _extract_context(utf8, candidate),
                lambda context: forest.probability(value, context[0], context[1], path),
            ),
            lambda probability: F.struct(
                candidate.start.alias("start"),
                F.length(value).alias("length"),
                F.coalesce(detect_secret_format(value), F.lit("generic")).alias("kind"),
                probability.alias("probability"),
                (probability >= min_probability).alias("is_secret"),
            ),
        )

    df = evaluate_once(df, candidates=_find_candidates(text))
    findings = let(
        text.cast("binary"),
        lambda utf8: F.transform(
            "candidates", lambda candidate: build_finding(utf8, candidate)
        ),
    )
    df = evaluate_once(df, findings=findings)
    secrets = F.filter("candidates", lambda _, i: F.col("findings")[i].is_secret)
    df = evaluate_once(df, gaps=_non_secret_ranges(secrets, F.octet_length(text)))

    n_secrets = (F.size("gaps") - 1).cast("long")
    unredacted_parts = let(
        text.cast("binary"),
        lambda utf8: F.transform(
            "gaps", lambda gap: _slice_bytes(utf8, gap.first, gap.stop)
        ),
    )
    output_columns = {
        text_column: F.when(
            n_secrets > 0, F.array_join(unredacted_parts, MASK)
        ).otherwise(row[text_column]),
        "findings": F.col("findings"),
        "n_secrets": n_secrets,
    }
    return df.select(unpack_struct(row, docs.columns, output_columns))


def _find_candidates(text: Column) -> Column:
    """Return the matches of all candidate patterns, sorted by position and deduplicated by span."""

    def deduplicate(candidates: Column) -> Column:
        def has_same_span(left: Column, right: Column) -> Column:
            return left.first.eqNullSafe(right.first) & left.stop.eqNullSafe(right.stop)

        return F.filter(
            candidates,
            lambda candidate, i: ~has_same_span(candidate, F.get(candidates, i + 1)),
        )

    return let(
        F.sort_array(
            F.concat(*(_matches(text, pattern) for pattern in CANDIDATE_PATTERNS))
        ),
        deduplicate,
    )


def _matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, character offset ``start``, byte range ``[first, stop)`` and prefix ``lead``."""

    def build_candidate(match_info: Column) -> Column:
        value = F.substr(match_info.match, F.length(match_info.lead) + 1)
        return F.struct(
            (match_info.end - F.length(value)).alias("start"),
            (match_info.stop - F.octet_length(value)).alias("first"),
            match_info.stop.alias("stop"),
            match_info.lead.alias("lead"),
            value.alias("value"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segments = F.transform(matches, lambda match, i: F.concat(gaps[i], match))
        char_ends, byte_ends = (
            prefix_sums(F.transform(segments, length_fn))
            for length_fn in (F.length, F.octet_length)
        )
        prefixes = F.regexp_extract_all(text, F.lit(pattern), 1)
        match_infos = F.arrays_zip(
            matches.alias("match"),
            prefixes.alias("lead"),
            char_ends.alias("end"),
            byte_ends.alias("stop"),
        )
        return F.transform(match_infos, build_candidate)

    def locate_if_nonempty(matches: Column) -> Column:
        candidates = let(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def _extract_context(utf8: Column, candidate: Column) -> Column:
    """Return the text before and after a candidate, including other candidates. Alignment whitespace is collapsed."""
    # A UTF-8 character is at most four bytes, so any character split by the byte slice falls outside the window.
    n_chars = F.lit(CONTEXT_CHARS)
    n_bytes = 4 * CONTEXT_CHARS
    prefix_start = candidate.first - F.octet_length(candidate.lead)
    before = _slice_bytes(
        utf8, F.greatest(prefix_start - n_bytes, F.lit(0)), prefix_start
    )
    before = F.concat(before, F.regexp_replace(candidate.lead, r"\h+", " "))
    after = _slice_bytes(utf8, candidate.stop, candidate.stop + n_bytes)
    return F.array(F.right(before, n_chars), F.left(after, n_chars))


def _non_secret_ranges(secrets: Column, n_bytes: Column) -> Column:
    """Return the byte ranges before, between and after the secrets. Overlapping secrets have no range between them."""
    starts = F.array_prepend(F.sort_array(secrets.stop), 0)
    stops = F.array_append(secrets.first, n_bytes)
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("first"), stop.alias("stop")),
    )
    return F.filter(gaps, lambda gap: gap.first <= gap.stop)


def _slice_bytes(utf8: Column, start: Column, stop: Column) -> Column:
    """Return the text between two byte offsets. Slicing by character would rescan from the beginning each time."""
    return F.make_valid_utf8(F.substring(utf8, start + 1, stop - start).cast("string"))
