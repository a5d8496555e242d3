"""Detect license statements with ordered signature rules, using only built-in Spark functions.

A single set intersection finds the rule keywords among a text's words, and a rule's regular expression
is evaluated only if one of its keywords is present. Most texts need no regex evaluation. Overlapping
detections are then resolved, so that "lesser general public license" does not also count as the license
whose name it contains. All operations are row-local, so no shuffle is required.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import evaluate_once
from tractweave.llm.columns import (
    nested_literal,
    let,
    prefix_sums,
    text_or_empty,
    unpack_struct,
)

# Confidence that a license applies, by rule kind. A denial only suppresses the detections it covers.
CONFIDENCE_BY_KIND = {
    "denial": 0.0,
    "identifier": 1.0,
    "wording": 0.95,
    "address": 0.9,
    "version": 0.85,
    "base": 0.7,
    "name": 0.7,
    "hint": 0.3,
}
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseRule(NamedTuple):
    """A detection rule.

    ``pattern`` matches whole words separated by single spaces. Every match must contain one of the ``keywords``.
    """

    kind: str
    label: str | None
    keywords: tuple[str, ...]
    pattern: str


def parse_rules(source: str) -> list[LicenseRule]:
    """Parse rules in the ``license_rules.txt`` format, highest priority first."""
    rules, kind = [], None
    for line in source.splitlines():
        if line.startswith("["):
            kind = line.strip("[]")
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                LicenseRule(
                    kind,
                    None if label == "-" else label,
                    tuple(keywords.split(",")),
                    pattern,
                )
            )
    return rules


def load_standard_rules() -> list[LicenseRule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text for licenses, adding or replacing ``n_words``, ``detections``, ``labels`` and ``score``.

    ``detections`` lists every match with its zero-based ``first_word`` and ``last_word``, the index, ``kind``
    and ``label`` of its ``rule``, and a ``suppressed`` flag. A detection is suppressed if it is contained in a
    longer one. Among the rest, a detection is suppressed if it overlaps one from an earlier rule, which also
    breaks ties between equal spans. ``labels`` holds the sorted labels of the unsuppressed detections, and
    ``score`` is their highest ``CONFIDENCE_BY_KIND`` value, or 0 if there are none.

    Null text is treated as empty and has no detections. Texts are scanned in full, rows are processed
    independently, and other columns are preserved.
    """
    rules = load_standard_rules() if rules is None else rules
    row = F.col("row")
    words = F.regexp_extract_all(
        F.lower(text_or_empty(row[text_column])), F.lit(_WORD_PATTERN), 0
    )
    scan = let(
        words,
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            _detect_licenses(words, rules).alias("found"),
        ),
    )
    scanned_df = evaluate_once(docs.select(F.struct("*").alias("row")), scan=scan)

    unsuppressed = F.filter("scan.found", lambda detection: ~detection.suppressed)
    confidences = F.transform(
        unsuppressed.kind,
        lambda kind: nested_literal(CONFIDENCE_BY_KIND, "map<string, double>")[kind],
    )
    output_columns = {
        "n_words": F.col("scan.n_words").cast("long"),
        "detections": F.col("scan.found"),
        "labels": F.array_sort(F.array_distinct(F.array_compact(unsuppressed.label))),
        "score": F.coalesce(F.array_max(confidences), F.lit(0.0)),
    }
    return scanned_df.select(unpack_struct(row, docs.columns, output_columns))


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword].append(rule_id)
    rule_specs = [
        {"kind": r.kind, "label": r.label, "regex": f"(?<![^ ])(?:{r.pattern})(?![^ ])"}
        for r in rules
    ]
    rule_table = nested_literal(
        rule_specs, "array<struct<kind: string, label: string, regex: string>>"
    )

    def apply_rules(rule_ids: Column) -> Column:
        line = F.array_join(words, " ")
        by_rule = let(
            line,
            lambda line: F.transform(
                rule_ids, lambda rule_id: _matches(line, rule_id, rule_table[rule_id])
            ),
        )
        return F.when(
            F.size(rule_ids) > 0, _mark_suppressed(F.sort_array(F.flatten(by_rule)))
        ).otherwise(F.array())

    matched_keywords = F.array_intersect(
        words, nested_literal(list(keyword_index), "array<string>")
    )
    candidate_ids = F.transform(
        matched_keywords,
        lambda keyword: nested_literal(keyword_index, "map<string, array<int>>")[
            keyword
        ],
    )
    return let(F.array_distinct(F.flatten(candidate_ids)), apply_rules)


def _matches(line: Column, rule_id: Column, rule: Column) -> Column:
    """Return a rule's detections in a line of words. A word's position is the number of spaces before it."""

    def count_spaces(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def locate_matches(rule: Column, matches: Column) -> Column:
        gaps = F.slice(F.split(line, rule.regex), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps,
                matches,
                lambda gap, match: count_spaces(gap) + count_spaces(match),
            )
        )

        def build_detection(end: Column, match: Column) -> Column:
            span = (end - count_spaces(match)).cast("long").alias(
                "first_word"
            ), end.cast("long").alias("last_word")
            return F.struct(
                *span,
                rule_id.alias("rule"),
                rule.kind.alias("kind"),
                rule.label.alias("label"),
            )

        return F.when(
            F.size(matches) > 0, F.zip_with(ends, matches, build_detection)
        ).otherwise(F.array())

    return let(
        rule,
        lambda rule: let(
            F.regexp_extract_all(line, rule.regex, 0),
            lambda matches: locate_matches(rule, matches),
        ),
    )


def _mark_suppressed(detections: Column) -> Column:
    """Set the ``suppressed`` flag on detections, which must be sorted by first word.

    At most one detection per rule starts at any word, so overlapping detections are at most ``radius``
    array positions apart. This keeps the running time linear for texts with many detections.
    """

    def contains(outer: Column, inner: Column) -> Column:
        covers = (outer.first_word <= inner.first_word) & (
            inner.last_word <= outer.last_word
        )
        return covers & (
            outer.last_word - outer.first_word > inner.last_word - inner.first_word
        )

    def takes_precedence(left: Column, right: Column) -> Column:
        overlaps = (left.first_word <= right.last_word) & (
            right.first_word <= left.last_word
        )
        return overlaps & ~left.suppressed & (left.rule < right.rule)

    def suppress(
        candidates: Column,
        radius: Column,
        predicate: Callable[[Column, Column], Column],
    ) -> Column:
        def update_flag(detection: Column, index: Column) -> Column:
            neighbors = F.slice(
                candidates, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            is_suppressed = F.exists(
                neighbors, lambda other: predicate(other, detection)
            )
            return detection.withField(
                "suppressed", detection.suppressed | is_suppressed
            )

        return F.transform(candidates, update_flag)

    def resolve_overlaps(candidates: Column) -> Column:
        max_length = F.array_max(
            F.transform(
                candidates,
                lambda detection: detection.last_word - detection.first_word + 1,
            )
        )
        return let(
            (max_length * F.size(F.array_distinct(candidates.rule))).cast("int"),
            lambda radius: let(
                suppress(candidates, radius, contains),
                lambda marked: suppress(marked, radius, takes_precedence),
            ),
        )

    return let(
        F.transform(
            detections,
            lambda detection: detection.withField("suppressed", F.lit(False)),
        ),
        resolve_overlaps,
    )
