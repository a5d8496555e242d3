import random
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings, strategies

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_jvm_only_plan,
    documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tractweave.llm import jobs
from tractweave.llm.licenses import (
    CONFIDENCE_BY_KIND,
    parse_rules,
    scan_licenses,
    load_standard_rules,
)

RULES = load_standard_rules()


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def brute_force_detections(text):
    normalized = " ".join(tokenize(text))
    detections = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized):
            detections.append(
                (
                    normalized.count(" ", 0, match.start()),
                    normalized.count(" ", 0, match.end()),
                    rule_index,
                )
            )
    outermost = [
        a
        for a in detections
        if not any(b[0] <= a[0] and a[1] <= b[1] and a[:2] != b[:2] for b in detections)
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[0] <= a[1] and a[0] <= b[1] and b[2] < a[2] for b in outermost)
    ]
    return [
        (*detection, detection not in unsuppressed) for detection in sorted(detections)
    ]


@pytest.fixture(scope="module")
def phrases():
    """Generate a few matching phrases for each rule."""
    phrases_by_rule = {}
    for rule in RULES:
        rule_phrases = phrases_by_rule.setdefault(rule, [])
        alphabet = sorted(set(rule.pattern + "x7") - set(r"()[]{}?:|\+,-S"))

        @settings(
            max_examples=4,
            derandomize=True,
            phases=[Phase.generate],
            suppress_health_check=list(HealthCheck),
        )
        @given(strategies.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet))
        def collect(phrase):
            rule_phrases.append(phrase)

        collect()
    return phrases_by_rule


def test_every_match_contains_a_rule_keyword(phrases):
    assert len(RULES) > 250 and {rule.kind for rule in RULES} == set(CONFIDENCE_BY_KIND)
    for rule, rule_phrases in phrases.items():
        assert all(
            set(rule.keywords) & set(phrase.split()) for phrase in rule_phrases
        ), rule


def test_keyword_prefilter_and_overlap_resolution_match_brute_force(spark, phrases):
    rng = random.Random(12)
    all_phrases = [
        phrase for rule_phrases in phrases.values() for phrase in rule_phrases
    ]
    mixed_texts = [
        rng.choice([" ", ".\n", " license "])
        .join(rng.choices(all_phrases, k=8))
        .title()
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rule_phrases[-1] for rule_phrases in phrases.values()),
        *mixed_texts,
    ]
    for row, text in zip(
        sorted(scan_licenses(documents(spark, texts)).collect()), texts, strict=True
    ):
        actual = [
            (
                detection.first_word,
                detection.last_word,
                detection.rule,
                detection.suppressed,
            )
            for detection in row.detections
        ]
        assert (row.n_words, actual) == (
            len(tokenize(text)),
            brute_force_detections(text),
        ), text


def test_job_returns_expected_labels_without_shuffle(spark, tmp_path):
    cases = {
        None: (0, 0, None, None, "", "", 0.0),
        "Submit license fees; mit licenses, émit license": (
            7,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        "MIT_License or\nthe Apache License, Version 2.0": (
            9,
            2,
            0,
            4,
            "apache,mit",
            "apache,apache-2.0,mit",
            0.85,
        ),
        "GNU Lesser General Public License": (5, 1, 2, 2, "gpl", "gpl,lgpl", 0.7),
        "It is not released under the MIT license.": (8, 1, 6, 6, "mit", "mit", 0.0),
        "CC BY-NC-SA 4.0": (6, 0, None, None, "", "cc-by-nc-sa", 0.85),
        "// SPDX-License-Identifier: GPL-2.0-only": (
            7,
            0,
            None,
            None,
            "",
            "gpl-2.0",
            1.0,
        ),
        "mit license " * 50_000: (100_000, 50_000, 0, 99_998, "mit", "mit", 0.7),
    }
    documents(spark, list(cases)).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.license_labels(spark, str(tmp_path))
    assert [row[1:] for row in sorted(result_df.collect())] == list(cases.values())
    assert_jvm_only_plan(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


def test_earlier_rule_takes_precedence_for_equal_and_overlapping_spans(spark):
    rules = parse_rules("[name]\nfirst b a b\nsecond b a b\nthird b b c")
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b c"), (None, "a b c"), (1, "b c")]),
        "row scan labels",
    )
    assert sorted(
        (row.labels, row.scan) for row in scan_licenses(docs, rules).collect()
    ) == [
        (["first"], "clutter"),
        (["first"], "clutter"),
        (["third"], "clutter"),
    ]


def test_handles_empty_input_and_empty_rules(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, ["MIT license"]), []).first().labels == []
