import random
from fnmatch import fnmatchcase

import pyarrow as pa
import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tractweave.llm import jobs
from tractweave.llm.canonical_urls import canonicalize_path
from tractweave.llm.url_filter import UrlRule, classify_urls
from tractweave.llm.wildcards import WildcardAutomaton


def pages(spark, urls):
    return make_dataframe(spark, list(enumerate(urls)), "page_id long, url string")


def test_automaton_matches_fnmatch_reference():
    rng = random.Random(6)
    glob_tokens = ["a", "a", "b", "b", "é", "/", "*", "?", "[a-b]", "[!a]"]
    patterns = [
        ["".join(rng.choices(glob_tokens, k=rng.randint(0, 6))) for _ in range(2)]
        for _ in range(300)
    ]
    patterns.insert(0, ["a" * 70 + "*b", "*"])
    inputs = [
        ["".join(rng.choices("aabé/😀", k=rng.randint(0, 7))) for _ in range(2)]
        for _ in range(3000)
    ]
    inputs += [["a" * 90 + "b", ""], ["a" * 69 + "b", ""]]
    expected = [
        next(
            (
                index
                for index, globs in enumerate(patterns)
                if all(map(fnmatchcase, fields, globs))
            ),
            -1,
        )
        for fields in inputs
    ]
    automaton = WildcardAutomaton(patterns)
    actual = automaton.first_match(
        pa.array(
            [
                b"".join(field.encode() + b"\xff" for field in fields)
                for fields in inputs
            ]
        )
    )
    assert automaton.n_words > 30 and len(set(expected)) > 50 and -1 in expected
    assert actual.tolist() == expected


def test_rejects_non_ascii_character_classes():
    with pytest.raises(ValueError):
        WildcardAutomaton([["[é]"]])


def test_url_job_returns_expected_verdicts_without_shuffle(spark, tmp_path):
    cases = {
        "https://Example.ORG/es/1?x#y": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/123": (
            "a.b.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://casino.example.org/": ("casino.example.org", "/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "http://example.net/x.org/": ("example.net", "/x.org/", None, "allow"),
        "http://É.example.com/de/\nx": ("É.example.com", "/de/\nx", "com/de/", "block"),
        "http://example.com/fr/http://b.com/de/": (
            "example.com",
            "/fr/http://b.com/de/",
            "com/fr/",
            "allow",
        ),
        "http://big-casino.example.net/": (
            "big-casino.example.net",
            "/",
            None,
            "block",
        ),
        "http://roads.example.net/": ("roads.example.net", "/", None, "allow"),
        f"http://example.net/{'x' * 20_000}.exe": (
            "example.net",
            f"/{'x' * 20_000}.exe",
            None,
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages(spark, list(cases)).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = jobs.url_verdicts(spark, str(tmp_path))
    assert [row[1:5] for row in sorted(result_df.collect())] == list(cases.values())
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("first_match(") == 1
    )


def test_equivalent_urls_cannot_bypass_rules(spark):
    equivalent_urls = [
        "ExAmple.org:8080/a/b",
        "me:x@y@example.org./a/b",
        "%45xample%2eorg:/%61/b",
        "example.org//a/./x/%2E%2e/b",
    ]
    equivalent_urls += [
        "example.org/../a/b/..",
        f"example.org{'/x' * 2000}{'/..' * 2000}/a/",
    ]
    unmatched_urls = [
        "example.org@example.net/a/b",
        "example.org/a%2Fb",
        "example.org/a/../b",
        "example.org/%2561/",
        "[::1]",
    ]
    rules = [
        UrlRule.site("block", "example.org", "/a/"),
        UrlRule("port", "allow", "*:8080", "*", 2, as_written=True),
    ]
    classified_rows = sorted(
        classify_urls(
            pages(spark, [f"http://{url}" for url in equivalent_urls + unmatched_urls]),
            rules,
        ).collect()
    )
    assert [row.rule for row in classified_rows] == [
        "port",
        *5 * ["example.org/a/"],
        *5 * [None],
    ]


def test_canonicalize_path_preserves_significant_characters(spark):
    cases = {
        "": "/",
        "/..": "/",
        "/.git/x/": "/.git/x/",
        "/a/...": "/a/...",
        "/%7Eé+%20%/%z%4": "/~é+%20%/%z%4",
    }
    paths_df = pages(spark, list(cases))
    assert_same_rows(
        paths_df.select("url", canonicalize_path(paths_df.url)), cases.items()
    )


def test_handles_rule_ties_literal_asterisks_duplicates_and_conflicting_columns(spark):
    rules = [
        UrlRule("first", "block", "a.*"),
        UrlRule("second", "allow", "*.b"),
        UrlRule.site("allow", "c", "/*"),
    ]
    urls = ["x://a.b", "x://a.b", "x://c/*1", "x://c/1"]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, urls), "host rule verdict"),
        rules,
        default="block",
    )
    expected = [
        ("first", "block"),
        ("first", "block"),
        ("c/*", "allow"),
        (None, "block"),
    ]
    assert_same_rows(classified_df.select("rule", "verdict"), expected)


def test_handles_empty_rules_and_empty_input(spark):
    assert_same_rows(
        classify_urls(pages(spark, ["x://a/b"]), []),
        [(0, "x://a/b", "a", "/b", None, "allow")],
    )
    assert classify_urls(pages(spark, [])).collect() == []
