import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tractweave.llm import jobs, quality
from tractweave.llm.risk_control import (
    RiskTarget,
    binomial_upper_bound,
    certify_cutoffs,
)
from tractweave.llm.text_measures import measure_text

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
SCORED_SCHEMA = "stratum string, is_good boolean, draw long, scores array<double>"


def reference_text_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_counts(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", "é", "#", " ", " ", "\n", "\r", "\x1c", "\u0085"]
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "x x x x",
        "x x x",
        random_text(rng, 300_000),
    ]
    rows = sorted(
        documents(spark, texts)
        .select("doc_id", measure_text("text").alias("m"))
        .collect()
    )
    assert [row.m[:5] for row in rows] == [
        reference_text_counts(text or "") for text in texts
    ]


@pytest.mark.parametrize("errors, trials", [(0, 59), (1, 10), (30, 900), (700, 1000)])
def test_tail_probability_at_upper_bound_equals_significance_level(errors, trials):
    rate = binomial_upper_bound(errors, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(errors + 1)
    )
    assert tail_probability == pytest.approx(0.01, rel=1e-6)
    assert (
        binomial_upper_bound(trials, trials, 0.01)
        == binomial_upper_bound(0, 0, 0.01)
        == 1
    )


def test_cutoffs_meet_risk_target_per_stratum(spark):
    rng = random.Random(8)
    max_good_scores = {"narrow": 0.3, "wide": 0.7, "tiny": 0.3}
    sizes = {"narrow": 6000, "wide": 2000, "tiny": 30}
    rows = [
        (stratum, True, rng.uniform(0, max_score))
        for stratum, max_score in max_good_scores.items()
        for _ in range(sizes[stratum])
    ]
    rows += [
        (stratum, False, rng.uniform(0.4, 1))
        for stratum in max_good_scores
        for _ in range(sizes[stratum] // 2)
    ]
    labelled_df = make_dataframe(
        spark,
        [
            (stratum, is_good, draw, [score])
            for draw, (stratum, is_good, score) in enumerate(rows)
        ],
        SCORED_SCHEMA,
    )
    by_stratum = {
        row.stratum: row
        for row in certify_cutoffs(
            labelled_df, 1, RiskTarget(max_false_rejection=0.02)
        ).collect()
    }

    assert (
        by_stratum["narrow"].cutoffs[0] < 0.45 and by_stratum["wide"].cutoffs[0] < 0.85
    )
    for stratum in ("narrow", "wide"):
        _, [cutoff], n_good, n_rejected, bound = by_stratum[stratum]
        assert 1 - cutoff / max_good_scores[stratum] <= bound <= 0.02
        assert bound == pytest.approx(
            binomial_upper_bound(n_rejected, n_good, 0.05 / 3)
        )
    assert by_stratum[None].cutoffs == [1.0]


def test_globally_rare_low_quality_pattern_gets_cutoff(spark):
    samples = 2000 * [("hot", True, [0.1, 0.1]), ("hot", False, [0.9, 0.1])]
    samples += 400 * [("small", True, [0.1, 0.1])] + 20 * [("small", False, [0.1, 0.9])]
    rows = [
        (stratum, is_good, draw, scores)
        for draw, (stratum, is_good, scores) in enumerate(sorted(samples))
    ]
    small_stratum = (
        certify_cutoffs(make_dataframe(spark, rows, SCORED_SCHEMA), 2, RiskTarget())
        .filter("stratum = 'small'")
        .first()
    )
    assert 0.1 < small_stratum.cutoffs[1] < 0.9 and small_stratum.n_rejected == 0


def test_duplicates_of_one_good_document_do_not_certify_cutoffs(spark):
    rng = random.Random(9)
    texts = 400 * [random_text(rng, 80)] + [
        random_text(rng, 80).upper() for _ in range(100)
    ]
    docs = make_dataframe(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)], DOCS
    )
    labels = make_dataframe(
        spark, [(doc_id, int(doc_id < 400)) for doc_id in range(500)], LABELS
    )
    assert all(
        row.kept
        for row in quality.apply_rules(
            docs, quality.calibrate_cutoffs(docs, labels)
        ).collect()
    )


def test_only_base_rules_apply_to_unlabelled_edge_case_rows(spark):
    unique_words = [str(i) for i in range(50)]
    half_repeated = " ".join(unique_words + 50 * ["x"])
    texts = [
        None,
        "",
        " ".join(unique_words[1:]),
        " ".join(unique_words),
        half_repeated,
        half_repeated + " x",
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + 2 * [
        (None, texts[3], "xx")
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, DOCS), "m row stratum cutoffs kept id"
    )
    labels = make_dataframe(spark, [(None, 1), (3, None)], LABELS)
    result_rows = quality.apply_rules(
        docs, quality.calibrate_cutoffs(docs, labels)
    ).collect()
    assert Counter((row.doc_id, row.kept) for row in result_rows) == Counter(
        [
            (0, False),
            (1, False),
            (2, False),
            (3, True),
            (4, True),
            (5, False),
            (None, True),
            (None, True),
        ]
    )
    assert {row.cutoffs for row in result_rows} == {"clutter"}
    assert (
        quality.apply_rules(
            docs.limit(0), quality.calibrate_cutoffs(docs.limit(0), labels.limit(0))
        ).collect()
        == []
    )


def test_cutoffs_generalize_to_holdout_labels(spark, data_root, monkeypatch):
    docs, labels = (
        jobs.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    cutoffs = quality.calibrate_cutoffs(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = quality.apply_rules(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), cutoffs
    ).filter("NOT base_failed")
    for row in (
        holdout_df.groupBy("lang", "quality").agg(F.expr("avg(int(kept))")).collect()
    ):
        assert row[2] >= 0.99 if row.quality else row[2] <= 0.05, row
    monkeypatch.setattr(quality, "BROADCAST_ROWS", 0)
    shuffle_join_cutoffs = quality.calibrate_cutoffs(
        docs, labels.filter("doc_id % 2 = 0")
    )
    assert sorted(shuffle_join_cutoffs.collect(), key=str) == sorted(
        cutoffs.collect(), key=str
    )


def test_quality_job_has_low_error_rates_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = jobs.quality_verdicts(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = Counter(
        (row.quality, row.kept) for row in verdicts.filter("NOT base_failed").collect()
    )
    assert (
        counts[1, False] <= 0.01 * counts[1, True]
        and counts[0, True] <= 0.1 * counts[0, False]
    ), counts
