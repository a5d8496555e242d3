"""Document quality rules, with cutoffs calibrated to bound the false rejection rate in each stratum."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import BROADCAST_ROWS, evaluate_once
from tractweave.llm.columns import nested_literal, unpack_struct
from tractweave.llm.risk_control import RiskTarget, certify_cutoffs, exceeds_cutoffs
from tractweave.llm.text_measures import MEASURES, measure_text

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

# Each rule computes a ratio between 0 and 1, which is compared with its cutoff.
RULES = {
    "symbols": lambda m: F.try_divide(m.n_symbols, m.word_chars),
    "punctuation": lambda m: F.try_divide(m.n_punctuation, m.word_chars),
    "capitals": lambda m: F.try_divide(m.n_capitals, m.word_chars),
    "digits": lambda m: F.try_divide(m.n_digits, m.word_chars),
    "letterless_words": lambda m: F.try_divide(m.n_letterless_words, m.n_words),
    "repeated_words": lambda m: F.try_divide(m.n_repeat_words, m.n_words),
    "repeated_lines": lambda m: F.try_divide(m.n_dup_lines, m.n_lines),
    "short_words": lambda m: F.try_divide(m.n_words, m.word_chars),
    "long_words": lambda m: 1 - F.try_divide(m.n_words, m.word_chars),
}
_MAX_BROADCAST_STRATA = 50_000


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    target: RiskTarget = RiskTarget(),
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each stratum's cutoffs for ``RULES`` and their held-out statistics; see :func:`certify_cutoffs`.

    ``labels`` assigns a ``quality`` of 1 or 0 to a random sample of ids; null labels and ids are ignored.
    The guarantee applies to documents that pass the base rules. Duplicate texts are not independent samples,
    so they count once, as good if any of their labels is good. Without labels, no rule rejects anything.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), (F.col("quality") > 0).alias("is_good")
    ).dropna()
    texts = docs.select(
        id_column, F.col(stratum_column).cast("string"), text_column
    ).toDF("id", "stratum", "text")
    if valid_labels.count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(valid_labels.select("id")), "id", "left_semi")
    measured = evaluate_once(
        texts, m=measure_text("text"), draw=F.xxhash64("text")
    ).drop("text")
    labelled = measured.filter(~_fails_base_rules(F.col("m"))).join(valid_labels, "id")
    deduplicated = labelled.groupBy("stratum", "draw", "m").agg(
        F.bool_or("is_good").alias("is_good")
    )
    return certify_cutoffs(
        deduplicated.withColumn("scores", _rule_scores(F.col("m"))).drop("m"),
        len(RULES),
        target,
    )


def apply_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``MEASURES`` columns, ``base_failed``, ``failed_rules`` and the ``kept`` flag.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with over half
    of their words in repeated n-grams. A ratio equal to its cutoff passes. A null or unknown stratum uses the
    pooled cutoffs. Texts are not truncated, rows are evaluated independently, and other columns are preserved.
    """
    pooled_row = cutoffs.filter("stratum IS NULL").first()
    fallback = nested_literal(
        pooled_row.cutoffs if pooled_row else [1.0] * len(RULES), "array<double>"
    )
    cutoff_lookup = cutoffs.select("stratum", "cutoffs")
    cutoff_lookup = (
        F.broadcast(cutoff_lookup)
        if cutoff_lookup.count() <= _MAX_BROADCAST_STRATA
        else cutoff_lookup
    )

    row, measures = F.col("row"), F.col("m")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(stratum_column).cast("string").alias("stratum"),
    )
    measured = evaluate_once(rows, m=measure_text(row[text_column])).join(
        cutoff_lookup, "stratum", "left"
    )
    failures = exceeds_cutoffs(_rule_scores(measures), F.coalesce("cutoffs", fallback))
    failed_names = F.zip_with(
        failures, F.lit(list(RULES)), lambda failed, name: F.when(failed, name)
    )
    results = {
        "base_failed": _fails_base_rules(measures),
        "failed_rules": F.array_compact(failed_names),
        "kept": ~_fails_base_rules(measures) & ~F.array_contains(failures, True),
    }
    return measured.select(
        unpack_struct(
            row, docs.columns, {name: measures[name] for name in MEASURES} | results
        )
    )


def _fails_base_rules(measures: Column) -> Column:
    return (measures.n_words < MIN_WORDS) | (
        100 * measures.n_repeat_words > MAX_REPEAT_PERCENT * measures.n_words
    )


def _rule_scores(measures: Column) -> Column:
    return F.array(
        *(F.coalesce(score_fn(measures), F.lit(0.0)) for score_fn in RULES.values())
    )
