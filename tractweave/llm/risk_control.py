"""Calibration of rejection rule cutoffs with a guaranteed bound on the false rejection rate.

Implements Learn-then-Test (Angelopoulos et al., 2021). One split of the labelled rows is used to propose
increasingly strict candidate cutoffs, and the rest is held out. In each stratum, a candidate is certified
if the exact binomial upper bound on its false rejection rate meets the target. Candidates are nested, so
they form a fixed-sequence test that needs no correction; a Bonferroni correction is applied across strata.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractweave.execution import materialize, materialize_with_metrics
from tractweave.llm.columns import nested_literal

_GRID_SIZE = 200
# For each candidate, the number of bad rows a cutoff must reject per good row that it rejects.
_TRADEOFF_WEIGHTS = (1024, 256, 64, 16, 4, 1, 0.25)
# Smoothing the scores when proposing cutoffs leaves a margin between the cutoffs and the good rows.
_SMOOTHING_BANDWIDTH = 0.02


@dataclass(frozen=True)
class RiskTarget:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    Strata with fewer than ``min_good`` good held-out rows are too small to certify individually. They are
    pooled with the null stratum and with unlabelled strata, and the guarantee holds for the pool as a whole.
    One in every ``proposal_every`` labelled rows is used to propose cutoffs.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_good: int = 100
    proposal_every: int = 4


def binomial_upper_bound(errors: int, trials: int, significance: float) -> float:
    """Return the Clopper-Pearson upper bound: the error rate at which ``P(X <= errors) = significance``."""
    if errors >= trials:
        return 1.0
    # Terms more than twenty standard deviations below ``errors`` are negligible at double precision.
    counts = np.arange(max(errors - 20 * math.isqrt(errors) - 50, 0), errors + 1)
    log_factorial = np.vectorize(lambda n: math.lgamma(n + 1))
    log_binom_coeffs = (
        log_factorial(trials) - log_factorial(counts) - log_factorial(trials - counts)
    )
    low, high = errors / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > significance else (low, rate)
    return high


def exceeds_cutoffs(scores: Column, cutoffs: Column) -> Column:
    """Return a boolean array indicating which rules reject the row."""
    return F.zip_with(scores, cutoffs, lambda score, cutoff: score > cutoff)


def certify_cutoffs(labelled: DataFrame, n_rules: int, target: RiskTarget) -> DataFrame:
    """Return ``cutoffs``, ``n_good``, ``n_rejected`` and ``bound`` for each ``stratum`` (null for the pool).

    ``labelled`` has ``stratum``, ``is_good``, a ``draw`` hash for splitting and per-rule ``scores`` from 0 to 1.
    Rows are not deduplicated. Each stratum uses the certified candidate with the fewest held-out errors, with
    ties going to the loosest. The first candidate rejects nothing and is the fallback if no other is certified.
    """
    labelled = materialize(labelled)
    is_proposal = F.pmod("draw", F.lit(target.proposal_every)) == 0
    candidates = _propose_cutoffs(labelled.filter(is_proposal), n_rules)
    candidates_col = nested_literal(candidates, "array<array<double>>")
    n_passed = F.size(
        F.filter(
            candidates_col,
            lambda cutoffs: ~F.array_contains(
                exceeds_cutoffs(F.col("scores"), cutoffs), True
            ),
        )
    )

    conditions = {"n_good": F.col("is_good")}
    for level in range(len(candidates)):
        conditions[f"rejected_{level}"] = F.col("is_good") & (
            F.col("n_passed") <= level
        )
        conditions[f"missed_{level}"] = ~F.col("is_good") & (F.col("n_passed") > level)
    held_out = labelled.filter(~is_proposal).withColumn("n_passed", n_passed)
    by_stratum = held_out.groupBy("stratum").agg(
        *(F.count_if(cond).alias(name) for name, cond in conditions.items())
    )
    stratum_or_pool = F.when(
        F.col("n_good") >= target.min_good, F.col("stratum")
    ).alias("stratum")
    pooled = by_stratum.groupBy(stratum_or_pool).agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    strata, metrics = materialize_with_metrics(pooled, n_strata=F.count("*"))
    significance = (1 - target.confidence) / max(metrics["n_strata"], 1)

    @F.arrow_udf("double")
    def upper_bound(errors: pa.Array, trials: pa.Array) -> pa.Array:
        pairs = zip(errors.to_pylist(), trials.to_pylist())
        return pa.array(
            [binomial_upper_bound(*pair, significance) for pair in pairs], pa.float64()
        )

    def evaluate_candidate(level: int) -> Column:
        rejected = F.col(f"rejected_{level}")
        return F.struct(
            (rejected + F.col(f"missed_{level}")).alias("mistakes"),
            F.lit(level).alias("rung"),
            rejected.alias("n_rejected"),
            (upper_bound(rejected, "n_good") if level else F.lit(0.0)).alias("bound"),
        )

    evaluated = strata.withColumn(
        "options", F.array(*map(evaluate_candidate, range(len(candidates))))
    )
    best = F.array_min(
        F.filter(
            "options", lambda candidate: candidate.bound <= target.max_false_rejection
        )
    )
    selected = evaluated.withColumn("best", best).withColumn(
        "cutoffs", candidates_col[F.col("best.rung")]
    )
    return materialize(
        selected.select("stratum", "cutoffs", "n_good", "best.n_rejected", "best.bound")
    )


def _propose_cutoffs(labelled: DataFrame, n_rules: int) -> list[list[float]]:
    """Propose nested candidate cutoffs, loosest first, from the score histograms of good and bad rows.

    Any cutoff with a positive gain is proposed, however few bad rows it rejects. The held-out rows validate it later.
    """
    scores = labelled.select("is_good", F.posexplode("scores").alias("rule", "score"))
    bin_counts = scores.groupBy(
        "is_good", "rule", F.round(F.col("score") * _GRID_SIZE).cast("int")
    ).count()
    bad_hist, good_hist = histograms = np.zeros((2, n_rules, _GRID_SIZE + 1))
    for is_good, rule, bin_index, count in bin_counts.collect():
        histograms[int(is_good), rule, bin_index] = count

    grid = np.linspace(0, 1, _GRID_SIZE + 1)
    rejection_probs = 1 / (
        1 + np.exp((grid[None, :] - grid[:, None]) / _SMOOTHING_BANDWIDTH)
    )
    candidates = [np.ones(n_rules)]
    for weight in _TRADEOFF_WEIGHTS:
        gains = (bad_hist - weight * good_hist) @ rejection_probs
        has_gain = gains.max(axis=1) > 0
        candidates.append(
            np.minimum(
                candidates[-1], np.where(has_gain, grid[gains.argmax(axis=1)], 1)
            )
        )
    return np.array(candidates).tolist()
