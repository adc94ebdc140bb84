"""Quality filtering with cutoffs calibrated to bound the false rejection rate on good documents.

Labelled texts are split into training and holdout sets. The training set is used to build increasingly strict levels
of cutoffs. On the holdout set, each stratum tests these levels in order until an exact binomial bound on its false
rejection rate exceeds the limit. Fixed-sequence testing accounts for multiple cutoffs and the Bonferroni correction
for multiple strata, so the guarantee holds jointly for all rules and strata (Angelopoulos et al., "Learn then Test",
2021). It assumes that labelled texts are randomly sampled within each stratum, and applies to texts that pass the
base rules.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotemill.distributed.joins import join_lookup
from quotemill.llm.text_measures import MEASURES, text_measures
from quotemill.storage.scratch import stored

_FOLDS = 3
_BISECTION_STEPS = 40
_THRESHOLDS_SCHEMA = "stratum string, cutoffs array<double>, holdout long, falsely_rejected long, rate_bound double"


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts whose `score`, a SQL expression over the text measures, exceeds a cutoff.

    `candidates` lists the possible cutoffs from least to most strict.
    """

    name: str
    score: str
    candidates: tuple[float, ...]

    def exceeds(self, cutoff: Column | float) -> Column:
        return coalesce(expr(self.score) > cutoff, lit(False))

    def candidates_passed(self) -> Column:
        return sum((~self.exceeds(cutoff)).cast("int") for cutoff in self.candidates)

    def cutoff(self, strictness: int) -> float:
        """Return the cutoff that rejects texts passing fewer than `strictness` candidates; 0 rejects nothing."""
        return float((math.inf, *self.candidates)[strictness])


RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", (2, 1, 0.5, 0.2, 0.1, 0.05)
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_lines)",
        (0.8, 0.6, 0.4, 0.3, 0.2, 0.1),
    ),
    QualityRule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        (0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
    ),
    QualityRule(
        "long_words", "try_divide(word_chars, n_words)", (30, 20, 15, 12, 10, 8)
    ),
    QualityRule(
        "short_words",
        "try_divide(n_words, word_chars)",
        (0.8, 0.65, 0.5, 0.4, 0.33, 0.28),
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for quality filtering and cutoff calibration.

    With probability `confidence`, the `rules` reject at most `max_false_rejection` of any stratum's good texts.
    This is an upper bound, not a target: a stricter cutoff is proposed only if it rejects more than
    `good_text_worth` bad texts per good text. `min_words` and `max_repeat_percent` define the fixed base rules.
    """

    strata: tuple[str, ...] = ("lang",)
    rules: tuple[QualityRule, ...] = RULES
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    good_text_worth: float = 3
    min_words: int = 50
    max_repeat_percent: int = 50


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which P(X <= `failures`) equals `alpha`."""
    counts = np.arange(failures + 1)
    log_coeffs = np.append(0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        log_tail = np.logaddexp.reduce(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_tail > math.log(alpha) else (low, rate)
    return high


def _with_measures(
    documents: DataFrame, policy: QualityPolicy, *passthrough_cols: Column | str
) -> DataFrame:
    stratum = to_json(struct(*policy.strata)).alias("stratum")
    nested = documents.select(
        *passthrough_cols, stratum, text_measures("text").alias("measures")
    )
    n_words = col("n_words")
    base_failed = (n_words < policy.min_words) | (
        100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
    )
    return (
        nested.select("*", "measures.*")
        .drop("measures")
        .withColumn("base_failed", base_failed)
    )


def measure_documents(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute and materialize each row's `doc_id`, `content` hash, `stratum`, text measures and `base_failed`."""
    return stored(
        _with_measures(documents, policy, "doc_id", xxhash64("text").alias("content"))
    )


def _count_labelled_examples(
    measures: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count labelled texts that pass the base rules, grouped by stratum, split, label and candidate cutoffs passed.

    Texts are deduplicated because duplicates are not independent samples. A text is good if any of its labels is good.
    """
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    labelled = join_lookup(measures.filter(~col("base_failed")), doc_labels, ["doc_id"])
    passed = array(*(rule.candidates_passed() for rule in policy.rules)).alias("passed")
    texts = labelled.groupBy("stratum", "content", passed).agg(
        F.max("good").alias("good")
    )
    return stored(
        texts.groupBy(
            "stratum", (pmod("content", _FOLDS) > 0).alias("held_out"), "good", "passed"
        ).count()
    )


def _build_strictness_levels(
    examples: DataFrame, policy: QualityPolicy
) -> list[np.ndarray]:
    """Return increasingly strict levels, each an array of per-rule strictness values.

    Each level greedily tightens one rule. Among the steps that satisfy `good_text_worth`, it picks the one that
    rejects the fewest good texts per bad text.
    """
    # Collects at most one row per combination of candidates, regardless of the number of labels.
    label_counts = [
        F.sum(col("count") * (col("good") == label).cast("int"))
        for label in (True, False)
    ]
    rows = examples.groupBy("passed").agg(*label_counts).collect()
    passed = np.array([row[0] for row in rows], int).reshape(-1, len(policy.rules))
    remaining = np.array([row[1:] for row in rows], int).reshape(-1, 2)
    levels = [np.zeros(len(policy.rules), int)]
    while True:
        steps = []
        for index, rule in enumerate(policy.rules):
            for strictness in range(levels[-1][index] + 1, len(rule.candidates) + 1):
                n_good, n_bad = remaining[passed[:, index] < strictness].sum(axis=0)
                if n_bad > policy.good_text_worth * n_good:
                    steps.append(((n_good + 1) / n_bad, strictness, index))
        if not steps:
            return levels
        _, strictness, index = min(steps)
        remaining[passed[:, index] < strictness] = 0
        levels.append(levels[-1].copy())
        levels[-1][index] = strictness


def calibrate(
    measures: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each stratum's rule `cutoffs`, good `holdout` text count, `falsely_rejected` count and `rate_bound`.

    `labels` has `doc_id` and `quality`, 1 for good and 0 for bad; null labels are ignored. A stratum with too few
    good texts to establish the bound gets infinite cutoffs or no row, so only the base rules apply to it.
    """
    examples = _count_labelled_examples(measures, labels, policy)
    levels = _build_strictness_levels(examples.filter(~col("held_out")), policy)
    holdout = examples.filter(col("held_out") & col("good"))
    alpha = (1 - policy.confidence) / max(
        holdout.select("stratum").distinct().count(), 1
    )

    def calibrate_stratum(stratum: pa.Table) -> pa.Table:
        passed = np.array(stratum["passed"].to_pylist())
        counts = stratum["count"].to_numpy()
        selected_level, stats = levels[0], {"falsely_rejected": 0, "rate_bound": 0.0}
        for level in levels[1:]:
            n_rejected = counts[(passed < level).any(axis=1)].sum()
            bound = binomial_upper_bound(n_rejected, counts.sum(), alpha)
            if bound > policy.max_false_rejection:
                break
            selected_level, stats = level, {
                "falsely_rejected": n_rejected,
                "rate_bound": bound,
            }
        cutoffs = [
            rule.cutoff(strictness)
            for rule, strictness in zip(policy.rules, selected_level, strict=True)
        ]
        result = {
            "stratum": stratum["stratum"][0].as_py(),
            "cutoffs": cutoffs,
            "holdout": counts.sum(),
        }
        return pa.Table.from_pylist([result | stats])

    return stored(
        holdout.groupBy("stratum").applyInArrow(calibrate_stratum, _THRESHOLDS_SCHEMA)
    )


def _with_rule_results(
    measures: DataFrame, thresholds: DataFrame, policy: QualityPolicy
) -> DataFrame:
    violations = [
        when(rule.exceeds(get("cutoffs", index)), rule.name)
        for index, rule in enumerate(policy.rules)
    ]
    results = join_lookup(
        measures, thresholds.select("stratum", "cutoffs"), ["stratum"], "left"
    )
    results = results.withColumn("failed_rules", array_compact(array(*violations)))
    return results.withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def assess_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return each document's `doc_id`, text measures, `base_failed` and `kept` flags, and `failed_rules` names.

    Null text has no words and fails the base rules. Null is treated as a regular stratum value. Duplicate rows
    are preserved, and other columns are ignored.
    """
    measures = measure_documents(documents, policy)
    results = _with_rule_results(measures, calibrate(measures, labels, policy), policy)
    return results.select("doc_id", *MEASURES, "base_failed", "kept", "failed_rules")


def filter_by_quality(
    documents: DataFrame, thresholds: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the unmodified rows that pass the base rules and the `thresholds` from `calibrate`.

    Text measures are recomputed during the scan, which is cheaper than shuffling the texts to join stored results.
    """
    measures = _with_measures(documents, policy, struct("*").alias("row"))
    return (
        _with_rule_results(measures, thresholds, policy).filter("kept").select("row.*")
    )
