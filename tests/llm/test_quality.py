"""Tests that quality metrics match reference counts and that only holdout-validated thresholds are applied."""

import math
from collections import Counter

import pytest

from quotemill.llm import quality, queries
from quotemill.session import create_small_dataframe
from tests.llm.corpus import (
    WORD_PATTERN,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, load, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def junk(seed: int) -> str:
    """Generate deliberately corrupted text with a symbol after most words."""
    return generate_text(seed, 60).replace(" ", "# ")


def test_sample_documents(spark, sample_dir):
    assessments_df = queries.quality_assessments(spark, sample_dir)
    rows = load(sample_dir, "documents").select(["doc_id", "text"]).to_pylist()
    assert_same_rows(
        collect_tuples(assessments_df.select(*BASE_COLUMNS)),
        [reference_quality_metrics(**row) for row in rows],
    )
    labelled_df = assessments_df.filter("NOT base_failed").join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_tuples(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_base_rule_boundaries(spark):
    words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:15] + words[:45],
        words[:16] + words[:44],
    ]
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(boundary_cases)
    ]
    labels_df = create_small_dataframe(
        spark, [(1, 1), (1, 0), (None, 1), (2, None)], LABELS_SCHEMA
    )
    assessments_df = quality.assess_quality(
        make_documents(spark, [(*row, None, None) for row in rows]), labels_df
    )
    assert_same_rows(
        collect_tuples(assessments_df.select(*BASE_COLUMNS)),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert [reference_quality_metrics(*row)[-1] for row in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert assessments_df.filter("kept = base_failed").isEmpty()


def test_each_stratum_uses_only_holdout_validated_thresholds(spark):
    def make_examples(
        lang: str | None, good_texts: list[str], n_bad: int
    ) -> list[tuple]:
        return [(text, lang, 1) for text in good_texts] + [
            (junk(-seed), lang, 0) for seed in range(1000, 1000 + n_bad)
        ]

    clean_texts = [generate_text(seed, 60) for seed in range(300)]
    examples = [
        *make_examples("plain", clean_texts, 300),
        *make_examples(None, clean_texts, 10),
        *make_examples(
            "symbols are normal", clean_texts + list(map(junk, range(40))), 10
        ),
        *make_examples("few labels", clean_texts[:30], 10),
        *make_examples("only copies", clean_texts[:5] * 100, 10),
    ]
    docs = make_documents(
        spark,
        [
            (doc_id, text, lang, "web")
            for doc_id, (text, lang, _) in enumerate(examples)
        ],
    )
    labels_df = create_small_dataframe(
        spark,
        [(doc_id, label) for doc_id, (*_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    thresholds_df = quality.calibrate(quality.measure_documents(docs), labels_df)
    assert all(
        row.rate_bound <= 0.05 and row.falsely_rejected == 0
        for row in thresholds_df.collect()
    )

    filtered_df = quality.filter_by_quality(docs, thresholds_df)
    assert filtered_df.columns == docs.columns
    expected = [
        doc_id
        for doc_id, (_, lang, is_good) in enumerate(examples)
        if is_good or lang not in ("plain", None)
    ]
    assert sorted(row.doc_id for row in filtered_df.collect()) == expected


@pytest.mark.parametrize(("failures", "trials"), [(0, 1), (0, 59), (3, 100), (40, 900)])
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = quality.binomial_upper_bound(failures, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.01)


def test_binomial_upper_bound_is_one_when_all_trials_fail():
    assert quality.binomial_upper_bound(7, 7, 0.05) == 1


def test_empty_input(spark):
    assert (
        quality.assess_quality(
            make_documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
