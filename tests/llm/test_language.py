"""Tests that language predictions are accurate on held-out data and depend only on the input text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import language, queries
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_text
from tests.support import load, collect_tuples

# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne su ta ri vo", "bb": "zü prä gho wy ex ßen"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, syllables), lang, None)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return language.train(
        make_documents(
            spark, [*rows, (None, None, "aa", None), (1, "unlabelled", None, None)]
        )
    )


def predict_languages(spark, model, rows) -> list[tuple]:
    return collect_tuples(
        make_documents(spark, rows)
        .select(model.predict("text").alias("guess"))
        .select("guess.*")
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in load(sample_dir, "documents").to_pylist()
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.99
    )


def test_edge_case_rows(spark, model):
    for (_, text), (lang, score) in zip(
        make_edge_case_rows(),
        predict_languages(spark, model, make_edge_case_rows()),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 0.5 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_long_text_is_not_truncated(spark, model):
    text = generate_text(1, 20_000, SYLLABLES["aa"]) + generate_text(
        2, 60_000, SYLLABLES["bb"]
    )
    assert predict_languages(spark, model, [(1, text)]) == [("bb", 1.0)]


def test_ngrams_are_independent_of_batching():
    def hash_ngrams(texts: list[str]) -> list[list[int]]:
        buckets_per_text = [[] for _ in texts]
        for text_slice, starts, buckets in language.NgramHasher().windows(
            pa.array(texts)
        ):
            for text_buckets, segment in zip(
                buckets_per_text[text_slice],
                np.split(buckets, starts[1:], axis=1),
                strict=True,
            ):
                text_buckets += segment[segment > 0].tolist()
        return list(map(sorted, buckets_per_text))

    texts = ["Ab", "", generate_text(1, 12_000), "c", generate_text(2, 12_000), "1 2"]
    assert hash_ngrams(texts) == [hash_ngrams([text])[0] for text in texts]
    assert len(hash_ngrams(["Ab"])[0]) == len(
        ["a", "b", " a", "ab", "b ", "  a", " ab", "ab ", "b  "]
    )


def test_filter_preserves_identified_rows(spark, model):
    docs = make_documents(
        spark,
        [
            (1, generate_text(1)),
            (1, generate_text(1)),
            (2, "42"),
            (3, None),
            (None, generate_text(2)),
        ],
    )
    assert language.filter_by_language_score(docs, model).collect() == [
        docs.collect()[index] for index in (0, 1, 4)
    ]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = language.train(make_documents(spark, []))
    assert predict_languages(spark, empty_model, [(1, "words")]) == [("und", 0)]
    filtered_df = language.filter_by_language_score(
        make_documents(spark, [(1, "words"), (2, "42"), (3, None)]), empty_model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.train(
            make_documents(spark, [(1, "a", lang, None) for lang in "abc"]),
            max_model_bytes=2**20,
        )
