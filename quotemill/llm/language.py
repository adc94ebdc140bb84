"""Language identification using multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of all training texts. The model is a matrix of log-probabilities with a row per language
and a column per hash bucket, so its size does not depend on the corpus. It is broadcast, and each batch of texts
is scored as a sparse matrix product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from quotemill.llm.kernels import (
    limit_arrow_batch_size,
    map_texts,
    iter_text_slices,
    sanitize_text,
)

UNDETERMINED = "und"

_WINDOW_CHARS = 2**16
# The Fibonacci hashing multiplier (2^32 / golden ratio), which mixes the upper bits evenly, and the 32-bit FNV prime.
_MIXER, _BASE = 0x9E3779B1, 0x01000193


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of 1 to `longest` characters into `2**bits` buckets.

    Letters are lowercased and all other characters are treated as spaces. N-grams with no letters hash to bucket 0,
    which is ignored.
    """

    longest: int = 3
    bits: int = 17

    def windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the sparse n-gram count matrix one character window at a time, to support texts of any length.

        Each tuple holds the slice of texts in the window, their start offsets, and the bucket for each n-gram length
        and position.
        """
        padding = " " * self.longest
        padded = [padding + text.lower() for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, padded)])
        joined = "".join([*padded, padding])
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            size = min(_WINDOW_CHARS, offsets[-1] - start)
            code_points = np.frombuffer(
                joined[start : start + size + self.longest].encode("utf-32-le"), "<u4"
            )
            letters = code_points * np.strings.isalpha(code_points.view("<U1"))
            buckets = np.empty((self.longest, size), np.intp)
            rolling_hash = np.zeros(size, np.uint32)
            for i in range(self.longest):
                rolling_hash = rolling_hash * np.uint32(_BASE) + letters[i : i + size]
                buckets[i] = rolling_hash * np.uint32(pow(_MIXER, i + 1, 2**32)) >> (
                    32 - self.bits
                )
            text_slice = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, start + size),
            )
            yield text_slice, np.maximum(offsets[text_slice] - start, 0), buckets


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model holding the sorted `languages`, their log-priors and their per-bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its posterior probability, `score`.

        Ties resolve to the first language in sorted order. Returns `und` with score 0 if the text is null or has
        no letters, or if the model has no languages.
        """
        labels = pa.array([UNDETERMINED, *self.languages])
        log_priors = self.log_priors
        hasher = self.hasher
        broadcast_weights = SparkSession.active().sparkContext.broadcast(
            self.log_probabilities
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            log_likelihoods = np.zeros((len(log_priors), len(texts)))
            for text_slice, starts, buckets in hasher.windows(texts):
                for sums, weights in zip(
                    log_likelihoods, broadcast_weights.value, strict=True
                ):
                    sums[text_slice] += np.add.reduceat(
                        weights.take(buckets).sum(axis=0), starts, dtype=np.float64
                    )
            label_indices = np.zeros(len(texts), int)
            scores = np.zeros(len(texts))
            if (has_features := log_likelihoods.any(axis=0)).any():
                log_joint = log_likelihoods[:, has_features] + log_priors[:, None]
                label_indices[has_features] = log_joint.argmax(axis=0) + 1
                scores[has_features] = 1 / np.exp(
                    log_joint - log_joint.max(axis=0)
                ).sum(axis=0)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        return map_texts(
            predict_batch, "struct<lang_pred: string, score: double>", text
        )


def _count_ngrams_by_bucket(
    labelled: DataFrame, languages: list[str], hasher: NgramHasher
) -> np.ndarray:
    """Count n-grams by language and bucket, pre-aggregating within each partition before the shuffle."""
    shape = (len(languages), 2**hasher.bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_text_slices(batch["text"])
        ):
            lang_offsets = (
                pc.index_in(rows["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
                * shape[1]
            )
            for text_slice, starts, buckets in hasher.windows(rows["text"]):
                flat_indices = buckets + np.repeat(
                    lang_offsets[text_slice], np.diff(starts, append=buckets.shape[1])
                )
                np.add.at(counts, flat_indices.ravel(), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "ngrams": counts[nonzero_indices]}
        )

    limit_arrow_batch_size(labelled.sparkSession)
    partial_counts = labelled.mapInArrow(count_partition, "cell long, ngrams long")
    totals = (
        partial_counts.groupBy("cell").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def train(
    documents: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_model_bytes: int = 2**26,
) -> LanguageModel:
    """Train a model on the `text` of every row with a non-null `lang`.

    Rows are not deduplicated, and null text is treated as empty. Raises ValueError if the matrix would exceed
    `max_model_bytes`, which by default allows 128 languages.
    """
    labelled = documents.filter(isnotnull("lang")).select(
        "lang", sanitize_text("text").alias("text")
    )
    max_languages = max_model_bytes // (np.float32().nbytes * 2**hasher.bits)
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: use fewer hash bits or raise max_model_bytes"
        )

    smoothed = (
        _count_ngrams_by_bucket(labelled, list(doc_counts), hasher)[:, 1:] + smoothing
    )
    log_probabilities = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True), dtype=np.float32
    )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(
        list(doc_counts),
        log_priors,
        np.pad(log_probabilities, ((0, 0), (1, 0))),
        hasher,
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the unmodified rows whose `text` is assigned a language with a score of at least `min_score`.

    A model with no languages cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    predictions = documents.select(
        struct("*").alias("row"), model.predict("text").alias("guess")
    )
    is_identified = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")
