"""Corpus pipeline from raw documents to training sequences: language and quality filters, near-deduplication, packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory. The three filters return
rows of `docs` unchanged, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import language, quality, simhash
from quotemill.llm.queries import build_packing_index, read_corpus_table
from quotemill.storage.scratch import stored


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows, and drop texts that are null, ambiguous or have no letters."""
    return language.filter_by_language_score(docs, language.train(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Calibrate per-language quality rules on the `labels` table, and drop rows that fail them or the base rules."""
    thresholds = quality.calibrate(
        quality.measure_documents(docs), read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, thresholds)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2, and keep the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, search=simhash.PivotSearchConfig(max_distance=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Null text is treated as empty."""
    return build_packing_index(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written to Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
