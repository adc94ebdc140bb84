"""Named queries that run each corpus operator on a directory of Parquet tables, replacing large outputs with digests.

The `TOKENIZER_DIR` environment variable points to the directory containing the vocabulary files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
)

from quotemill.llm import (
    chat,
    embeddings,
    language,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    warc,
)
from quotemill.llm.byte_bpe import ByteBpe
from quotemill.llm.tokens import TokenEncoder
from quotemill.sources.tables import get_table_path
from quotemill.storage import scratch

SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def build_packing_index(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    encoder = TokenEncoder(
        documents.sparkSession, vocabulary_file("byte_bpe_50k.json"), end_id=0
    )
    pieces = packing.split_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    grouped = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read them back and return each record's metadata."""
    path = scratch.new_path(spark, "archives")
    warc.write_pages(read_corpus_table(spark, data_dir, "pages"), path)
    records = warc.index_records(warc.read_chunks(spark, path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of another."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position."""
    return build_packing_index(read_corpus_table(spark, data_dir, "documents"))


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text measures and whether it passes the quality rules calibrated on the labels."""
    assessed = quality.assess_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    return assessed.drop("n_lines")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and its number of neighbors with cosine similarity >= 0.95."""
    return embeddings.find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards balanced by byte size."""
    sharded = sharding.with_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    )
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    # Size-balanced sharding makes no guarantee about a row's assignment when a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", checksum, strategy, "shard", "slot", grown_shard
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read them back and summarize each document."""
    path = scratch.new_path(spark, "tokens")
    encoder = TokenEncoder(spark, vocabulary_file("word_bpe_49k.json"), end_id=2)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, encoder
    )
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe(spark, vocabulary_file("byte_bpe_50k.tiktoken"))
    return tokenizer.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = language.train(documents.filter(~is_held_out))
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*")
