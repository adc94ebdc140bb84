"""Byte-level BPE using a rank file. Long texts are encoded in parallel as overlapping chunks.

A chunk starts at an arbitrary offset, so its first pre-tokens may differ from those of the full text. However, a split
pattern without lookbehind is stateless, so adjacent chunks split identically from their first shared boundary on.
Chunks are realigned to those boundaries, and the resulting segments encode to the same token IDs as the full text.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from quotemill.llm.kernels import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    map_texts,
    sanitize_text,
)
from quotemill.storage.scratch import stored

# The split pattern of the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `stride` characters and overlap by `overlap` characters. Neither affects the token IDs."""

    stride: int = 16_384
    overlap: int = 512

    def __post_init__(self):
        if not 0 < self.overlap <= self.stride:
            raise ValueError(
                "the overlap must be positive and no longer than the stride"
            )


def _split_into_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split each text into numbered chunks and materialize them. A unique `row` ID distinguishes duplicate rows."""
    stride = chunking.stride
    overlap = chunking.overlap

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = [
                (row_index, start // stride, text[start : start + stride + overlap])
                for row_index, text in enumerate(batch["text"].to_pylist())
                for start in range(0, max(len(text) - overlap, 1), stride)
            ]
            row_indices, chunk_indices, chunk_texts = map(
                pa.array, zip(*chunks, strict=True)
            )
            rows = (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("text", chunk_texts)
                .append_column("chunk", chunk_indices)
            )
            yield from pa.table(rows).to_batches(SLICE_BYTES // stride + 1)

    indexed_texts = texts.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    return stored(
        indexed_texts.mapInArrow(
            chunk_batches, f"{indexed_texts.schema.toDDL()}, chunk long"
        )
    )


def _find_overlap_boundaries(pattern: str, chunking: ChunkingConfig) -> Column:
    """Return the pre-token boundaries in a chunk's `head` and `tail` overlaps, as offsets from each overlap's start."""

    def find_boundaries(text: str) -> dict[str, list[int]]:
        # Truncation at the chunk end can change the last pre-token, so both of its boundaries are unreliable.
        ends = np.cumsum(
            np.fromiter(map(len, regex.findall(pattern, text)[:-2]), np.int64)
        )
        # Whitespace splitting depends on the following character, so a segment must not end in whitespace.
        tail = [
            end - chunking.stride
            for end in ends[ends >= chunking.stride].tolist()
            if not text[end - 1].isspace()
        ]
        return {"head": ends[ends <= chunking.overlap].tolist(), "tail": tail}

    def kernel(texts: pa.Array) -> pa.Array:
        offsets_type = pa.list_(pa.int32())
        return pa.array(
            map(find_boundaries, texts.to_pylist()),
            pa.struct({"head": offsets_type, "tail": offsets_type}),
        )

    return map_texts(kernel, "struct<head: array<int>, tail: array<int>>", "text")


def _realign_chunks(
    chunks: DataFrame, pattern: str, chunking: ChunkingConfig
) -> DataFrame:
    """Trim overlapping chunks into segments aligned with the pre-token boundaries of the full text.

    If an overlap has no shared boundary, e.g. inside a very long word, later chunks cannot be reliably
    aligned, so the rest of that text is merged into one segment.
    """
    row_window = Window.partitionBy("row")
    ordered_window = row_window.orderBy("chunk")
    chunk = col("chunk")
    shared_boundary = array_min(
        array_intersect("edges.head", lag("edges.tail").over(ordered_window))
    )
    spans = (
        chunks.select(
            "row", "chunk", _find_overlap_boundaries(pattern, chunking).alias("edges")
        )
        .withColumn("seam", when(chunk == 0, 0).otherwise(shared_boundary))
        .withColumn(
            "last_in_step", F.min(when(isnull("seam"), chunk - 1)).over(row_window)
        )
        .withColumn(
            "begin", when(chunk > col("last_in_step"), 0).otherwise(col("seam"))
        )
        .withColumn(
            "end",
            chunking.stride
            + lead("begin", default=chunking.overlap).over(ordered_window),
        )
        .withColumn("fused", coalesce(chunk >= col("last_in_step"), lit(False)))
    )
    spans = stored(
        spans.select(
            "row",
            "chunk",
            "begin",
            "end",
            "fused",
            least(chunk, "last_in_step").alias("piece"),
        )
    )
    trimmed_text = substring("text", col("begin") + 1, col("end") - col("begin"))
    trimmed_chunks = chunks.join(spans, ["row", "chunk"]).withColumn(
        "text", trimmed_text
    )
    merged_text = array_join(
        sort_array(collect_list(struct("chunk", "text")))["text"], ""
    )
    merged_chunks = (
        trimmed_chunks.filter("fused")
        .groupBy("row", "doc_id", "piece")
        .agg(merged_text.alias("text"))
    )
    return (
        trimmed_chunks.filter(~col("fused"))
        .select(*merged_chunks.columns)
        .union(merged_chunks)
    )


class ByteBpe:
    """Byte-level BPE tokenizer loaded from a file of base64 tokens and their ranks, without special tokens.

    `pattern` must match every character, have no capture groups or lookbehind, and use lookahead only after whitespace.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, entries)
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        encoding = tiktoken.Encoding(
            Path(ranks_path).name,
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        limit_arrow_batch_size(spark)
        self._pattern = pattern
        self._encoding = spark.sparkContext.broadcast(encoding)
        self._tokens = spark.sparkContext.broadcast(
            pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            )
        )

    def _ids_of(self, segment: str) -> np.ndarray:
        try:
            return self._encoding.value.encode_to_numpy(segment)
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces, so split here and use it only for BPE merges.
            ranks = {
                token: rank
                for rank, token in enumerate(self._tokens.value.to_pylist())
                if token
            }
            merge_only_encoding = tiktoken.Encoding(
                "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
            )
            pre_tokens = (match[0] for match in regex.finditer(self._pattern, segment))
            return np.fromiter(
                chain.from_iterable(
                    map(merge_only_encoding.encode_ordinary, pre_tokens)
                ),
                np.uint32,
            )

    def _merge(self, segments: pa.Array) -> pa.Array:
        ids = list(map(self._ids_of, segments.to_pylist()))
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids).view(np.int32)
        )

    def encode(
        self, documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
    ) -> DataFrame:
        """Encode each document's full `text`, returning its `doc_id` and an array of token `ids`.

        Null or empty text yields an empty array. Duplicate rows and null `doc_id`s are kept; other columns are ignored.
        """
        texts = documents.select("doc_id", sanitize_text("text").alias("text"))
        ids = map_texts(self._merge, "array<int>", "text").alias("ids")
        # Texts that fit in one chunk need no realignment, so they skip the shuffle.
        fits_in_one_chunk = octet_length("text") <= chunking.stride + chunking.overlap
        segments = _realign_chunks(
            _split_into_chunks(texts.filter(~fits_in_one_chunk), chunking),
            self._pattern,
            chunking,
        )
        ordered_ids = flatten(sort_array(collect_list(struct("piece", "ids")))["ids"])
        encoded_long_texts = (
            segments.select("row", "doc_id", "piece", ids)
            .groupBy("row", "doc_id")
            .agg(ordered_ids.alias("ids"))
        )
        return (
            texts.filter(fits_in_one_chunk)
            .select("doc_id", ids)
            .union(encoded_long_texts.drop("row"))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to raw bytes, which may end in the middle of a character.

        Returns null if the array is null or contains a null or unknown ID.
        """

        @arrow_udf("binary")
        def decode_batch(id_arrays: pa.Array) -> pa.Array:
            tokens = self._tokens.value
            flat_ids = id_arrays.flatten()
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))),
                flat_ids,
                None,
            )
            offsets = np.append(
                0, id_arrays.value_lengths().fill_null(0).to_numpy().cumsum()
            )
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, tokens.take(valid_ids), mask=id_arrays.is_null()
                ),
                b"",
            )

        return decode_batch(ids)
