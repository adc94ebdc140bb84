"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map for zero-copy access.

Files use the Arrow IPC file format, whose footer allows random access to any batch. Each row is one sequence:
`input_ids` and `attention_mask` as fixed-size lists, plus the `doc_ids` and `doc_starts` of the documents that
start in it. Documents are stored contiguously and never span files; only a file's last sequence is padded.
Ids are 16-bit when the vocabulary fits. `manifest.parquet` lists the files in order.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, xxhash64

from quotemill.llm.kernels import (
    BATCH_BYTES,
    unflatten_bytes,
    flatten_bytes,
    iter_text_slices,
    sanitize_text,
)
from quotemill.llm.task_files import (
    open_input,
    open_output,
    publishing_files,
    repartition_files,
)
from quotemill.llm.tokens import ID_TYPE, TokenEncoder
from quotemill.session import get_shuffle_partitions, create_small_dataframe
from quotemill.storage import folders

_MANIFEST = "manifest.parquet"
_MANIFEST_SCHEMA = (
    "name string, tokens long, sequences long, first_token long, first_sequence long"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout settings. `tokens_per_file` is a soft limit, checked after each chunk of documents."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 2**28
    pad_id: int = 0

    def schema(self, max_token_id: int) -> pa.Schema:
        id_type = pa.uint16() if max(max_token_id, self.pad_id) < 2**16 else pa.uint32()
        return pa.schema(
            {
                "input_ids": pa.list_(id_type, self.sequence_length),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )


@dataclass
class _Stretch:
    """A contiguous chunk of token `ids`, with the `doc_ids` and offsets (`starts`) of documents that start in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    @classmethod
    def empty(cls) -> "_Stretch":
        return cls(
            np.empty(0, ID_TYPE), pa.array([], pa.int64()), np.empty(0, np.int64)
        )

    @classmethod
    def from_sequences(cls, batch: pa.RecordBatch) -> "_Stretch":
        ids = (
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
        )
        row_starts = (
            pc.list_parent_indices(batch["doc_starts"]).to_numpy()
            * batch["input_ids"].type.list_size
        )
        return cls(
            ids,
            batch["doc_ids"].flatten(),
            row_starts + batch["doc_starts"].flatten().to_numpy(),
        )

    def extend(self, other: "_Stretch") -> None:
        self.starts = np.append(self.starts, other.starts + len(self.ids))
        self.doc_ids = pa.concat_arrays([self.doc_ids, other.doc_ids])
        self.ids = np.append(self.ids, other.ids)

    def pop_front(self, num_tokens: int) -> "_Stretch":
        num_docs = np.searchsorted(self.starts, num_tokens)
        head = _Stretch(
            self.ids[:num_tokens], self.doc_ids[:num_docs], self.starts[:num_docs]
        )
        self.ids, self.doc_ids, self.starts = (
            self.ids[num_tokens:],
            self.doc_ids[num_docs:],
            self.starts[num_docs:] - num_tokens,
        )
        return head

    def as_sequences(
        self, layout: TokenFileLayout, schema: pa.Schema
    ) -> pa.RecordBatch:
        length = layout.sequence_length
        padded = np.pad(
            self.ids, (0, -len(self.ids) % length), constant_values=layout.pad_id
        )
        list_offsets = np.searchsorted(
            self.starts, np.arange(0, len(padded) + 1, length)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(self.ids)), length
            ),
            pa.ListArray.from_arrays(list_offsets, self.doc_ids),
            pa.ListArray.from_arrays(list_offsets, self.starts % length),
        ]
        return pa.record_batch(columns, names=schema.names).cast(schema)

    def as_documents(self, first_token: int) -> pa.RecordBatch:
        boundaries = np.append(self.starts, len(self.ids))
        ids = unflatten_bytes(self.ids, boundaries * ID_TYPE.itemsize)
        return pa.record_batch(
            {
                "doc_id": self.doc_ids,
                "start": first_token + self.starts,
                "n_tokens": np.diff(boundaries),
                "ids": ids,
            }
        )


def _write_file(
    path: str, chunks: Iterator[_Stretch], layout: TokenFileLayout, schema: pa.Schema
) -> int:
    """Write chunks of complete documents until the file is full, and return the number of tokens written."""
    buffer = _Stretch.empty()
    num_tokens = 0
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    with open_output(path) as sink, pa.ipc.new_file(sink, schema) as writer:
        for chunk in chunks:
            buffer.extend(chunk)
            while len(buffer.ids) > tokens_per_batch:
                writer.write_batch(
                    buffer.pop_front(tokens_per_batch).as_sequences(layout, schema)
                )
            if (num_tokens := num_tokens + len(chunk.ids)) >= layout.tokens_per_file:
                break
        writer.write_batch(buffer.as_sequences(layout, schema))
    return num_tokens


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: TokenEncoder,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each row's `text` and write the token ids to the new directory `path`, in ascending `doc_id` order.

    Null ids sort last, and ties are broken by text hash. A null text is treated as empty and yields only the end id.
    Duplicate rows are all written, other columns are ignored, and empty input produces only an empty manifest.
    """
    spark = documents.sparkSession
    schema = layout.schema(encoder.largest_id)

    def encode_batch(batch: pa.RecordBatch) -> _Stretch:
        data, offsets = flatten_bytes(encoder(batch["text"]))
        return _Stretch(
            data.view(ID_TYPE), batch["doc_id"], offsets[:-1] // ID_TYPE.itemsize
        )

    def write_partition(
        batches: Iterator[pa.RecordBatch], new_path: Callable[[], str]
    ) -> Iterator[tuple[str, list[int]]]:
        chunk_bytes = min(BATCH_BYTES, layout.tokens_per_file)
        chunks = (
            encode_batch(batch[part])
            for batch in batches
            for part in iter_text_slices(batch["text"], chunk_bytes)
        )
        for first_chunk in chunks:
            file = new_path()
            num_tokens = _write_file(file, chain([first_chunk], chunks), layout, schema)
            yield file, [num_tokens, -(-num_tokens // layout.sequence_length)]

    # Sort before tokenizing; otherwise sampling for the range partition bounds would tokenize each text again.
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts = documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    ordered = texts.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with publishing_files(ordered, write_partition, path, ".arrow") as (
        staging_dir,
        files,
    ):
        file_offsets = np.cumsum([[0, 0], *files.values()], axis=0).tolist()
        entries = [
            (name, *counts, *starts)
            for (name, counts), starts in zip(files.items(), file_offsets, strict=False)
        ]
        create_small_dataframe(spark, entries, _MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(folders.join(staging_dir, _MANIFEST))


def _read_documents(path: str, first_token: int) -> Iterator[pa.RecordBatch]:
    buffer = _Stretch.empty()
    with open_input(path) as source:
        reader = pa.ipc.open_file(source)
        for index in range(reader.num_record_batches):
            buffer.extend(_Stretch.from_sequences(reader.get_batch(index)))
            # Keep the last document buffered, as it may continue in the next batch.
            complete_docs = buffer.pop_front(buffer.starts[-1])
            yield complete_docs.as_documents(first_token)
            first_token += len(complete_docs.ids)
    yield buffer.as_documents(first_token)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and binary `ids`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from filter(len, _read_documents(**file))

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        folders.join(path, _MANIFEST)
    )
    file_path = concat(lit(folders.qualify_path(spark, path) + "/"), "name").alias(
        "path"
    )
    files = repartition_files(manifest.select(file_path, "first_token"))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class MappedSequences:
    """Random access to the sequences in a mounted directory, for use in a training data loader."""

    def __init__(self, folder: str):
        self._folder = folder
        self._files = (
            pq.read_table(folders.join(folder, _MANIFEST))
            .sort_by("first_sequence")
            .to_pylist()
        )
        self._length = sum(file["sequences"] for file in self._files)
        self._readers = {}

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> pa.RecordBatch:
        """Return a single-row batch whose buffers are zero-copy views of the memory-mapped file."""
        if not 0 <= index < self._length:
            raise IndexError(index)
        file = self._files[
            bisect_right(self._files, index, key=lambda entry: entry["first_sequence"])
            - 1
        ]
        if file["name"] not in self._readers:
            self._readers[file["name"]] = pa.ipc.open_file(
                pa.memory_map(folders.join(self._folder, file["name"]))
            )
        reader = self._readers[file["name"]]
        batch_index, row_index = divmod(
            index - file["first_sequence"], reader.get_batch(0).num_rows
        )
        return reader.get_batch(batch_index).slice(row_index, 1)
