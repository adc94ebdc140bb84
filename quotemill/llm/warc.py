"""Read and write WARC archives as a chunk table: one row per record ID and chunk number, with incremental digests.

Payloads are streamed in chunks, so a record can exceed a task's memory or Spark's row size limit. The last chunk
of a record holds the length and SHA-1 of the full payload.
"""

import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    sha1,
    struct,
    to_json,
    unhex,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.distributed.copies import number_duplicates
from quotemill.distributed.joins import join_lookup
from quotemill.llm import warc_format
from quotemill.llm.kernels import BATCH_BYTES
from quotemill.llm.task_files import (
    open_input,
    open_output,
    publishing_files,
    repartition_files,
)
from quotemill.storage.scratch import stored

# Spark reads Parquet in batches of 4,096 rows, so scanning a stored chunk table takes at most 64 MB per batch.
CHUNK_BYTES = 2**14
FILE_BYTES = 2**30

_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_number": pa.int64(),
        "record_id": pa.string(),
        "chunk_number": pa.int64(),
        "is_last": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
        "head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)
# Profile URI defined by the WARC standard for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _write_archives(
    df: DataFrame,
    iter_parts: Callable[[pa.RecordBatch], Iterator],
    path: str,
    file_bytes: int,
) -> int:
    def write_partition(
        batches: Iterator[pa.RecordBatch], new_path: Callable[[], str]
    ) -> Iterator[tuple[str, list[int]]]:
        parts = chain.from_iterable(map(iter_parts, batches))
        for first_part in parts:
            with open_output(file_path := new_path()) as sink:
                record_count = warc_format.write_records(
                    sink, chain([first_part], parts), file_bytes
                )
            yield file_path, [record_count]

    with publishing_files(df, write_partition, path, ".warc.gz") as (_, files):
        return sum(record_count for (record_count,) in files.values())


def _build_page_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page with its record ID and either its `payload` or the original's ID in `refers_to`."""
    payload = coalesce("html", lit("")).cast("binary")
    page_key = struct(isnull("page_id").alias("no_id"), "page_id", "url")
    captures = pages.select(page_key.alias("page"), payload.alias("payload"))
    captures = captures.withColumns(
        {"sha1": unhex(sha1("payload")), "size": length("payload")}
    )
    can_dedup = col("size") >= min_revisit_bytes

    # Spark also applies the rank limit before the shuffle, so each task shuffles only one copy of a duplicate payload.
    rank = row_number().over(Window.partitionBy("sha1").orderBy("page"))
    originals = (
        captures.where(can_dedup)
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank")
    )

    numbered = number_duplicates(
        captures.withColumn("payload", when(~can_dedup, col("payload"))), store=stored
    )
    first_pages = (
        numbered.where(can_dedup)
        .groupBy("sha1")
        .agg(F.min("page").alias("first"), count("*").alias("pages"))
    )
    duplicates = join_lookup(
        numbered, first_pages.where(col("pages") > 1).drop("pages"), ["sha1"]
    )
    revisits = duplicates.where((col("page") != col("first")) | (col("copy") > 0))

    other_records = numbered.where(~can_dedup).unionByName(
        revisits, allowMissingColumns=True
    )
    records = originals.unionByName(other_records, allowMissingColumns=True)
    record_id = F.md5(
        concat_ws(" ", to_json("page"), F.hex("sha1"), zeroifnull("copy"))
    )
    original_id = when(
        isnotnull("first"),
        F.md5(concat_ws(" ", to_json("first"), F.hex("sha1"), lit(0))),
    )
    id_columns = (
        record_id.alias("record_id"),
        original_id.alias("refers_to"),
        "page.page_id",
        "page.url",
    )
    return records.select(
        *id_columns, "sha1", "size", coalesce("payload", lit(b"")).alias("payload")
    )


def _build_page_header(record: dict, date: str, stored_bytes: int) -> bytes:
    def format_urn(md5: str | None) -> str | None:
        return md5 and f"<{uuid.UUID(md5, version=3).urn}>"

    fields = {
        "WARC-Type": "revisit" if record["refers_to"] else "response",
        "WARC-Record-ID": format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": "sha1:" + warc_format.encode_base32(record["sha1"]),
        "WARC-Profile": record["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": format_urn(record["refers_to"]),
        "Page-ID": record["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_format.build_record_header(
        fields, _HTTP_HEADER_TEMPLATE % record["size"], stored_bytes
    )


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to the new directory `path` and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by ID (nulls last), then URL, becomes a
    response record and the rest become revisit records. Duplicate rows each get their own record. Null `html` is
    treated as empty, a missing URL becomes `about:blank`, and URLs are percent-encoded where needed. Other columns
    are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_parts(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[bytes | None, memoryview, bool]]:
        for record, value in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"], strict=True
        ):
            payload = memoryview(value.as_buffer())
            header = _build_page_header(record, date, len(payload))
            for start in range(0, max(len(payload), 1), CHUNK_BYTES):
                yield None if start else header, payload[
                    start : start + CHUNK_BYTES
                ], start + CHUNK_BYTES >= len(payload)

    return _write_archives(
        _build_page_records(pages, min_revisit_bytes), iter_parts, path, file_bytes
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a chunk table.

    `fields` holds the record's WARC fields keyed by lowercase name. `head` holds the raw headers, on chunk 0 only.
    `bytes_so_far` and `digest_so_far` (base32 SHA-1) cover the payload up to and including the chunk's `data`.
    A corrupt archive fails the job with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with open_input(archive) as source:
                chunks = warc_format.read_chunks(source, chunk_bytes)
                try:
                    while rows := list(islice(chunks, BATCH_BYTES // chunk_bytes + 1)):
                        yield pa.record_batch(
                            [[archive] * len(rows), *zip(*rows, strict=True)],
                            schema=_CHUNKS_SCHEMA,
                        )
                except (ValueError, EOFError, zlib.error) as exc:
                    raise ValueError(f"{archive} is damaged: {exc}") from exc

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return repartition_files(files.select("path")).mapInArrow(
        read_partition, from_arrow_schema(_CHUNKS_SCHEMA)
    )


def write_chunks(chunks: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Write a chunk table to new archives and return the record count. Each record must have all of its chunks."""

    def iter_parts(batch: pa.RecordBatch) -> Iterator[tuple[bytes | None, bytes, bool]]:
        return zip(*batch.to_pydict().values(), strict=True)

    record_key = ("archive", "record_number")
    sorted_chunks = chunks.repartition(*record_key).sortWithinPartitions(
        *record_key, "chunk_number"
    )
    return _write_archives(
        sorted_chunks.select("head", "data", "is_last"), iter_parts, path, file_bytes
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving each revisit's payload size and digest from the referenced response.

    The columns are `record_id`, `record_type`, `url`, `page_id`, `payload_bytes`, `payload_digest`, `refers_to` (the
    response's page ID) and `intact` (whether the computed digest matches the declared one). If a revisit's response
    is missing, the last four are null.
    """
    fields = col("fields")
    records = chunks.where("is_last").select(
        "record_id",
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-refers-to"].alias("target"),
        fields["warc-payload-digest"].alias("declared"),
        struct("bytes_so_far", "digest_so_far").alias("payload"),
    )
    records = stored(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    revisits = records.where(is_revisit).drop("payload")
    targets = originals.groupBy(col("record_id").alias("target")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload").alias("payload")
    )
    resolved = originals.unionByName(
        join_lookup(revisits, targets, ["target"], "left"), allowMissingColumns=True
    )
    digest = col("payload.digest_so_far")
    return resolved.select(
        *("record_id", "record_type", "url", "page_id"),
        col("payload.bytes_so_far").alias("payload_bytes"),
        digest.alias("payload_digest"),
        "refers_to",
        (upper("declared") == concat(lit("SHA1:"), digest)).alias("intact"),
    )
