"""Tests that WARC archives round-trip every page and stream records of any size in chunks. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.errors import PythonException

from quotemill.llm import queries, warc, warc_format
from quotemill.session import create_small_dataframe
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, load, collect_tuples

COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "intact",
)
SAMPLE_WARC_BYTES = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nNote: one\r\n two\r\n"
    b"CONTENT-LENGTH: 7\r\n\r\nab\r\n\r\nc\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )


def reference_records(rows, min_revisit_bytes: int = 0) -> list[tuple]:
    records, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        records.append((page_id, len(payload), digest(payload), *type_and_ref, True))
        first_id_by_payload.setdefault(payload, page_id)
    return records


def test_sample_pages(spark, sample_dir):
    rows = [tuple(row.values()) for row in load(sample_dir, "pages").to_pylist()]
    assert_same_rows(
        collect_tuples(queries.warc_round_trip(spark, sample_dir)),
        reference_records(rows),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_edge_case_pages(spark, tmp_path, min_revisit_bytes):
    rows = [(page_id, None, html) for page_id, html in make_edge_case_rows()]
    rows += [
        (
            page_id,
            "http://example.org/é \r\nWARC-Type: forged",
            SAMPLE_WARC_BYTES.decode(),
        )
        for page_id in (3, None, 2)
    ]
    rows += [(page_id, "", "x" * warc.CHUNK_BYTES) for page_id in range(10, 60)]
    path = str(tmp_path / "web archives 100%")
    assert warc.write_pages(
        create_pages_df(spark, rows), path, min_revisit_bytes, file_bytes=2000
    ) == len(rows)
    records_df = warc.index_records(warc.read_chunks(spark, path, chunk_bytes=1000))
    assert_same_rows(
        collect_tuples(records_df.select(*COLUMNS)),
        reference_records(rows, min_revisit_bytes),
    )
    assert records_df.select("record_id").distinct().count() == len(rows)


def test_chunks_have_running_digests_and_round_trip_exactly(spark, tmp_path):
    (tmp_path / "in.warc").write_bytes(SAMPLE_WARC_BYTES)
    chunks_df = warc.read_chunks(spark, str(tmp_path / "in.warc"), chunk_bytes=3)
    assert collect_tuples(
        chunks_df.select(
            "record_id",
            "chunk_number",
            "data",
            "bytes_so_far",
            "digest_so_far",
            "is_last",
        )
    ) == [
        ("<urn:x:1>", 0, b"ab\r", 3, digest(b"ab\r"), False),
        ("<urn:x:1>", 1, b"\n\r\n", 6, digest(b"ab\r\n\r\n"), False),
        ("<urn:x:1>", 2, b"c", 7, digest(b"ab\r\n\r\nc"), True),
    ]
    assert chunks_df.first().fields["note"] == "one two"
    assert warc.write_chunks(chunks_df.repartition(3), str(tmp_path / "copy")) == 1
    assert [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("copy/part-*")
    ] == [SAMPLE_WARC_BYTES]


def test_large_record_streams_with_bounded_memory():
    block = b"made up " * 2**13
    n_blocks = 3000
    archive = io.BytesIO()
    header = warc_format.build_record_header(
        {"WARC-Type": "resource"}, b"", len(block) * n_blocks
    )
    tracemalloc.start()
    warc_format.write_records(
        archive,
        ((None if i else header, block, i == n_blocks - 1) for i in range(n_blocks)),
        2**30,
    )
    archive.seek(0)
    (last_chunk,) = (
        chunk for chunk in warc_format.read_chunks(archive, 2**16) if chunk.is_last
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert last_chunk.bytes_so_far == len(block) * n_blocks > 20 * peak_bytes


@pytest.mark.parametrize(
    "damaged",
    [
        SAMPLE_WARC_BYTES[:-8],
        SAMPLE_WARC_BYTES.replace(b": 7", b": 6"),
        SAMPLE_WARC_BYTES.replace(b": 7", b": -7"),
        b"<p>",
    ],
)
def test_rejects_corrupt_record(damaged):
    with pytest.raises(ValueError, match="record"):
        list(warc_format.read_chunks(io.BytesIO(damaged), 4))


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(SAMPLE_WARC_BYTES)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.read_chunks(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert warc.write_pages(create_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert (
        warc.index_records(warc.read_chunks(spark, str(tmp_path / "none"))).collect()
        == []
    )
