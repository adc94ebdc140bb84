"""Streaming reader and writer for WARC 1.1 record framing, so a record never has to fit in memory."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from itertools import count
from typing import BinaryIO, NamedTuple

_END_OF_RECORD = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 2**24


class Chunk(NamedTuple):
    """A slice of a record's payload. The first chunk holds the raw WARC and HTTP headers in `head`."""

    record_number: int
    record_id: str | None
    chunk_number: int
    is_last: bool
    fields: dict[str, str]
    head: bytes | None
    data: bytes
    bytes_so_far: int
    digest_so_far: str


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def build_record_header(
    fields: Mapping[str, object], http_header: bytes, payload_bytes: int
) -> bytes:
    """Serialize a record's WARC and HTTP headers, omitting fields whose value is `None`."""
    fields = {**fields, "Content-Length": len(http_header) + payload_bytes}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + http_header


def write_records(
    sink: BinaryIO, parts: Iterator[tuple[bytes | None, bytes, bool]], file_bytes: int
) -> int:
    """Write (header, data, is_last) parts as one gzip member per record and return the record count.

    Writing stops at the first record boundary at or after `file_bytes`.
    """
    record_count = 0
    for header, data, is_last in parts:
        if header is not None:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            sink.write(compressor.compress(header))
        sink.write(compressor.compress(data))
        if is_last:
            sink.write(compressor.compress(_END_OF_RECORD) + compressor.flush())
            record_count += 1
            if sink.tell() >= file_bytes:
                break
    return record_count


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `max_bytes`."""
    lines = bytearray()
    while line := stream.readline(max_bytes - len(lines)):
        lines += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(lines)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC header into a dict keyed by lowercase field name, unfolding continuation lines."""
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n\t", "\n ")
        .split("\n")
    )
    if not version.startswith("WARC/"):
        raise ValueError(f"a record starts with {version[:40]!r}")
    pairs = (
        line.partition(":")
        for line in "\n".join(lines).replace("\n ", " ").split("\n")
        if line
    )
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")
    return fields


def read_chunks(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in a plain or gzipped archive. An empty payload yields one empty chunk."""
    stream = io.BufferedReader(source, 2**20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    for record_number, header in enumerate(
        iter(lambda: _read_header_lines(stream, _MAX_HEADER_BYTES), b"")
    ):
        fields = _parse_header_fields(header)
        size = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header_lines(stream, min(size, _MAX_HEADER_BYTES))
            header = header + http_header
            size = size - len(http_header)
        hasher = hashlib.sha1(usedforsecurity=False)
        bytes_read = 0
        for chunk_number in count():
            data = stream.read(min(chunk_bytes, size - bytes_read))
            if bytes_read < size and not data:
                raise ValueError(f"record {record_number} is cut short")
            hasher.update(data)
            bytes_read += len(data)
            metadata = (
                record_number,
                fields.get("warc-record-id"),
                chunk_number,
                bytes_read == size,
            )
            yield Chunk(
                *metadata,
                fields,
                None if chunk_number else header,
                data,
                bytes_read,
                encode_base32(hasher.digest()),
            )
            if bytes_read == size:
                break
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(
                f"record {record_number} does not end where its Content-Length says"
            )
