"""Encode WARC 1.1 (ISO 28500) records and parse them from byte streams."""

import io
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

MAX_HEADER_BYTES = 2**24
RECORD_END = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS


def encode_record(
    fields: Mapping[str, str | None], block: bytes, gzip_level: int
) -> bytes:
    """Encode a record as a separate gzip member, or uncompressed if ``gzip_level`` is 0. Null fields are omitted."""
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in fields.items() if value is not None],
    ]
    # Escape line breaks in values to prevent header injection.
    header = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join(
        [
            f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode(),
            block,
            RECORD_END,
        ]
    )
    return zlib.compress(record, gzip_level, GZIP_WBITS) if gzip_level else record


def read_records(
    stream: BinaryIO, predicate: Callable[[dict[str, str]], bool], with_blocks: bool
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and block of each record matching ``predicate``, seeking past all other blocks.

    Raises ValueError if a record is corrupt or truncated.
    """
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = _read_header_fields(stream)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("A WARC record has no valid Content-Length")
        length = int(fields["content-length"])
        is_match = predicate(fields)
        block = None
        if is_match and with_blocks:
            block = stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError(
                f"Record {fields.get('warc-record-id')} does not end where its length says"
            )
        if is_match:
            yield fields, block


def parse_http_message(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Parse an HTTP message into its status, header fields and body, decoding any chunked transfer encoding."""
    stream = io.BytesIO(block)
    version, _, rest = stream.readline().partition(b" ")
    status = (
        int(rest[:3]) if version.startswith(b"HTTP/") and rest[:3].isdigit() else None
    )
    fields = _read_header_fields(stream)
    body = stream.read()
    return (
        status,
        fields,
        (
            _decode_chunked_body(body)
            if "chunked" in fields.get("transfer-encoding", "").lower()
            else body
        ),
    )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read ``Name: value`` lines up to the next empty line into a dict keyed by lowercase name."""
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_HEADER_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if it cannot be parsed.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
