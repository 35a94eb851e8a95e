"""Encoders and parsers for WARC 1.1 records and HTTP chunked transfer encoding."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
# Exceptions raised when reading a corrupt archive. File system failures raise none of these.
CORRUPTION_ERRORS = (ValueError, EOFError, gzip.BadGzipFile, zlib.error)
# Header fields copied from the first segment to each continuation record.
_REPEATED_FIELDS = ("WARC-Date", "WARC-Target-URI")
_READ_BYTES = 16 << 20
# Some servers terminate header lines with a bare LF.
_HEADER_END = re.compile(rb"\n\r?\n")
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.I | re.M)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def normalize_digest(declared: str) -> str | None:
    """Convert a declared base32 or hex SHA-1 to ``payload_digest`` format; None if not SHA-1."""
    algorithm, _, value = declared.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    is_hex = re.fullmatch("[0-9A-F]{40}", value)
    return base64.b32encode(bytes.fromhex(value)).decode() if is_hex else value


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting null fields and percent-encoding line breaks in values."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in lines
    )
    return CRLF.join([b"WARC/1.1", *escaped_lines, b"", block, CRLF])


def encode_segments(
    fields: Mapping[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Yield the serialized record, split into segments if its block exceeds ``max_bytes``."""
    if len(block) <= max_bytes:
        yield encode_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:max_bytes])
    for segment_no, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id.removesuffix('>')}#{segment_no}>",
            **{name: fields.get(name) for name in _REPEATED_FIELDS},
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation, block[start : start + max_bytes])


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lowercase keys) and block. Raise ``ValueError`` if malformed."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not start with its version")
        fields, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t" and fields:
                fields[name] += " " + header_line.strip()
            else:
                name, _, value = header_line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise ValueError("A record has no length")
        yield fields, _read_block(stream, int(length))


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    """Apply chunked transfer encoding to the payload."""
    chunks = [
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Strip chunk sizes, extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None


def parse_http_body(block: bytes) -> tuple[bytes, bytes | None]:
    """Return the raw HTTP body and the dechunked payload (None if the framing is malformed)."""
    separator = _HEADER_END.search(block)
    if not separator:
        return b"", b""
    body = block[separator.end() :]
    return body, (
        decode_chunks(body) if _CHUNKED.search(block, 0, separator.start()) else body
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read a block incrementally so that a corrupt length cannot cause an oversized allocation."""
    parts = []
    while length:
        parts.append(stream.read(min(length, _READ_BYTES)))
        if not parts[-1]:
            raise ValueError("A record is cut off")
        length -= len(parts[-1])
    return b"".join(parts)
