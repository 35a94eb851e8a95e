"""Tests for WARC reading and writing. All pages, archives and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyproof.llm import files, queries, warc, warc_format
from skyproof.sources.storage import checkpoint
from skyproof.sources.tables import create_inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
    without_broadcasts,
)
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SMALL_ARCHIVE_SETTINGS = warc.ArchiveSettings(
    file_bytes=3_000, segment_bytes=500, chunk_bytes=64
)
FAKE_RECORD_HEADER = "0\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
ROWS = [
    *(
        (n, f"https://example.org/{n}", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, FAKE_RECORD_HEADER])
    ),
    *(
        (200 - n, f"https://example.org/é/{n}", generate_text(n % 3, 150))
        for n in range(30)
    ),
    *[(300, None, generate_text(5, 200))] * 2,
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def segments(name: str, payload: bytes, **fields) -> list[bytes]:
    block = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    header = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:{name}>",
        "WARC-Target-URI": name,
    }
    header |= {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    block += warc_format.encode_chunks(payload, 7)
    return list(warc_format.encode_segments(header | fields, block, 20))


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_format.decode_chunks(warc_format.encode_chunks(payload, chunk_size))
        == payload
    )


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n0123456789\r\n01 \r\n!\r\n0\r\nTrailer: x\r\n\r\n",
            b"0123456789!",
        ),
        (b"5\r\nshort\r\n", None),
        (b"9\r\nshort\r\n0\r\n\r\n", None),
        (b"-1\r\n\r\n0\r\n\r\n", None),
    ],
)
def test_decode_chunks_handles_extensions_and_malformed_bodies(body, payload):
    assert warc_format.decode_chunks(body) == payload


def test_reassembles_payloads_from_segments_across_files(spark, tmp_path):
    rows = [*ROWS, (None, "https://example.org/\r\nWARC-Type: forged", "no id")]
    archive_dir = str(tmp_path / "web archives")
    with without_broadcasts(spark):
        warc.write_archives(
            with_clashing_columns(create_inline_table(spark, rows, PAGE_SCHEMA)),
            archive_dir,
            SMALL_ARCHIVE_SETTINGS,
        )
    file_prefixes = [
        gzip.decompress(path.read_bytes())[:33]
        for path in Path(archive_dir).rglob("*.gz")
    ]
    assert b"WARC/1.1\r\nWARC-Type: continuation" in file_prefixes

    records = warc.resolve_revisits(
        checkpoint(warc.read_archives(spark, archive_dir))
    ).collect()
    assert {record.status for record in records} == {"ok"}
    assert Counter(record.record_type for record in records) == {
        "response": 14,
        "revisit": 28,
    }
    assert Counter(
        (record.url, record.payload.decode()) for record in records
    ) == Counter(
        (url and url.replace("\r\n", "%0D%0A"), html or "") for _, url, html in rows
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_inline_table(
        spark, zip(range(4), "abcd", ["x", "x", "xy", "xy"]), PAGE_SCHEMA
    )
    warc.write_archives(
        pages, str(tmp_path / "out"), warc.ArchiveSettings(min_revisit_bytes=2)
    )
    records = warc.read_archives(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(records.filter("record_type = 'revisit'"), "url") == [
        ("d",)
    ]


def test_reports_corruption_per_record(spark, tmp_path):
    payload = generate_text(1, 30).encode()
    intact, missing_middle, missing_first, missing_last, bad_length = (
        segments(name, payload)
        for name in ("whole", "gap", "headless", "endless", "length")
    )
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    bad_chunks = segments("chunks", payload)
    bad_chunks[2] = bad_chunks[2].replace(b"\r\n7\r\n", b"\r\n8\r\n")
    bad_digest = segments(
        "digest", payload, **{"WARC-Payload-Digest": f"sha1:{digest(b'')}"}
    )
    records = [
        *intact,
        intact[3],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
    ]
    records += [*bad_length, *bad_chunks, *bad_digest]
    (tmp_path / "even.warc").write_bytes(b"".join(records[::2][::-1]) + intact[0][:-9])
    (tmp_path / "odd.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "noise.warc.gz").write_bytes(b"not an archive")

    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "url", "status", "payload"
    ) == [
        (None, "unreadable", None),
        (None, "unreadable", None),
        ("chunks", "broken_chunks", None),
        ("digest", "digest_mismatch", payload),
        ("endless", "missing_segment", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("length", "length_mismatch", None),
        ("whole", "ok", payload),
    ]


def test_accepts_format_variants_from_other_crawlers(spark, tmp_path):
    payload = b"one\r\n\r\ntwo"
    chunked_body = warc_format.encode_chunks(payload, 4)
    plain_response = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    chunked_response = b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n" + chunked_body
    variants = {
        "<brackets>": (plain_response, None),
        "framed digest": (chunked_response, f"sha1:{digest(chunked_body)}"),
        "hexadecimal": (plain_response, f"SHA-1:{hashlib.sha1(payload).hexdigest()}"),
        "line feeds": (b"HTTP/1.0 200 OK\nServer: old\n\n" + payload, None),
    }
    with (tmp_path / "other.warc").open("wb") as file:
        for url, (block, declared_digest) in variants.items():
            fields = {"WARC-Target-URI": url, "Content-Type": "application/http"}
            file.write(
                warc_format.encode_record(
                    fields | {"WARC-Payload-Digest": declared_digest}, block
                )
            )
    actual = collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)), "url", "status", "payload"
    )
    assert actual == [(url.strip("<>"), "ok", payload) for url in variants]


@pytest.mark.parametrize("length", [10**14, 10**30])
def test_rejects_oversized_content_length_without_preallocating(tmp_path, length):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\nshort" % length
    )
    with (tmp_path / "cut.warc").open("rb") as file, pytest.raises(
        ValueError, match="cut off"
    ):
        list(warc_format.read_records(file))


def test_commit_is_atomic_and_idempotent_across_retries(tmp_path):
    def attempt_write(content: bytes, should_fail: bool = False) -> None:
        with files.committing((tmp_path / "part").as_uri()) as staging_dir:
            with files.create_file(f"{staging_dir}/file") as file:
                file.write(content)
            if should_fail:
                raise ConnectionError

    with pytest.raises(ConnectionError):
        attempt_write(b"half", should_fail=True)
    assert not (tmp_path / "part").exists()
    attempt_write(b"first")
    attempt_write(b"second")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*/*")] == [b"first"]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_archived_pages_query_returns_metadata_for_each_page(spark, tmp_path, rows):
    create_inline_table(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, "ok")
        )
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == expected
