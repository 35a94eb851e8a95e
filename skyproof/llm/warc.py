"""Write pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    length,
    lit,
    regexp_replace,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyproof.llm import warc_format
from skyproof.llm.batches import iter_record_batches, iter_rows
from skyproof.llm.files import committing, create_file, open_file
from skyproof.operators.joins import (
    join_salted,
    join_lookup,
    salt_bitmask_agg,
    with_salts,
)
from skyproof.sources import storage

_FIELDS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "status": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {"file": pa.string(), "fields": _FIELDS_TYPE, "block": pa.binary()}
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


@dataclass(frozen=True)
class ArchiveSettings:
    """Sizes are in bytes. Duplicate payloads of at least ``min_revisit_bytes`` become revisits."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    min_revisit_bytes: int = 0
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Payloads are deduplicated: the lowest ``page_id`` is written as the response and the others as
    revisit records. Responses use chunked transfer encoding, and large ones are split into segments
    that may span files. Records include the extension fields ``Page-ID``, ``Payload-Length`` and
    ``Refers-To-Page-ID``. The directory is published only after the write completes.

    Null HTML becomes an empty payload, and the field for a null URL or ID is omitted. Duplicate
    rows each get a record. Other columns are ignored. Empty input produces a directory with no
    archives.
    """
    spark = pages.sparkSession
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = _find_revisits(pages, settings.min_revisit_bytes)
    with storage.publishing(spark, output_dir) as staging_dir:
        uri = storage.qualify_path(spark, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = (
                _encode_page(p, warc_date, settings)
                for p in iter_rows(batches, "payload")
            )
            part_dir = posixpath.join(
                uri, f"part-{TaskContext.get().partitionId():06d}"
            )
            files_written = _write_files(
                part_dir, chain.from_iterable(encoded), settings
            )
            yield pa.record_batch({"files": [files_written]})

        n_files = (
            captures.mapInArrow(write_partition, "files long")
            .agg(F.sum("files"))
            .first()[0]
        )
        storage.write_json(
            spark, posixpath.join(staging_dir, "_summary.json"), {"files": n_files or 0}
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir``, one row per logical record.

    Files are streamed, so they can be any size. Unsegmented records are not shuffled. Segments are
    read in a second pass, grouped by origin ID across files, sorted, and validated against the
    total length. ``payload`` excludes HTTP headers and chunk framing, and ``payload_digest`` is
    recomputed from it. Revisit records have no payload and keep their declared SHA-1.

    Corrupt records are reported, never dropped. ``status`` is ``ok``, ``missing_segment``,
    ``length_mismatch``, ``broken_chunks``, ``digest_mismatch``, or ``unreadable`` for the remainder
    of a file after a parse error. Continuation records are deduplicated.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(input_dir).select(col("_metadata.file_path").alias("file"))

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            _decode(**row) for row in _scan_files(batches) if not _is_segment(row)
        )
        return iter_record_batches(decoded, _RECORD_SCHEMA, _payload_size)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = filter(_is_segment, _scan_files(batches))
        return iter_record_batches(
            segments, _SEGMENT_SCHEMA, lambda row: len(row["block"])
        )

    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_origin = groupby(iter_rows(batches, "block"), itemgetter("origin"))
        merged = chain.from_iterable(
            _reassemble_segments(segments) for _, segments in by_origin
        )
        return iter_record_batches(merged, _RECORD_SCHEMA, _payload_size)

    fields = col("fields")
    reassembled = (
        files.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
        .withColumns(
            {
                "origin": coalesce(
                    fields["warc-segment-origin-id"], fields["warc-record-id"]
                ),
                "number": fields["warc-segment-number"].try_cast("long"),
                "total": fields["warc-segment-total-length"].try_cast("long"),
            }
        )
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(reassemble_partition, from_arrow_schema(_RECORD_SCHEMA))
    )
    records = files.mapInArrow(
        read_unsegmented, from_arrow_schema(_RECORD_SCHEMA)
    ).union(reassembled)
    return records.select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        # WARC 1.0 wraps the URI in angle brackets.
        regexp_replace(fields["warc-target-uri"], "^<(.*)>$", "$1").alias("url"),
        "*",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the referenced record, or null if it is missing.

    ``records`` is the output of ``read_archives``. It is scanned several times, so persist it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    revisits = records.where(is_revisit).withColumn(
        "original", col("fields")["warc-refers-to"]
    )
    payloads = non_revisits.select(col("record_id").alias("original"), "payload")
    lookup = with_salts(payloads, revisits, "original", "record_id").dropDuplicates(
        ["original"]
    )
    resolved = join_salted(
        revisits.drop("payload"), lookup, "original", "record_id", "left"
    )
    return non_revisits.union(resolved.select(*records.columns))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``. Only digests are aggregated, and only duplicates are joined back."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = pages.select(col("page_id").cast("long"), "url", payload).withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    duplicate_digests = (
        captures.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first"),
            count("*").alias("pages"),
            salt_bitmask_agg("page_id"),
        )
        .where(col("pages") > 1)
    )
    refers_to = when(~equal_null("page_id", "first"), col("first")).alias("refers_to")
    joined = join_lookup(captures, duplicate_digests, "digest", "page_id", "left")
    return joined.select("page_id", "url", "payload", refers_to)


def _encode_page(
    page: dict, warc_date: str, settings: ArchiveSettings
) -> Iterator[bytes]:
    payload = page["payload"]
    original_page_id = page["refers_to"]
    digest = warc_format.payload_digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'sha1:{digest}/{page_id}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": len(payload),
    }
    if original_page_id is None:
        chunked_body = warc_format.encode_chunks(payload, settings.chunk_bytes)
        block = b"%bTransfer-Encoding: chunked\r\n\r\n%b" % (_HTTP_HEADER, chunked_body)
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(original_page_id),
            "Refers-To-Page-ID": original_page_id,
        }
        block = b"%bContent-Length: %d\r\n\r\n" % (_HTTP_HEADER, len(payload))
    return warc_format.encode_segments(fields, block, settings.segment_bytes)


def _write_files(
    output_dir: str, records: Iterator[bytes], settings: ArchiveSettings
) -> int:
    """Write each record as a separate gzip member, rolling over to a new file at the size limit."""
    members = (
        gzip.compress(record, settings.gzip_level, mtime=0) for record in records
    )
    n_files, member = 0, next(members, None)
    if member:
        with committing(output_dir) as attempt_dir:
            while member:
                with create_file(
                    posixpath.join(attempt_dir, f"{n_files:05d}.warc.gz")
                ) as file:
                    while member and file.tell() < settings.file_bytes:
                        file.write(member)
                        member = next(members, None)
                n_files += 1
    return n_files


def _scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield physical records. On corruption, yield a null block and skip the rest of the file."""
    for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(file), 1 << 16) as reader:
            stream = gzip.GzipFile(fileobj=reader) if file.endswith(".gz") else reader
            try:
                for fields, block in warc_format.read_records(stream):
                    yield {"file": file, "fields": fields, "block": block}
            except warc_format.CORRUPTION_ERRORS:
                yield {"file": file, "fields": {}, "block": None}


def _reassemble_segments(segments: Iterable[dict]) -> Iterator[dict]:
    """Reassemble a record from sorted segments and emit it once per copy of the first segment."""
    blocks, first_segment, total_length, n_copies = {}, None, None, 0
    for segment in segments:
        blocks[segment["number"]] = segment["block"]
        first_segment = first_segment or segment
        total_length = segment["total"]
        n_copies += segment["number"] == 1
    block = b"".join(blocks.values())
    fields = dict(first_segment["fields"])
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        record = {
            "file": first_segment["file"],
            "fields": fields,
            "status": "missing_segment",
        }
    elif total_length != len(block):
        record = {
            "file": first_segment["file"],
            "fields": fields,
            "status": "length_mismatch",
        }
    else:
        record = _decode(first_segment["file"], fields, block)
    return (record for _ in range(max(n_copies, 1)))


def _decode(file: str, fields: dict[str, str], block: bytes | None) -> dict:
    record = {"file": file, "fields": fields}
    declared = warc_format.normalize_digest(fields.get("warc-payload-digest", ""))
    if block is None:
        return record | {"status": "unreadable"}
    if fields.get("warc-type") == "revisit":
        return record | {"payload_digest": declared, "status": "ok"}
    is_http = fields.get("content-type", "").startswith("application/http")
    raw_body, payload = (
        warc_format.parse_http_body(block) if is_http else (block, block)
    )
    if payload is None:
        return record | {"status": "broken_chunks"}
    digest = warc_format.payload_digest(payload)
    # Many crawlers compute the digest over the raw body, including chunk framing.
    digest_matches = declared in (
        None,
        digest,
    ) or declared == warc_format.payload_digest(raw_body)
    status = "ok" if digest_matches else "digest_mismatch"
    return record | {"payload": payload, "payload_digest": digest, "status": status}


def _is_segment(row: dict) -> bool:
    return "warc-segment-number" in row["fields"]


def _payload_size(record: dict) -> int:
    return len(record.get("payload") or b"")
