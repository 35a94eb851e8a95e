"""Uploaded CSV captures, each with a header of its own, parsed with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
)

from skyproof.columns import (
    LABEL,
    LABEL_NAMES,
    MEASUREMENT_HEADERS,
    MEASUREMENTS,
    SHORT_HEADERS,
)
from skyproof.functions.lookup import map_lookup
from skyproof.functions.parsing import are_numbers, to_whole_number

FILE_COLUMNS = ("file_id", "receiver_id", "file_name", "uploaded_at")
REQUIRED_HEADERS = sorted(("PRN", *MEASUREMENT_HEADERS.values()))
READING_SCHEMA = (
    "file_id BIGINT, line_no BIGINT, receiver_id BIGINT, time_step BIGINT, channel INT, prn INT, "
    + "".join(f"{name} DOUBLE, " for name in MEASUREMENTS)
    + f"{LABEL} INT"
)
CHUNK_LINES = 2000

_COLUMN_TO_HEADER = {
    "time_step": "time",
    "channel": "channel",
    "prn": "PRN",
    **MEASUREMENT_HEADERS,
}
_INTEGER_COLUMN_TYPES = {"time_step": "bigint", "channel": "int", "prn": "int"}


def split_uploads(uploads: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Cut each distinct upload into chunks of ``lines``, and validate its header.

    The one shuffle drops repeated deliveries and spreads a long file over many tasks. Every file
    has a chunk 0. Each chunk carries the file's ``status``, ``missing_columns`` and
    ``label_column``, and where in a line each column is found.
    """
    last_chunk = floor(greatest(size("lines") - 2, lit(0)) / chunk_lines).cast("int")
    chunks = transform(
        sequence(lit(0), last_chunk),
        lambda chunk_no: F.slice("lines", chunk_no * chunk_lines + 2, chunk_lines),
    )
    long_names = {
        short: MEASUREMENT_HEADERS[name] for short, name in SHORT_HEADERS.items()
    }
    names = transform(
        split("header", ","), lambda name: coalesce(map_lookup(name, long_names), name)
    )
    lines = array_remove(split("csv_text", r"\r?\n"), "")
    return _validate_header(
        uploads.select(*FILE_COLUMNS, lines.alias("lines"))
        .select(*FILE_COLUMNS, get("lines", 0).alias("header"), chunks.alias("chunks"))
        .select(
            *FILE_COLUMNS,
            "header",
            posexplode_outer("chunks").alias("chunk_no", "lines"),
        )
        .dropDuplicates(["file_id", "chunk_no"])
        .withColumn("header", names)
        .withColumn("first_line_no", col("chunk_no").cast("bigint") * chunk_lines + 1)
    )


def build_file_report(chunks: DataFrame) -> DataFrame:
    """One row per file: the findings on its header, and how many of its lines are usable."""
    findings = ("status", "missing_columns", "label_column")
    is_line = isnotnull("cells")
    return (
        _explode_lines(chunks)
        .groupBy("file_id", "receiver_id", *findings)
        .agg(
            count_if(is_line).alias("n_lines"),
            count_if(is_line & is_accepted() & _rejection_reason().isNull()).alias(
                "n_usable"
            ),
        )
    )


def is_accepted() -> Column:
    """Whether a chunk's file has all required columns."""
    return col("status") == "accepted"


def readings(chunks: DataFrame) -> DataFrame:
    """The usable lines of accepted files, typed as in ``READING_SCHEMA``."""
    usable = _explode_lines(chunks.filter(is_accepted())).filter(
        _rejection_reason().isNull()
    )
    return usable.select(
        "file_id",
        "line_no",
        "receiver_id",
        *(
            to_whole_number(_get_cell(name), kind).alias(name)
            for name, kind in _INTEGER_COLUMN_TYPES.items()
        ),
        *(_get_cell(name).try_cast("double").alias(name) for name in MEASUREMENTS),
        to_whole_number(_get_cell(LABEL), "int").alias(LABEL),
    )


def quarantine(chunks: DataFrame) -> DataFrame:
    """What ``readings`` leaves out, with a ``reason``: lines, and files with a null ``line_no``."""
    incomplete = concat(lit("missing columns "), "missing_columns")
    file_reason = coalesce(incomplete, lit("empty file"))
    files = chunks.filter(~is_accepted() & (col("chunk_no") == 0)).select(
        "file_id", file_reason.alias("reason"), array_join("header", ",").alias("text")
    )
    lines = _explode_lines(chunks.filter(is_accepted())).select(
        "file_id",
        "line_no",
        _rejection_reason().alias("reason"),
        array_join("cells", ",").alias("text"),
    )
    return lines.dropna().unionByName(files, allowMissingColumns=True)


def _validate_header(chunks: DataFrame) -> DataFrame:
    missing = array_except(lit(REQUIRED_HEADERS), "header")
    rejected = size(missing) > 0
    status = (
        when(isnull("header"), "empty").when(rejected, "rejected").otherwise("accepted")
    )
    titles = {name: f"'{title}'" for name, title in _COLUMN_TO_HEADER.items()} | {
        LABEL: "label_column"
    }
    places = (
        f"int(array_position(header, {title}) - 1) AS {name}"
        for name, title in titles.items()
    )
    findings = {
        "status": status,
        "missing_columns": when(rejected, array_join(missing, ",")),
        "label_column": get(array_intersect(lit(list(LABEL_NAMES)), "header"), 0),
        "n_columns": size("header"),
    }
    return chunks.withColumns(findings).withColumn(
        "places", expr(f"struct({', '.join(places)})")
    )


def _explode_lines(chunks: DataFrame) -> DataFrame:
    """One row of ``cells`` per line; a file without lines gives one row with none."""
    cells = transform("lines", lambda line: split(line, ","))
    exploded = chunks.select("*", posexplode_outer(cells).alias("offset", "cells"))
    return exploded.withColumn("line_no", col("first_line_no") + col("offset"))


def _get_cell(name: str) -> Column:
    return expr(f"get(cells, places.{name})")


def _rejection_reason() -> Column:
    """Why a line is unusable, or null."""
    too_long = size("cells") > col("n_columns")
    corrupt = ~are_numbers([_get_cell(name) for name in MEASUREMENTS])
    return when(too_long, "more cells than the header").when(
        corrupt, "corrupt measurement"
    )
