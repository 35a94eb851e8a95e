"""Tests for parsing, cleaning and label resolution. All malformed values are synthetic."""

import math
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from skyproof.columns import MEASUREMENT_HEADERS
from skyproof.functions.parsing import are_numbers, to_double, to_whole_number
from skyproof.operators import cleaning
from skyproof.sources.tables import create_inline_table
from tests.awkward_data import INVALID_NUMBERS, EDGE_CASE_NUMBERS
from tests.support import make_input_df, make_observation, collect_sorted_rows

CELL_FRAGMENTS = [
    *"0123456789+-.eE, \t\n\x0b\x1fdfx_",
    "inf",
    "INITY",
    "nan",
    "\xa0",
    "٣",
]
CELLS = st.lists(st.sampled_from(CELL_FRAGMENTS), max_size=5).map(
    "".join
) | st.floats().map(repr)


def reference_parse_number(cell: str | None) -> float | None:
    trimmed = (cell or "").strip(" \t\n\v\f\r")
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return (
        float(trimmed)
        if re.fullmatch(pattern, trimmed, re.ASCII | re.IGNORECASE)
        else None
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(CELLS, min_size=100, max_size=200))
@example([*INVALID_NUMBERS, *EDGE_CASE_NUMBERS, "1,2", "1e999", "9" * 20_000 + "x"])
def test_parses_only_decimal_numbers_and_infinities(spark, cells):
    cell = col("cell")
    df = create_inline_table(spark, enumerate(cells), "id INT, cell STRING")
    parsed_df = df.select(
        "id", to_double(cell), are_numbers([lit("1"), cell, lit("2.")])
    )
    for index, value, all_numeric in parsed_df.collect():
        assert value == reference_parse_number(cells[index]), repr(cells[index])
        assert all_numeric is (value is not None), repr(cells[index])


def test_integer_parsing_requires_digits_within_type_range(spark):
    expected = {
        " +7\t": 7,
        "-007": -7,
        "2147483648": None,
        "7.0": None,
        "7L": None,
        "": None,
    }
    df = create_inline_table(spark, zip(expected), "cell STRING")
    assert (
        dict(df.select("cell", to_whole_number(col("cell"), "int")).collect())
        == expected
    )


def test_cleaning_keeps_infinities_and_null_keys_and_is_idempotent(spark):
    rows = [
        make_observation(1, cn0="-inf", prn=None, time_step=None),
        make_observation(2, tow="17d"),
        make_observation(3, pc=None),
    ]
    cleaned_df = cleaning.clean(make_input_df(spark, "train_obs", rows))
    assert collect_sorted_rows(cleaned_df, "row_id", "prn", "cn0") == [
        (1, None, -math.inf)
    ]
    assert cleaning.clean(cleaned_df).collect() == cleaned_df.collect()


def test_cleans_numeric_measurements_with_header_column_names(spark):
    schema = ", ".join(f"{header} FLOAT" for header in MEASUREMENT_HEADERS.values())
    df = create_inline_table(
        spark, [[1.0] * 11 + [cn0] for cn0 in (2.0, math.nan, None)], schema
    )
    assert collect_sorted_rows(cleaning.clean(df), "cn0") == [(2.0,)]


def test_error_lists_missing_measurement_columns(spark):
    with pytest.raises(ValueError, match="Missing measurements: ec, cn0"):
        cleaning.clean(make_input_df(spark, "test_obs", []).drop("cn0", "ec"))


def test_coercion_skips_missing_columns(spark):
    df = create_inline_table(
        spark, [("1e1", math.nan, "x")], "cn0 STRING, ec DOUBLE, note STRING"
    )
    assert collect_sorted_rows(cleaning.coerce_numeric(df)) == [(10.0, None, "x")]


def test_zero_fill_skips_string_and_excluded_columns(spark):
    schema = "`a.b` DOUBLE, nan DOUBLE, n INT, text STRING, kept DOUBLE, big BIGINT"
    df = create_inline_table(
        spark, [(-math.inf, math.nan, None, None, math.inf, -(2**63))], schema
    )
    filled_df = cleaning.fill_non_finite(df, keep=["kept"])
    assert tuple(filled_df.first()) == (0.0, 0.0, 0, None, math.inf, -(2**63))
    assert filled_df.dtypes == df.dtypes


@pytest.mark.parametrize(
    ("columns", "label"),
    [
        (["class", "Label", "spoofed"], "Label"),
        (["CLASS", "Spoofed", "target"], "target"),
        (["time", "TARGET"], "TARGET"),
        (["time", "labels"], None),
    ],
)
def test_selects_label_column_by_priority(columns, label):
    assert cleaning.find_label(columns) == label


def test_keeps_only_resolved_label_column(spark):
    rows = [(1, 0, 1, 0), (2, 1, None, 1)]
    df = create_inline_table(spark, rows, "id INT, Label INT, label INT, class INT")
    resolved_df = cleaning.parse_label_strict(df)
    assert resolved_df.columns == ["id", "spoofed"]
    assert collect_sorted_rows(resolved_df) == [(1, 1), (2, 0)]
    with pytest.raises(ValueError, match="No label column"):
        cleaning.parse_label_strict(df.select("id"))
