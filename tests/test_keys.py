"""Tests for parsing identifiers from strings, using synthetic edge cases."""

from pyspark.sql.functions import col

from skyproof.functions import parsing
from skyproof.sources.tables import create_inline_table
from tests.support import collect_sorted_rows

VALID_INTEGERS = {
    "5": 5,
    "05.0": 5,
    " +5.00\t": 5,
    "-5.": -5,
    "\x015": 5,
    str(2**63 - 1): 2**63 - 1,
}
NON_INTEGER_STRINGS = ["G05", "T17", "5.5", "5.0.0", "1e3", "-", "\x015.0", str(2**63)]
MISSING_VALUES = [None, "", " ", "NA"]


def test_fast_path_key_parsing_matches_try_cast(spark):
    input_df = create_inline_table(
        spark,
        enumerate([*VALID_INTEGERS, *NON_INTEGER_STRINGS, *MISSING_VALUES]),
        "id INT, cell STRING",
    )
    cell = col("cell")
    key = parsing.to_key(cell)
    numeric_key = key.try_cast("bigint")
    fast_path_df = input_df.select(
        "id", parsing.to_number_key(cell), parsing.is_text_key(cell)
    )
    cast_df = input_df.select("id", numeric_key, key.isNotNull() & numeric_key.isNull())
    expected = [(value, False) for value in VALID_INTEGERS.values()]
    expected += [(None, True)] * len(NON_INTEGER_STRINGS) + [(None, False)] * len(
        MISSING_VALUES
    )
    for parsed_df in (fast_path_df, cast_df):
        assert [
            row[1:]
            for row in collect_sorted_rows(parsed_df.toDF("id", "number", "text"))
        ] == expected
