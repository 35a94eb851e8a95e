"""Strict parsing of string columns.

Spark's built-in casts accept strings that are not valid receiver numbers (``17d``, ``0x1p3``,
``NaN``), so every cast is guarded by a regex. Possessive quantifiers keep matching linear on values
with kilobytes of malformed data. The guards also save time: a failed ``try_cast`` throws and
catches an exception, which costs far more than the match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    substring_index,
    trim,
    when,
)

_NUMBER = (
    r"\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\s*+"
)
# Fast path that covers nearly all numbers. Trying it first more than halves the cost of matching.
_PLAIN_NUMBER = r"-?+\d++\.?+\d*+"
_WHOLE_NUMBER = r"\A\s*+[+-]?+\d++\s*+\z"
_DECIMAL_WHOLE_NUMBER = r"\A\s*+([+-]?+\d++)(?:\.0*+)?+\s*+\z"
# Fast path that covers nearly all numeric keys. Matches are too short to overflow a bigint.
_PLAIN_KEY = r"\A\d{1,18}+(?:\.0)?+\z"
# Everything Spark's integer cast can accept; the cast also trims control characters.
_CASTABLE_WHOLE_NUMBER = r"\A[\s\p{Cntrl}]*+[+-]?+\d++[\s\p{Cntrl}]*+\z"
# Blank strings and the null markers that other tools write.
_MISSING = r"\A\s*+(?i:na|n/a|<na>|nan|null|none)?\s*+\z"
_BLANK = r"\A\s*+\z"


def is_number(col: Column) -> Column:
    """Check whether the value is a decimal number or infinity, ignoring outer ASCII whitespace."""
    return col.rlike(rf"\A(?:{_PLAIN_NUMBER}\z|{_NUMBER}\z)")


def are_numbers(cols: Sequence[Column | str]) -> Column:
    """Check whether all columns satisfy ``is_number``, with one regex match per row; never null."""
    comma = lit(",")
    line = concat(*(part for col in cols for part in (col, comma)))
    pattern = rf"\A(?:{_PLAIN_NUMBER},|{_NUMBER},){{{len(cols)}}}+\z"
    return coalesce(line.rlike(pattern), lit(False))


def is_blank(col: Column) -> Column:
    """Check whether the value is null, empty or only ASCII whitespace."""
    return col.isNull() | col.rlike(_BLANK)


def to_double(col: Column) -> Column:
    """Parse the value to the nearest double, or return null if it is not numeric."""
    return when(is_number(col), col.try_cast("double"))


def to_whole_number(col: Column, data_type: str) -> Column:
    """Parse a signed integer as ``data_type``, returning null on invalid input or overflow."""
    return when(col.rlike(_WHOLE_NUMBER), col.try_cast(data_type))


def is_missing(col: Column) -> Column:
    """Check whether the value is blank or a common null marker such as ``NA``."""
    return col.isNull() | col.rlike(_MISSING)


def to_key(col: Column) -> Column:
    """Normalize a key: null if missing, ``5`` for ``5.0`` or ``05``, else the trimmed string."""
    digits = regexp_extract(col, _DECIMAL_WHOLE_NUMBER, 1)
    number = when(col.rlike(_DECIMAL_WHOLE_NUMBER), digits.try_cast("bigint"))
    return coalesce(number.cast("string"), when(~is_missing(col), trim(col)))


def is_text_key(col: Column) -> Column:
    """Check whether ``to_key`` returns a key that cannot be cast to bigint; never null."""
    is_castable = col.rlike(_DECIMAL_WHOLE_NUMBER) | col.rlike(_CASTABLE_WHOLE_NUMBER)
    return (
        when(col.rlike(_PLAIN_KEY), False)
        .when(is_castable, to_key(col).try_cast("bigint").isNull())
        .otherwise(~is_missing(col))
    )


def to_number_key(col: Column) -> Column:
    """Return ``to_key`` cast to bigint, or null for text keys."""
    integer_part = substring_index(col, ".", 1)
    return (
        when(col.rlike(_PLAIN_KEY), integer_part)
        .otherwise(to_key(col))
        .try_cast("bigint")
    )


def to_label(col: Column) -> Column:
    """Parse any numeric or boolean spelling of 0 or 1, returning null for anything else."""
    normalized = lower(trim(col))
    number = when(
        normalized.isin("false", "true"), (normalized == "true").cast("double")
    )
    number = coalesce(to_double(col), number)
    return when((number == 0) | (number == 1), number.try_cast("int"))
