"""Arithmetic that tolerates zero divisors, NaN and infinity, with or without ANSI mode."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    try_divide,
    when,
)

from skyproof.columns import quote_identifier

EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite; null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(*col_names: str) -> Column:
    """Check whether all the given columns are finite."""
    return reduce(and_, map(is_finite, col_names), lit(True))


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def double_array(values: Iterable[Column | str]) -> Column:
    """Build an array of doubles from expressions or unquoted column names."""
    columns = (
        quote_identifier(value) if isinstance(value, str) else value for value in values
    )
    return array(*columns).cast("array<double>")


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / (denominator + EPSILON)``.

    A zero denominator gives a very large result. The result is null if the sum is zero.
    """
    return try_divide(numerator, denominator + EPSILON)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exceeds(value: Column, threshold: Column | float | None) -> Column:
    """Return 1 if the value is strictly above the threshold, else 0 (including NaN and null)."""
    return when(~isnan(value) & (value > lit(threshold)), 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute binary cross-entropy from log-odds, without overflow or clipping."""
    neg_margin = when(label == 1, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
