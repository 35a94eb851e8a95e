"""Time arithmetic in Unix seconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_seconds,
)

HOUR = 3600
DAY = 86400

# A reading stored more than this many seconds after its time step is late.
MAX_DELAY_S = 600


def round_down(seconds: Column, period: int) -> Column:
    """Floor ``seconds`` to a multiple of ``period``, including for negative values."""
    return seconds - pmod(seconds, lit(period))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def delivery_delay() -> Column:
    """Return the delay from ``time_step`` to ``received_at`` in whole seconds."""
    return unix_seconds("received_at") - col("time_step")


def is_late() -> Column:
    """Check whether a row has a null time step or arrived more than ``MAX_DELAY_S`` after it."""
    time_step = col("time_step")
    return time_step.isNull() | (time_step < unix_seconds("received_at") - MAX_DELAY_S)
