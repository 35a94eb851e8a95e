"""Broadcast and salted joins for skewed keys and tables whose size is unknown to the optimizer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skyproof.sources.storage import checkpoint

MAX_BROADCAST_ROWS = 500_000

LOOKUP_BROADCAST_ROWS_KEY = "spark.skyproof.maxLookupBroadcastRows"
DEFAULT_LOOKUP_BROADCAST_ROWS = 100_000
NUM_SALTS = 64


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Above the limit the join shuffles both sides, and adaptive query execution splits skewed keys.
    """
    df = checkpoint(df)
    return broadcast(df) if df.count() <= max_rows else df


def salt_bitmask_agg(spread_by: str) -> Column:
    """Return the ``salts`` aggregate: a bitmask of the salt values used by a key's rows."""
    bit = call_function("shiftleft", lit(1).cast("long"), _salt(spread_by))
    return bit_or(bit).alias("salts")


def with_salts(
    lookup: DataFrame, rows: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Filter ``lookup`` to the keys present in ``rows`` and add each key's ``salts`` bitmask."""
    return lookup.join(
        rows.groupBy(join_key).agg(salt_bitmask_agg(spread_by)), join_key
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on a key salted by ``spread_by``, distributing each key's rows over up to 64 tasks.

    Each ``lookup`` row is replicated only for the salts in its ``salts`` bitmask, so rare keys add
    no overhead and no list of hot keys is needed.
    """
    all_salts = sequence(lit(0), lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    salted_lookup = lookup.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        rows.withColumn("salt", _salt(spread_by))
        .join(salted_lookup, [join_key, "salt"], how)
        .drop("salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow lookup table: broadcast if it is small enough, salted otherwise.

    If ``lookup`` is aggregated from ``rows``, including ``salt_bitmask_agg`` in it saves a pass.
    """
    lookup = checkpoint(lookup)
    max_rows = int(
        rows.sparkSession.conf.get(
            LOOKUP_BROADCAST_ROWS_KEY, str(DEFAULT_LOOKUP_BROADCAST_ROWS)
        )
    )
    if lookup.count() <= max_rows:
        return rows.join(broadcast(lookup.drop("salts")), join_key, how)
    if "salts" not in lookup.columns:
        lookup = with_salts(lookup, rows, join_key, spread_by)
    return join_salted(rows, lookup, join_key, spread_by, how)


def _salt(column: str) -> Column:
    return pmod(xxhash64(column), lit(NUM_SALTS)).cast("int")
