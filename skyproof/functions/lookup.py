"""Small lookup tables inlined into the query plan."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def map_lookup(key: Column | str, mapping: Mapping[object, object]) -> Column:
    """Return the value or expression in ``mapping`` for the row's key, or null if absent."""
    key = col(key) if isinstance(key, str) else key
    return coalesce(
        *(when(key == case, value) for case, value in mapping.items()), lit(None)
    )
