"""Test helpers for building small inputs, running the SQL definitions and comparing tables."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyproof.columns import RAW_NAMES
from skyproof.operators.blocks import MIN_ROWS_CONFIG_KEY
from skyproof.sources.tables import SCHEMAS

# 2025-03-07 00:00:00 UTC, in Unix seconds.
MIDNIGHT = 1_741_305_600


def sample_dir(scale: str) -> str:
    """Return the shared sample data directory for a scale factor such as 'sf0.001'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def make_observation(row_id: int, **fields) -> dict:
    """Build a raw observation row. The satellite, receiver and measurements default to 1."""
    measurements = dict.fromkeys(RAW_NAMES.values(), 1)
    row = {
        "row_id": row_id,
        "receiver_id": 1,
        "time_step": MIDNIGHT,
        "prn": 1,
        **measurements,
        **fields,
    }
    row.setdefault("received_at", to_utc_datetime(row["time_step"] or MIDNIGHT))
    return row | {
        name: None if row[name] is None else str(row[name]) for name in measurements
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


@contextmanager
def blocks_of(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Temporarily treat groups of about `rows` rows as large, so small inputs trigger skew handling."""
    if rows:
        spark.conf.set(MIN_ROWS_CONFIG_KEY, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(MIN_ROWS_CONFIG_KEY)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, optionally selecting only `columns`."""
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            # Z-scores need a looser tolerance: for constant inputs, rounding error is divided by 1e-9.
            tolerance = (
                1e-4
                if "zscore" in name or name in ("inputs", "cn0_baseline_z")
                else 1e-9
            )
            actual_col, expected_col = (
                values.to_numpy(zero_copy_only=False)
                for values in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
