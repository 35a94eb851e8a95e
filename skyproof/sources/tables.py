"""Schemas and readers for the input tables."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyproof.columns import RAW_NAMES

_READING_SCHEMA = (
    "row_id BIGINT, receiver_id BIGINT, time_step BIGINT, channel INT, prn INT, "
    + (", ".join(f"{name} STRING" for name in RAW_NAMES.values()))
)
_NODE_SCHEMA = (
    "node_id BIGINT, bundle_id BIGINT, tree_no INT, node_no INT, left_no INT, right_no INT, "
    "feature_no INT, split_value DOUBLE"
)

SCHEMAS = {
    "train_obs": f"{_READING_SCHEMA}, spoofed INT, received_at TIMESTAMP",
    "test_obs": f"{_READING_SCHEMA}, received_at TIMESTAMP",
    "verdict_template": (
        "line_id BIGINT, receiver_id BIGINT, time_step BIGINT, remark STRING, spoofed INT, "
        "confidence DOUBLE"
    ),
    "log_files": (
        "file_id BIGINT, receiver_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, "
        "csv_text STRING"
    ),
    "score_archive": (
        "score_id BIGINT, receiver_id BIGINT, time_step BIGINT, prn INT, fold INT, spoofed INT, "
        "proba DOUBLE, anomaly DOUBLE, received_at TIMESTAMP"
    ),
    "receivers": (
        "receiver_id BIGINT, site_id BIGINT, lat DOUBLE, lon DOUBLE, rate_hz INT, "
        "n_channels INT, install_note STRING"
    ),
    "iono_maps": "entry_id BIGINT, map_time BIGINT, cell_lat INT, cell_lon INT, tec DOUBLE",
    "ephemerides": (
        "state_id BIGINT, receiver_id BIGINT, prn INT, ref_time BIGINT, x DOUBLE, y DOUBLE, "
        "z DOUBLE, vx DOUBLE, vy DOUBLE, vz DOUBLE, ax DOUBLE, ay DOUBLE, az DOUBLE"
    ),
    "model_bundles": (
        "bundle_id BIGINT, released_at TIMESTAMP, feature_names ARRAY<STRING>, "
        "phase_limit DOUBLE, decision_threshold DOUBLE, stack_intercept DOUBLE, "
        "stack_w_proba DOUBLE, stack_w_anomaly DOUBLE, forest_sample INT"
    ),
    "boost_nodes": f"{_NODE_SCHEMA}, leaf_value DOUBLE",
    "forest_nodes": f"{_NODE_SCHEMA}, n_samples INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def get_latest_release(spark: SparkSession, data_dir: str) -> Row:
    """Return the ``model_bundles`` row with the highest ``bundle_id``."""
    release = (
        read_table(spark, data_dir, "model_bundles").orderBy(desc("bundle_id")).first()
    )
    if release is None:
        raise ValueError(f"There is no released detector in {data_dir}")
    return release


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, so that Spark knows its size and runs no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
