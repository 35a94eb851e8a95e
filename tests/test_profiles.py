"""Tests for correlations aggregated across partitions."""

import numpy as np
import pytest

from skyproof.operators import profiles


def test_correlations_handle_tiny_values_large_offsets_and_constant_columns(spark):
    ids_df = spark.range(120_000, numPartitions=7).where("id < 90000")
    df = ids_df.selectExpr(
        "0.1D AS constant",
        "1e9 + id / 1e4 + sin(id) AS offset",
        "1e-9 * sin(id) AS tiny",
    )
    correlations = {
        row[:2]: row[2]
        for row in profiles.compute_correlations(df, df.columns).collect()
    }
    values = df.toPandas()
    assert correlations == {
        ("constant", "offset"): None,
        ("constant", "tiny"): None,
        ("offset", "tiny"): pytest.approx(
            np.corrcoef(values.offset, values.tiny)[0, 1]
        ),
    }
