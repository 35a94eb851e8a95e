"""Distribution profiles of measurements and features, each computed in a single table scan."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from skyproof.columns import LABEL
from skyproof.functions.numeric import is_finite
from skyproof.operators.quantiles import quantile_points
from skyproof.sources.tables import create_inline_table

_MOMENT_TYPES = {
    "feature_a": "STRING",
    "feature_b": "STRING",
    "n": "BIGINT",
} | dict.fromkeys(
    ("mean_a", "mean_b", "scatter_aa", "scatter_ab", "scatter_bb"), "DOUBLE"
)


def profile_by_class(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max per feature and class."""
    agg_funcs = {
        "n_rows": F.count,
        "mean_value": avg,
        "std_value": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    aggregates = [agg_func("value").alias(name) for name, agg_func in agg_funcs.items()]
    return _aggregate_per_column(features, [LABEL], columns, aggregates).select(
        "feature", LABEL, *agg_funcs
    )


def compute_normal_ranges(
    readings: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles of finite values per group and column, to ``1 / accuracy`` rank error."""
    finite_value = when(is_finite("value"), col("value"))
    estimates = percentile_approx(
        finite_value, list(quantiles.values()), accuracy
    ).alias("estimates")
    return (
        _aggregate_per_column(
            readings,
            keys,
            columns,
            [F.count(finite_value).alias("n_values"), estimates],
        )
        .filter(col("n_values") > 0)
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def compute_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str], num_points: int = 500
) -> DataFrame:
    """Estimate each feature's Kolmogorov-Smirnov ``distance`` to within ``2 / num_points``."""
    combined = train.select(lit(1).alias("side"), *columns).union(
        test.select(lit(-1), *columns)
    )
    sketch = quantile_points("value", num_points, accuracy=2 * num_points).alias(
        "points"
    )
    side = col("side")
    # The default range frame includes all tied values, matching the definition of a CDF.
    cdf_diff = (
        F.sum(side).over(Window.partitionBy("feature").orderBy("value")) / num_points
    )
    drift = (
        _aggregate_per_column(
            combined, ["side"], columns, [F.count("*").alias("n"), sketch]
        )
        .select("feature", "side", "n", explode("points").alias("value"))
        .withColumn("gap", F.abs(cdf_diff))
        .groupBy("feature")
        .agg(
            F.max(when(side > 0, col("n"))).alias("n_train"),
            F.max(when(side < 0, col("n"))).alias("n_test"),
            when(F.min(side) < F.max(side), F.max("gap")).alias("distance"),
        )
    )
    all_features = create_inline_table(
        train.sparkSession, zip(columns), "feature STRING"
    )
    return all_features.join(drift, "feature", "left").fillna(0, ["n_train", "n_test"])


def compute_correlations(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of finite columns; null where either is constant.

    Centered moments are computed per partition and then pooled. MLlib's correlation matrix is
    unsuitable: it treats a variance below 1e-12, which is common for timing features, as zero.
    """
    pair_cols = ["feature_a", "feature_b"]
    n = col("n")
    pair_window = Window.partitionBy(*pair_cols)
    moments = _compute_partition_moments(features.select(*sorted(columns)))
    for name in ("mean_a", "mean_b"):
        # Center each partition's mean on the global mean. Subtracting the minimum first makes the
        # result exactly 0 for a constant column.
        mean = col(name)
        global_mean = F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        moments = moments.withColumn(name, mean - F.min(mean).over(pair_window))
        moments = moments.withColumn(name, mean - global_mean)

    def pool_scatter(x: str, y: str) -> Column:
        return F.sum(col(f"scatter_{x}{y}") + n * col(f"mean_{x}") * col(f"mean_{y}"))

    denominator = sqrt(pool_scatter("a", "a")) * sqrt(pool_scatter("b", "b"))
    correlation = try_divide(pool_scatter("a", "b"), denominator).alias("correlation")
    all_pairs = create_inline_table(
        features.sparkSession,
        combinations(sorted(columns), 2),
        "feature_a STRING, feature_b STRING",
    )
    return all_pairs.join(
        moments.groupBy(*pair_cols).agg(correlation), pair_cols, "left"
    )


def _compute_partition_moments(df: DataFrame) -> DataFrame:
    """Compute the row count, means and centered sums of products per partition and column pair."""
    columns = np.array(df.columns)
    a, b = np.triu_indices(len(columns), 1)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        mean = np.zeros(len(columns))
        scatter = np.zeros((len(columns), len(columns)))
        for batch in filter(len, batches):
            values = np.array(
                [column.to_numpy() for column in batch.columns], dtype=float
            )
            # Averaging offsets from the first row keeps the mean of a constant column exact.
            batch_mean = values[:, 0] + (values - values[:, :1]).mean(axis=1)
            centered = values - batch_mean[:, None]
            mean_delta = batch_mean - mean
            batch_weight = len(batch) / (count + len(batch))
            scatter += (
                centered @ centered.T
                + np.outer(mean_delta, mean_delta) * count * batch_weight
            )
            count = count + len(batch)
            mean = mean + mean_delta * batch_weight
        if count:
            pairs = [columns[a], columns[b], np.full(len(a), count)]
            moments = [mean[a], mean[b], scatter[a, a], scatter[a, b], scatter[b, b]]
            yield pa.record_batch(pairs + moments, names=list(_MOMENT_TYPES))

    return df.mapInArrow(
        accumulate_moments, ", ".join(map(" ".join, _MOMENT_TYPES.items()))
    )


def _aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Unpivot ``columns`` to ``feature`` and ``value``, then aggregate per group and feature."""
    values = posexplode(array(*columns).cast("array<double>")).alias("feature", "value")
    aggregated = df.select(*keys, values).groupBy(*keys, "feature").agg(*aggregates)
    return aggregated.withColumn("feature", lit(list(columns))[col("feature")])
