"""Logistic stacking and isotonic calibration of model scores, fitted with MLlib."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from skyproof.columns import LABEL
from skyproof.functions.numeric import log_loss, sigmoid
from skyproof.operators.metrics import score_counts
from skyproof.operators.splits import balanced_weight, count_rows_by_class

BASE_SCORES = ("proba", "anomaly")

# Log-odds assigned to the observed class when the training data contains only one class.
ONE_CLASS_LOG_ODDS = 10.0


@dataclass(frozen=True)
class Stacker:
    """A logistic model over unscaled score columns, with one weight per column name."""

    intercept: float
    weights: Mapping[str, float]

    def log_odds(self, **scores: Column) -> Column:
        """Return the linear predictor. An omitted score defaults to the column of the same name."""
        terms = (
            weight * scores.get(name, col(name))
            for name, weight in self.weights.items()
        )
        return sum(terms, lit(self.intercept))

    def proba(self, **scores: Column) -> Column:
        """Return the probability that the row is spoofed."""
        return sigmoid(self.log_odds(**scores))


def fit_stacker(
    scores: DataFrame,
    names: Sequence[str] = BASE_SCORES,
    class_counts: tuple[int, int] | None = None,
) -> Stacker:
    """Fit a stacker by minimising class-balanced log loss plus an L2 penalty of ``||w||^2 / 2``.

    Pass the result of ``count_rows_by_class(scores)`` as ``class_counts`` to avoid recomputing it.
    """
    class_counts = class_counts or count_rows_by_class(scores)
    if not all(class_counts):
        has_genuine, has_spoofed = map(bool, class_counts)
        return Stacker(
            ONE_CLASS_LOG_ODDS * (has_spoofed - has_genuine), dict.fromkeys(names, 0.0)
        )
    # MLlib minimises the mean loss and balanced weights sum to the row count n, so regParam is 1/n.
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=1 / sum(class_counts),
        standardization=False,
        tol=1e-12,
        maxIter=500,
    )
    vector = array_to_vector(array(*names)).alias("features")
    model = estimator.fit(
        scores.select(LABEL, vector, balanced_weight(class_counts).alias("weight"))
    )
    return Stacker(
        model.intercept, dict(zip(names, model.coefficients.toArray().tolist()))
    )


def build_stacker_report(
    scores: DataFrame, names: Sequence[str] = BASE_SCORES
) -> DataFrame:
    """Return one row of counts, with the coefficients and objective if both classes are present."""
    class_counts = count_rows_by_class(scores)
    stacker = fit_stacker(scores, names, class_counts)
    loss = F.sum(
        balanced_weight(class_counts) * log_loss(stacker.log_odds(), col(LABEL))
    )
    summary = {
        "intercept": stacker.intercept,
        **{f"w_{name}": weight for name, weight in stacker.weights.items()},
        "objective": loss + sum(weight**2 for weight in stacker.weights.values()) / 2,
    }
    return scores.agg(
        count("*").alias("n_rows"),
        count_if(col(LABEL) == 1).alias("n_spoofed"),
        *(
            when(lit(all(class_counts)), value).alias(name)
            for name, value in summary.items()
        ),
    )


def fit_calibration_map(scores: DataFrame) -> DataFrame:
    """Fit isotonic regression; return row counts and ``calibrated`` probability per distinct score.

    MLlib runs pool adjacent violators (PAV) within each range partition, then again on only the
    pool endpoints.
    """
    n_rows = col("n_spoofed") + col("n_genuine")
    counts = score_counts(scores).select(
        "proba",
        n_rows.alias("n_rows"),
        "n_spoofed",
        (col("n_spoofed") / n_rows).alias("share"),
    )
    estimator = IsotonicRegression(
        featuresCol="proba",
        labelCol="share",
        weightCol="n_rows",
        predictionCol="calibrated",
    )
    return estimator.fit(counts).transform(counts).drop("share")
