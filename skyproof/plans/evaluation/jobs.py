"""Evaluation metrics and threshold tuning on archived validation scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from skyproof.functions.clock import DAY, round_down
from skyproof.operators import metrics, verdicts
from skyproof.plans.inputs import archived_scores
from skyproof.sources.storage import checkpoint


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, plus weighted F1, the primary metric."""
    return metrics.classification_report(archived_scores(spark, data_dir))


def fold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and weighted F1 per validation fold at the default threshold."""
    return metrics.compute_f1_by_group(
        archived_scores(spark, data_dir).filter(isnotnull("fold")), ["fold"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and weighted F1 at each of the 81 candidate thresholds."""
    return metrics.sweep_thresholds(archived_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the highest weighted F1 and its gain over a threshold of 0.5."""
    return metrics.select_best_threshold(threshold_sweep(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the best threshold."""
    scores_df = archived_scores(spark, data_dir)
    return metrics.confusion_matrix(scores_df, metrics.tune_threshold(scores_df))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve, dropping points that do not affect its shape."""
    return metrics.roc_curve(archived_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact area under the ROC curve."""
    return metrics.roc_auc(archived_scores(spark, data_dir))


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily ROC AUC within 0.001, to monitor degradation cheaply on large archives."""
    scores_df = archived_scores(spark, data_dir).filter(isnotnull("time_step"))
    daily_df = scores_df.withColumn("day_start", round_down(col("time_step"), DAY))
    return metrics.estimate_roc_auc(daily_df, ["day_start"])


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing confidence with the observed spoofing rate in ten bins."""
    return metrics.build_reliability_table(archived_scores(spark, data_dir))


def step_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row-tuned and step-tuned thresholds on step verdicts, where the threshold applies."""
    scores_df = archived_scores(spark, data_dir)
    step_sweep_df = checkpoint(
        metrics.sweep_thresholds(verdicts.labelled_steps(scores_df))
    )
    row_threshold_df, step_threshold_df = (
        metrics.select_best_threshold(sweep_df).select(
            lit(name).alias("tuned_on"), "threshold"
        )
        for name, sweep_df in (
            ("rows", metrics.sweep_thresholds(scores_df)),
            ("steps", step_sweep_df),
        )
    )
    return (
        row_threshold_df.union(step_threshold_df)
        .join(step_sweep_df, col("threshold") == col("threshold_pct") / 100)
        .drop("threshold_pct")
    )


def receiver_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each receiver's ROC AUC, best threshold and F1 at the fleet-wide threshold."""
    scores_df = archived_scores(spark, data_dir)
    keys = ["receiver_id"]
    sweep_df = metrics.sweep_thresholds(scores_df, keys)
    thresholds_df = metrics.select_best_threshold(
        sweep_df, keys, compare_with=metrics.tune_threshold(scores_df)
    )
    n_rows = (col("n_spoofed") + col("n_genuine")).alias("n_rows")
    auc_df = metrics.roc_auc(scores_df, keys).select(*keys, n_rows, "auc")
    return auc_df.join(thresholds_df.withColumnRenamed("default_f1", "fleet_f1"), keys)
