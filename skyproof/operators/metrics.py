"""Binary classification metrics for spoofed versus genuine rows.

All operators take *labelled scores*: a probability ``proba`` in [0, 1] and a label ``spoofed`` of 0
or 1. They aggregate rows to counts before any shuffle. With ``keys`` they work per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    inline,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skyproof.columns import LABEL
from skyproof.functions.numeric import ratio_or_zero
from skyproof.operators.blocks import Blocks
from skyproof.operators.quantiles import quantile_points
from skyproof.sources.storage import checkpoint

DEFAULT_THRESHOLD = 0.5
OUTCOMES = ("tp", "fp", "fn", "tn")

# Inclusive range of candidate thresholds, in percent.
THRESHOLD_PCT_RANGE = (10, 90)
# F1 values that agree to this many decimals differ only by rounding and count as tied.
F1_DECIMALS = 12


def prepare_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a valid probability and treat every label other than 1 as genuine."""
    valid_scores = scores.filter(col("proba").between(0, 1))
    return valid_scores.withColumn(LABEL, when(col(LABEL) == 1, 1).otherwise(0))


def confusion_counts(threshold: Column | float = DEFAULT_THRESHOLD) -> list[Column]:
    """Build ``tp``, ``fp``, ``fn`` and ``tn`` aggregates; a score at the threshold is genuine."""
    predicted = col("proba") > threshold
    actual = col(LABEL) == 1
    cases = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return [
        count_if(case).alias(name) for name, case in zip(OUTCOMES, cases, strict=True)
    ]


def weighted_f1() -> Column:
    """Compute the support-weighted F1 score from the confusion counts."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    spoofed = _class_metrics(tp, fp, fn)
    genuine = _class_metrics(tn, fn, fp)
    return _support_weighted_average(spoofed, genuine, "f1").alias("weighted_f1")


def compute_f1_by_group(
    scores: DataFrame,
    keys: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts and weighted F1 per group."""
    return (
        scores.groupBy(*keys)
        .agg(*confusion_counts(threshold))
        .select("*", weighted_f1())
    )


def classification_report(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall and F1, and their support-weighted averages."""
    tp, fp, fn, tn = map(col, OUTCOMES)
    spoofed = _class_metrics(tp, fp, fn)
    genuine = _class_metrics(tn, fn, fp)
    weighted = {
        name: _support_weighted_average(spoofed, genuine, name) for name in spoofed
    }
    weighted["n_rows"] = tp + fp + fn + tn
    report_rows = [
        struct(
            lit(class_name).alias("class_name"),
            *(metrics[name].alias(name) for name in metrics),
        )
        for class_name, metrics in {
            "genuine": genuine,
            "spoofed": spoofed,
            "weighted": weighted,
        }.items()
    ]
    return scores.agg(*confusion_counts(threshold)).select(inline(array(*report_rows)))


def confusion_matrix(scores: DataFrame, threshold: float) -> DataFrame:
    """Count rows for all four combinations of ``actual`` and ``predicted``, including zeros."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    counts = scores.agg(*confusion_counts(threshold))
    return counts.selectExpr(stack_expr).withColumn("threshold", lit(threshold))


def sweep_thresholds(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and weighted F1 at every candidate ``threshold_pct`` in one pass.

    Scores are binned by the highest whole percent they exceed, giving at most 101 bins per group.
    """
    nearest_pct = floor(col("proba") * 100 + 0.5)
    exceeded_pct = when(col("proba") > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histograms = (
        scores.groupBy(*keys, exceeded_pct.alias("exceeded"))
        .agg(*_class_counts())
        .groupBy(*keys)
        .agg(collect_list(struct("exceeded", "n_spoofed", "n_genuine")).alias("bins"))
    )

    def sum_bins(count_field: str, predicted: bool) -> Column:
        matching_bins = F.filter(
            "bins", lambda x: (x.exceeded >= col("threshold_pct")) == predicted
        )
        return aggregate(
            matching_bins, lit(0).cast("long"), lambda acc, x: acc + x[count_field]
        )

    candidates = explode(sequence(*map(lit, THRESHOLD_PCT_RANGE)))
    counts = histograms.withColumn("threshold_pct", candidates).select(
        *keys,
        "threshold_pct",
        sum_bins("n_spoofed", True).alias("tp"),
        sum_bins("n_genuine", True).alias("fp"),
        sum_bins("n_spoofed", False).alias("fn"),
        sum_bins("n_genuine", False).alias("tn"),
    )
    return counts.select("*", weighted_f1())


def select_best_threshold(
    sweep: DataFrame, keys: Sequence[str] = (), compare_with: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Select the lowest ``threshold`` that maximizes ``weighted_f1``, or 0.5 if every F1 is 0.

    ``default_f1`` is the weighted F1 at the candidate threshold ``compare_with``.
    """
    threshold = col("threshold_pct") / 100
    f1 = col("weighted_f1")
    is_eligible = (f1 > 0) | (threshold == DEFAULT_THRESHOLD)
    sort_key = when(is_eligible, struct(F.round(f1, F1_DECIMALS), -threshold))
    return sweep.groupBy(*keys).agg(
        max_by(threshold, sort_key).alias("threshold"),
        max_by(f1, sort_key).alias("weighted_f1"),
        F.max(when(threshold == compare_with, f1)).alias("default_f1"),
    )


def tune_threshold(scores: DataFrame) -> float:
    """Return the threshold that maximizes weighted F1 over all scores."""
    return select_best_threshold(sweep_thresholds(scores)).first().threshold


def score_counts(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_spoofed`` and ``n_genuine`` per distinct score, checkpointed for reuse."""
    return checkpoint(scores.groupBy(*keys, "proba").agg(*_class_counts()))


def roc_curve(scores: DataFrame, thin: bool = True) -> DataFrame:
    """Return the origin plus one ROC point per distinct score, counting the rows at or above it.

    With ``thin``, intermediate points with equal incoming and outgoing steps are dropped, which
    leaves the AUC unchanged.
    """
    counts = score_counts(scores)
    n_spoofed, n_genuine = (
        n or 0 for n in counts.groupBy().sum("n_spoofed", "n_genuine").first()
    )
    blocks = Blocks.of(counts, [], ["proba"])
    step = struct("n_spoofed", "n_genuine")
    if thin:
        is_same_step = step.eqNullSafe(lag(step).over(blocks.window))
        counts = blocks.look_back(
            counts, 1, lambda df: df.withColumn("straight", is_same_step)
        )
    points = blocks.running_sums(
        counts, {"spoofed_below": col("n_spoofed"), "genuine_below": col("n_genuine")}
    )
    tp = n_spoofed - col("spoofed_below")
    fp = n_genuine - col("genuine_below")
    if thin:
        is_max_score = (tp == col("n_spoofed")) & (fp == col("n_genuine"))
        points = points.filter(is_max_score | ~col("straight"))
    origin = scores.sparkSession.sql(
        "SELECT 0L AS fp, 0L AS tp, double(NULL) AS threshold"
    )
    return origin.union(points.select(fp, tp, "proba")).withColumns(
        {
            "fpr": try_divide("fp", lit(n_genuine)),
            "tpr": try_divide("tp", lit(n_spoofed)),
        }
    )


def roc_auc(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute class counts and exact ROC AUC. Ties count half; AUC is null if a class is absent."""
    counts = score_counts(scores, keys)
    cumulative_counts = Blocks.of(counts, keys, ["proba"]).running_sums(
        counts, {"genuine_below": col("n_genuine")}
    )
    class_sizes = (
        zeroifnull(F.sum(name)).alias(name) for name in ("n_spoofed", "n_genuine")
    )
    return cumulative_counts.groupBy(*keys).agg(*class_sizes, _roc_auc_expr())


def estimate_roc_auc(
    scores: DataFrame, keys: Sequence[str], num_points: int = 2000
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``2 / num_points``.

    Only one quantile sketch is shuffled per class and group.
    """
    sketches = scores.groupBy(*keys, LABEL).agg(
        count("*").alias("class_size"),
        quantile_points("proba", num_points, accuracy=2 * num_points).alias("points"),
    )
    class_sizes = {
        name: F.max(when(col(LABEL) == label, col("class_size")).otherwise(0))
        for name, label in (("all_spoofed", 1), ("all_genuine", 0))
    }
    cumulative_genuine = F.sum("n_genuine").over(
        Window.partitionBy(*keys).orderBy("proba")
    )
    return (
        sketches.select(*keys, LABEL, "class_size", explode("points").alias("proba"))
        .groupBy(*keys, "proba")
        .agg(
            *_class_counts(), *(size.alias(name) for name, size in class_sizes.items())
        )
        .withColumn("genuine_below", cumulative_genuine - col("n_genuine"))
        .groupBy(*keys)
        .agg(F.max("all_spoofed"), F.max("all_genuine"), _roc_auc_expr())
        .toDF(*keys, "n_spoofed", "n_genuine", "auc")
    )


def build_reliability_table(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score, spoofed rate and Brier score per equal-width bin of ``proba``.

    Empty bins are included.
    """
    proba = col("proba")
    bin_no = sum(
        ((proba >= edge / num_bins).cast("int") for edge in range(1, num_bins)), lit(0)
    )
    bin_stats = scores.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg(proba).alias("mean_proba"),
        avg(LABEL).alias("spoofed_share"),
        avg((proba - col(LABEL)) ** 2).alias("brier"),
    )
    all_bins = scores.sparkSession.range(num_bins).select(
        col("id").cast("int").alias("bin_no")
    )
    return all_bins.join(bin_stats, "bin_no", "left").fillna({"n_rows": 0})


def _class_counts() -> list[Column]:
    is_spoofed = col(LABEL) == 1
    return [
        count_if(is_spoofed).alias("n_spoofed"),
        count_if(~is_spoofed).alias("n_genuine"),
    ]


def _roc_auc_expr() -> Column:
    """Build the AUC aggregate. Pair counts are doubles, as they overflow a long on large tables."""
    concordant_pairs = F.sum(
        col("n_spoofed") * (col("genuine_below") + col("n_genuine") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("n_spoofed").cast("double") * F.sum("n_genuine")
    ).alias("auc")


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "n_rows": tp + fn,
        "class_precision": ratio_or_zero(tp, tp + fp),
        "class_recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _support_weighted_average(
    class_a: dict[str, Column], class_b: dict[str, Column], metric: str
) -> Column:
    weighted_sum = (
        class_a["n_rows"] * class_a[metric].cast("double")
        + class_b["n_rows"] * class_b[metric]
    )
    return ratio_or_zero(weighted_sum, class_a["n_rows"] + class_b["n_rows"])
