"""Evaluation metrics and reports for binary classification.

Inputs need ``score``, ``positives`` and ``negatives`` columns: either label counts aggregated by
score, or individual rows passed through ``with_label_counts``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import percent, ratio_or_zero
from emberwatch.operators.frames import stack, sum_aggregates
from emberwatch.operators.quantiles import decile_bins
from emberwatch.operators.roc import LABEL_COUNTS

DECISION_THRESHOLD = 0.5
CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def predict_label(probability: Column) -> Column:
    """Return 1 at or above the decision threshold, 0 below it, and null for a null probability."""
    return (probability >= DECISION_THRESHOLD).cast("int")


def with_label_counts(df: DataFrame) -> DataFrame:
    """Add per-row ``positives`` and ``negatives`` from a 0/1 ``label``, without a shuffle."""
    return df.withColumns(
        {"positives": F.col("label"), "negatives": 1 - F.col("label")}
    )


def confusion_counts(predicted_positive: Column) -> list[Column]:
    """Return the four confusion matrix aggregates over ``positives`` and ``negatives``."""
    count_exprs = [
        F.when(condition, F.col(count_col)).otherwise(0)
        for condition in (predicted_positive, ~predicted_positive)
        for count_col in ("positives", "negatives")
    ]
    return [
        F.sum(expr).alias(name)
        for expr, name in zip(count_exprs, CONFUSION_COUNTS, strict=True)
    ]


def classification_report(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return five rows per group: per-class metrics, accuracy, and macro and weighted averages."""
    counts_df = df.groupBy(
        *group_cols, predict_label(F.col("score")).alias("decision")
    ).agg(*sum_aggregates(LABEL_COUNTS))
    confusion_df = counts_df.groupBy(*group_cols).agg(
        *confusion_counts(F.col("decision") == 1)
    )
    tp, fp, fn, tn = (F.col(name) for name in CONFUSION_COUNTS)
    positives, negatives = tp + fn, tn + fp
    total = positives + negatives
    negative_metrics = _class_scores(tn, fn, fp)
    positive_metrics = _class_scores(tp, fp, fn)
    macro_avg = {
        name: (negative_metrics[name] + positive_metrics[name]) / 2
        for name in positive_metrics
    }
    weighted_avg = {
        name: ratio_or_zero(
            negative_metrics[name] * negatives + positive_metrics[name] * positives,
            total,
        )
        for name in positive_metrics
    }
    accuracy = dict.fromkeys(positive_metrics, F.lit(None).cast("double"))
    accuracy["f1_score"] = ratio_or_zero(tp + tn, total)
    report_rows = [
        ("NoBurnout", negative_metrics, negatives),
        ("Burnout", positive_metrics, positives),
        ("accuracy", accuracy, total),
        ("macro avg", macro_avg, total),
        ("weighted avg", weighted_avg, total),
    ]
    return confusion_df.select(
        *group_cols,
        stack(
            {"report_row": F.lit(name), **metrics, "support": n}
            for name, metrics, n in report_rows
        ),
    )


def threshold_sweep(
    df: DataFrame, group_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute confusion counts and positive-class metrics at each ``threshold_percent``.

    Rows are pre-aggregated by the highest threshold they meet, so only the aggregated counts are
    exploded across thresholds.
    """
    thresholds_met = [
        F.when(F.col("score") >= p / 100, p) for p in sorted(percents, reverse=True)
    ]
    counts_df = df.groupBy(
        *group_cols, F.coalesce(*thresholds_met).alias("_reached")
    ).agg(*sum_aggregates(LABEL_COUNTS))
    predicted_positive = F.coalesce(
        F.col("_reached") >= F.col("threshold_percent"), F.lit(False)
    )
    confusion_df = (
        counts_df.withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .groupBy(*group_cols, "threshold_percent")
        .agg(*confusion_counts(predicted_positive))
    )
    tp, fp, fn, _ = (F.col(name) for name in CONFUSION_COUNTS)
    return confusion_df.withColumns(_class_scores(tp, fp, fn))


def decile_table(score_counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute headcount, cases, score range, burnout rate and population share per score decile."""
    counts_df = score_counts_df.withColumn(
        "row_count", F.col("positives") + F.col("negatives")
    )
    row_count = F.col("row_count")
    positives = F.col("positives")
    return decile_bins(counts_df, group_cols, "score", ["positives"]).select(
        *group_cols,
        "decile",
        row_count.alias("people"),
        positives.alias("cases"),
        "min_score",
        "max_score",
        percent(positives, row_count).alias("burnout_rate"),
        percent(row_count, F.col("row_count_total")).alias("people_share"),
    )


def calibration(df: DataFrame, group_cols: Sequence[str], num_bins: int) -> DataFrame:
    """Compare predicted and observed risk in equal-width probability bins, numbered from 1.

    ROC AUC only measures ranking quality. Calibration shows whether scores can be interpreted as
    probabilities. ``brier_score`` is their mean squared error.
    """
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    bin_number = F.greatest(
        F.lit(1), F.least(F.lit(num_bins), F.floor(score * num_bins) + 1)
    )
    row_count = F.sum(positives + negatives)
    squared_errors = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return df.groupBy(*group_cols, bin_number.cast("int").alias("band")).agg(
        row_count.alias("people"),
        (F.sum(score * (positives + negatives)) / row_count).alias("predicted_rate"),
        (F.sum(positives) / row_count).alias("observed_rate"),
        (squared_errors / row_count).alias("brier_score"),
    )


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall_score": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
