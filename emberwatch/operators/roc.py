"""Exact and approximate ROC AUC, and the ROC curve, for binary labels.

The exact operators take *score counts*: one row per group and distinct ``score``, with its number
of ``positives`` and ``negatives``. Tied scores are therefore aggregated before any sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.frames import stack, sum_aggregates
from emberwatch.operators.running import (
    CHUNK_COLUMN,
    repartition_by_chunk,
    with_range_chunks,
    running_totals,
)

LABEL_COUNTS = ("positives", "negatives")


def label_counts() -> list[Column]:
    """Return aggregates that count positive (``label`` 1) and negative (``label`` 0) rows."""
    label = F.col("label")
    return [
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    ]


def score_counts(df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Count each ``label`` per group and ``score``, along with any extra aggregates."""
    return df.groupBy(*by, "score").agg(*label_counts(), *extra_aggs)


def merge_counts(counts: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Sum pre-aggregated ``positives`` and ``negatives`` per group and score."""
    return counts.groupBy(*by, F.col(score_col).alias("score")).agg(
        *sum_aggregates(LABEL_COUNTS)
    )


def roc_auc(
    counts: DataFrame, by: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's label counts, sums of ``value_cols`` and exact ``roc_auc``.

    The AUC is the fraction of (positive, negative) pairs that are concordant, with ties counting
    half. It is null unless both labels are present. Pairs are counted without being materialized:
    first within each chunk of adjacent scores, then across chunks.
    """
    sum_cols = [*LABEL_COUNTS, *value_cols]
    chunked = with_range_chunks(counts, by, ["score"])
    scores = repartition_by_chunk(chunked, stored_chunks=chunked).withColumn(
        "_pairs", _tied_pairs()
    )
    chunks = _count_ordered_pairs(scores, [*by, CHUNK_COLUMN], "score", sum_cols)
    return _count_ordered_pairs(chunks, by, CHUNK_COLUMN, sum_cols).select(
        *by, *sum_cols, _auc()
    )


def approx_roc_auc(df: DataFrame, by: Sequence[str], max_error: float) -> DataFrame:
    """Count each group's labels and estimate its ``roc_auc`` within ``max_error``, in one pass.

    Each label's scores are replaced by evenly spaced quantiles from a mergeable sketch. The error
    in each label's CDF is at most half the spacing plus the sketch's rank error. The AUC error is
    at most the sum of the two CDF errors, regardless of ties or skew in the scores.
    """
    num_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(10 / max_error)
    probabilities = F.lit(
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)]
    )
    sketches = df.groupBy(*by, "label").agg(
        *label_counts(),
        F.percentile_approx("score", probabilities, accuracy).alias("_quantiles"),
    )
    # Each quantile is weighted by its label's full count, which scales all pair counts equally.
    summary = (
        sketches.withColumn("score", F.explode("_quantiles"))
        .groupBy(*by, "score")
        .agg(*sum_aggregates(LABEL_COUNTS))
        .withColumn("_pairs", _tied_pairs())
    )
    unscaled_counts = [
        F.expr(f"{name} div {num_quantiles}").alias(name) for name in LABEL_COUNTS
    ]
    groups = _count_ordered_pairs(summary, by, "score", LABEL_COUNTS)
    return groups.select(*by, *unscaled_counts, _auc())


def roc_curve(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ROC curve as ``point_no``, ``threshold``, ``fpr`` and ``tpr``.

    Each curve starts at the origin. An intermediate threshold is dropped as collinear if the next
    lower one adds the same number of rows of each label. Groups missing either label are omitted.
    """
    totals = running_totals(counts, by, ["score"], LABEL_COUNTS)
    at_or_above = {
        name: F.col(f"{name}_total") - F.col(f"{name}_before") for name in LABEL_COUNTS
    }
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_max_score = (at_or_above["positives"] == positives) & (
        at_or_above["negatives"] == negatives
    )
    is_collinear = F.expr(
        "positives <=> positives_previous and negatives <=> negatives_previous"
    )
    vertices = totals.filter("positives_total > 0 and negatives_total > 0").filter(
        is_max_score | ~is_collinear
    )
    rates = vertices.select(
        *by,
        CHUNK_COLUMN,
        F.col("score").alias("threshold"),
        (at_or_above["negatives"] / F.col("negatives_total")).alias("fpr"),
        (at_or_above["positives"] / F.col("positives_total")).alias("tpr"),
        F.lit(1).alias("points"),
    )
    numbered = running_totals(rates, by, ["threshold"], ["points"])
    point_no = F.col("points_total") - F.col("points_before")
    point = {
        "point_no": point_no,
        **{name: F.col(name) for name in ("threshold", "fpr", "tpr")},
    }
    origin = {
        "point_no": F.when(point_no == 1, point_no - 1),
        "threshold": F.lit(None).cast("double"),
        "fpr": F.lit(0.0),
        "tpr": F.lit(0.0),
    }
    return numbered.select(*by, stack([origin, point])).filter("point_no is not null")


def _tied_pairs() -> Column:
    return F.col("positives") * 0.5 * F.col("negatives")


def _count_ordered_pairs(
    df: DataFrame, by: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``_pairs`` per group, adding a pair for each positive and lower-ranked negative."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_negatives = F.sum("negatives").over(window) - F.col("negatives")
    pairs = F.col("_pairs") + F.col("positives").cast("double") * lower_negatives
    return (
        df.withColumn("_pairs", pairs)
        .groupBy(*by)
        .agg(*sum_aggregates([*sum_cols, "_pairs"]))
    )


def _auc() -> Column:
    total_pairs = F.col("positives").cast("double") * F.col("negatives")
    return F.try_divide("_pairs", total_pairs).alias("roc_auc")
