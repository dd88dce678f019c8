"""Reports on past training runs, computed from ``HOLDOUT_SCORES`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import finite_or_null
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.quantiles import with_decile
from emberwatch.operators.roc import roc_auc, score_counts
from emberwatch.schemas import EMPLOYEE_ID

RUN_KEYS = ["run_id"]


def valid_scores(holdout: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``run_id``, ``label`` and ``score`` from rows with a 0/1 label and a finite score."""
    label = F.col("true_burnout").alias("label")
    score = F.col("probability_score").alias("score")
    return holdout.filter(_has_valid_label_and_score()).select(
        *RUN_KEYS, *extra_columns, label, score
    )


def auc_by_run(holdout: DataFrame) -> DataFrame:
    """Compute each run's exact ROC AUC, label counts and number of invalid rows ignored."""
    rows = holdout.select(
        *RUN_KEYS,
        F.when(_has_valid_label_and_score(), F.col("true_burnout")).alias("label"),
        F.when(_has_valid_label_and_score(), F.col("probability_score")).alias("score"),
    )
    ignored_rows = F.count_if(F.col("label").isNull()).alias("ignored_rows")
    return roc_auc(
        score_counts(rows, RUN_KEYS, ignored_rows), RUN_KEYS, ["ignored_rows"]
    )


def auc_by_segment(holdout: DataFrame, employees: DataFrame, segment: str) -> DataFrame:
    """Compute each run's exact ROC AUC, grouped by the employee column named by ``segment``."""
    segments = employees.select(EMPLOYEE_ID, segment)
    rows = lookup_join(valid_scores(holdout, [EMPLOYEE_ID]), segments, [EMPLOYEE_ID])
    return roc_auc(score_counts(rows, [*RUN_KEYS, segment]), [*RUN_KEYS, segment])


def assign_deciles(holdout: DataFrame) -> DataFrame:
    """Add each row's risk ``decile`` within its run, or null if its label or score is invalid."""
    score = F.col("probability_score")
    rows = holdout.withColumns(
        {
            "probability_score": finite_or_null(score),
            "score": F.when(_has_valid_label_and_score(), score),
        }
    )
    return with_decile(rows, "run_id", "score").select(*holdout.columns, "decile")


def _has_valid_label_and_score() -> Column:
    return (
        F.col("true_burnout").isin(0, 1)
        & finite_or_null(F.col("probability_score")).isNotNull()
    )
