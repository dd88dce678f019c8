"""Prediction history reports, computed from the rows of prediction files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import finite_or_null
from emberwatch.model.features import binary_label
from emberwatch.operators.classification import CONFUSION_COUNTS, predict_label
from emberwatch.operators.frames import conditional_counts
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.keyed import top_n_per_key
from emberwatch.operators.roc import roc_auc, score_counts
from emberwatch.operators.running import running_totals, with_position
from emberwatch.schemas import EMPLOYEE_ID

_HISTORY_ORDER = ("predicted_at", "file_name", "line_no")


def latest_per_employee(predictions: DataFrame) -> DataFrame:
    """Return each employee's prediction count and latest, previous and maximum probability."""
    rows = _valid_dated_predictions(predictions)
    newest_first = [F.desc(name) for name in _HISTORY_ORDER]
    rank = F.col("rank")
    probability = F.col("probability")
    latest = (
        top_n_per_key(rows, [EMPLOYEE_ID], newest_first, 2)
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.max("predicted_at").alias("predicted_at"),
            F.max(F.when(rank == 1, probability)).alias("probability"),
            F.max(F.when(rank == 2, probability)).alias("previous_probability"),
        )
    )
    employee_stats = rows.groupBy(EMPLOYEE_ID).agg(
        F.count("*").alias("prediction_count"),
        F.max(probability).alias("max_probability"),
    )
    return latest.join(employee_stats, EMPLOYEE_ID)


def risk_episodes(predictions: DataFrame) -> DataFrame:
    """Return each employee's episodes of consecutive flagged predictions, with any clearing time.

    Uses gaps and islands: an episode's rows and the row that clears it share the same count of
    preceding unflagged rows. That running count is computed in chunks to avoid skew, so a shared
    account's long history is never processed by a single task.
    """
    rows = _valid_dated_predictions(predictions).select(
        EMPLOYEE_ID, *_HISTORY_ORDER, "probability"
    )
    rows = rows.withColumn("clears", 1 - predict_label(F.col("probability")))
    running_counts = running_totals(rows, [EMPLOYEE_ID], _HISTORY_ORDER, ["clears"])
    is_flagged = F.col("clears") == 0
    predicted_at = F.col("predicted_at")
    episodes = running_counts.groupBy(EMPLOYEE_ID, "clears_before").agg(
        F.min(predicted_at).alias("started_at"),
        F.max(F.when(is_flagged, predicted_at)).alias("last_flagged_at"),
        F.count_if(is_flagged).alias("prediction_count"),
        F.max("probability").alias("peak_probability"),
        F.max(F.when(~is_flagged, predicted_at)).alias("cleared_at"),
    )
    numbered = with_position(
        episodes.filter("prediction_count > 0"), [EMPLOYEE_ID], ["clears_before"]
    )
    episode_no = (F.col("position") + 1).alias("episode_no")
    return numbered.select(EMPLOYEE_ID, episode_no, *episodes.columns[2:])


def daily_agreement(predictions: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute daily confusion counts and ROC AUC for stored predictions against current labels."""
    labels = employees.select(
        EMPLOYEE_ID, binary_label(employees).alias("label")
    ).dropna()
    valid_predictions = _valid_dated_predictions(predictions).filter(
        F.col("prediction").isin(0, 1)
    )
    group_keys = ["predicted_date"]
    rows = lookup_join(
        valid_predictions.select(
            EMPLOYEE_ID,
            F.col("predicted_at").cast("date").alias("predicted_date"),
            "prediction",
            F.col("probability").alias("score"),
        ),
        labels,
        [EMPLOYEE_ID],
    )
    flagged = F.col("prediction") == 1
    positive = F.col("label") == 1
    conditions = [
        flagged & positive,
        flagged & ~positive,
        ~flagged & positive,
        ~flagged & ~positive,
    ]
    confusion_counts = conditional_counts(
        dict(zip(CONFUSION_COUNTS, conditions, strict=True))
    )
    metrics = roc_auc(
        score_counts(rows, group_keys, *confusion_counts), group_keys, CONFUSION_COUNTS
    )
    employee_counts = rows.groupBy(*group_keys).agg(
        F.count_distinct(EMPLOYEE_ID).alias("employees")
    )
    return employee_counts.join(metrics, group_keys).select(
        *group_keys, "employees", *CONFUSION_COUNTS, "roc_auc"
    )


def file_totals(saved: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count saved and quarantined rows per prediction file and summarize the saved scores."""
    saved_rows = saved.filter(F.col("file_name").isNotNull()).select(
        "file_name", "probability", "prediction", F.lit(True).alias("is_saved")
    )
    rows = saved_rows.unionByName(
        quarantined.select("file_name"), allowMissingColumns=True
    )
    return rows.groupBy("file_name").agg(
        F.count("is_saved").alias("saved_rows"),
        F.count_if(F.col("is_saved").isNull()).alias("set_aside_rows"),
        F.count("probability").alias("scored_rows"),
        F.count_if(F.col("prediction") == 1).alias("flagged_rows"),
        F.avg("probability").alias("mean_probability"),
    )


def _valid_dated_predictions(predictions: DataFrame) -> DataFrame:
    has_id_and_timestamp = (
        F.col(EMPLOYEE_ID).isNotNull() & F.col("predicted_at").isNotNull()
    )
    return predictions.filter(
        has_id_and_timestamp & finite_or_null(F.col("probability")).isNotNull()
    )
