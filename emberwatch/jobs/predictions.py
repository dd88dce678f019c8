"""Writes to the predictions table, an append-only history of all scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import features_json
from emberwatch.functions.times import timestamp_ntz_literal, utc_now
from emberwatch.functions.values import finite_or_null, to_binary_label
from emberwatch.operators.json_text import with_json_validity
from emberwatch.schemas import EMPLOYEE_ID, PREDICTION_LINES, PREDICTIONS
from emberwatch.session import run_concurrently
from emberwatch.sources.prediction_files import PredictionFiles
from emberwatch.sources.table import Table, new_commit_id

_FILE_LINE_KEY = ["file_name", "file_part", "line_no"]


@dataclass(frozen=True)
class PredictionSaveResult:
    """Counts of newly saved and newly quarantined rows."""

    saved_rows: int = 0
    set_aside_rows: int = 0


def append_scored(
    scored_df: DataFrame,
    predictions: Table,
    commit_id: str,
    *lineage_cols: Column | str,
) -> int:
    """Append scored records with JSON features, a UTC timestamp and a surrogate key."""
    output_df = scored_df.select(
        _surrogate_key(commit_id),
        EMPLOYEE_ID,
        "prediction",
        "probability",
        features_json().alias("raw_features"),
        timestamp_ntz_literal(utc_now()).alias("predicted_at"),
        "model_id",
        *lineage_cols,
    )
    return predictions.with_default_schema(PREDICTIONS).append(output_df, commit_id)


def save_latest_file(
    files: PredictionFiles, predictions: Table, quarantine: Table
) -> PredictionSaveResult:
    """Save the rows of the latest prediction file. Do nothing if it is missing or empty."""
    df = files.latest()
    if df is None or df.isEmpty():
        return PredictionSaveResult()
    return save_file_rows(df, predictions, quarantine, new_commit_id())


def save_file_rows(
    df: DataFrame, predictions: Table, quarantine: Table, commit_id: str
) -> PredictionSaveResult:
    """Save prediction file rows, quarantining those whose features are invalid JSON.

    Previously ingested lines are skipped. Identical rows on different lines are not deduplicated.
    """
    features = F.col("raw_features")
    checked_df = with_json_validity(df, "is_json", features)
    is_valid = features.isNull() | F.col("is_json")
    cleaned_cols = {
        "prediction": to_binary_label(F.col("prediction")),
        "probability": finite_or_null(F.col("probability")),
    }
    valid_df = checked_df.filter(is_valid).withColumns(cleaned_cols)
    keyed_df = valid_df.select(_surrogate_key(commit_id), *PREDICTION_LINES.names)
    invalid_df = checked_df.filter(~is_valid).select(*PREDICTION_LINES.names)
    predictions = predictions.with_default_schema(PREDICTIONS)
    counts = run_concurrently(
        predictions.spark,
        lambda: predictions.insert_absent(
            keyed_df, _FILE_LINE_KEY, commit_id, key_range=df
        ),
        lambda: quarantine.insert_absent(
            invalid_df, _FILE_LINE_KEY, commit_id, key_range=df
        ),
    )
    return PredictionSaveResult(*counts)


def _surrogate_key(commit_id: str) -> Column:
    """Build a unique key from the commit id and a row id, avoiding the need for a shared counter."""
    return F.concat(F.lit(f"{commit_id}-"), F.monotonically_increasing_id()).alias(
        "id_pred"
    )
