"""Incremental loads that read only unprocessed source data."""

from pyspark.sql import DataFrame

from emberwatch.jobs.gold import insert_into_gold
from emberwatch.jobs.predictions import save_file_rows
from emberwatch.jobs.silver import insert_new_employees
from emberwatch.sources.prediction_files import PredictionFiles
from emberwatch.sources.table import Table
from emberwatch.streaming.drain import process_available_batches

LOADS_PER_BATCH = 16


def load_bronze_incrementally(
    bronze: Table,
    subscription: str,
    silver: Table,
    gold: Table,
    quarantine: Table,
    batch_size: int = LOADS_PER_BATCH,
) -> int:
    """Insert new employees from unprocessed bronze loads into silver and gold. Return the count.

    Keeping each employee's first survey requires batches in ``row_seq`` order. Files within a load
    are unordered, so each batch reads up to ``batch_size`` complete loads, oldest first.
    """

    def process_batch(batch_df: DataFrame, commit_id: str) -> int:
        insert_new_employees(batch_df, silver, quarantine, commit_id)
        return insert_into_gold(silver.read_commits(commit_id), gold, commit_id)

    return process_available_batches(
        bronze.stream(batch_size, whole=True), subscription, process_batch
    )


def load_new_prediction_files(
    files: PredictionFiles,
    subscription: str,
    predictions: Table,
    quarantine: Table,
    batch_size: int | None = None,
) -> int:
    """Load every prediction file once, not just the latest, and return the number of rows saved."""

    def process_batch(batch_df: DataFrame, commit_id: str) -> int:
        return save_file_rows(batch_df, predictions, quarantine, commit_id).saved_rows

    return process_available_batches(
        files.stream(batch_size), subscription, process_batch
    )
