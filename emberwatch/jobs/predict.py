"""Batch scoring of pending check-ins, the full workforce and scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.inputs import features_json, has_required_inputs
from emberwatch.functions.times import timestamp_ntz_literal, utc_now
from emberwatch.jobs.predictions import append_scored
from emberwatch.model.scoring import score
from emberwatch.model.store import MODEL_NAME, ModelStore
from emberwatch.operators.records import parse_line_records, normalize_table_records
from emberwatch.operators.scorer_protocol import (
    DEFAULT_SLICE_SIZE,
    explode_answers,
    build_requests,
    build_responses,
    explode_instance_records,
    join_answers,
    with_slice_no,
)
from emberwatch.schemas import BATCH_LINES
from emberwatch.session import checkpoint
from emberwatch.sources.endpoint import ScoringEndpoint
from emberwatch.sources.line_files import read_lines
from emberwatch.sources.prediction_files import PredictionFolder
from emberwatch.sources.table import Table, new_commit_id


def predict_batch_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    store: ModelStore,
    model_name: str = MODEL_NAME,
) -> str | None:
    """Score the JSON Lines files in a folder, write one prediction file and return its path.

    Raises if the input folder is missing. If there are no lines, writes nothing and returns None.
    """
    return predict_lines(
        read_batch_lines(spark, input_folder), output_folder, store, model_name
    )


def read_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files in a folder into a DataFrame with the ``BATCH_LINES`` schema."""
    return read_lines(spark, folder).toDF(*BATCH_LINES.names)


def predict_lines(
    lines: DataFrame,
    output_folder: str,
    store: ModelStore,
    model_name: str = MODEL_NAME,
) -> str | None:
    """Like ``predict_batch_files``, but score a DataFrame with the ``BATCH_LINES`` schema."""
    if lines.isEmpty():
        return None
    scored_df = score(parse_line_records(lines), store.latest(model_name))
    return write_prediction_file(scored_df, output_folder, new_commit_id())


def predict_lines_remotely(
    lines: DataFrame,
    output_folder: str,
    endpoint: ScoringEndpoint,
    call_log: Table,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> str | None:
    """Like ``predict_lines``, but call a remote endpoint. Failed requests yield null predictions.

    Requests are sent in batches of bounded size. Each batch is persisted to ``call_log`` and its
    responses are read back from there, so a later executor failure does not repeat the calls.
    """
    if lines.isEmpty():
        return None
    records = checkpoint(parse_line_records(lines))
    sliced_df = with_slice_no(records, slice_size)
    commit_ids = []
    for request_batch in endpoint.waves(build_requests(sliced_df)):
        commit_ids.append(new_commit_id())
        calls = endpoint.with_responses(request_batch).withColumn(
            "called_at", timestamp_ntz_literal(utc_now())
        )
        call_log.append(calls, commit_ids[-1])

    request_key = ["batch_id", "slice_no"]
    predictions = explode_answers(call_log.read_commits(*commit_ids), *request_key)
    scored_df = join_answers(sliced_df, predictions, *request_key)
    unscorable_df = records.filter(~has_required_inputs())
    output_df = scored_df.unionByName(unscorable_df, allowMissingColumns=True)
    return write_prediction_file(output_df, output_folder, new_commit_id())


def write_prediction_file(scored_df: DataFrame, folder: str, commit_id: str) -> str:
    """Write scored lines with JSON features and a UTC timestamp, and return the file path."""
    now = utc_now()
    audit_cols = {
        "raw_features": features_json(),
        "predicted_at": timestamp_ntz_literal(now),
    }
    files = PredictionFolder(scored_df.sparkSession, folder)
    return files.write(scored_df.withColumns(audit_cols), now, commit_id)


def score_workforce(
    silver: Table, predictions: Table, store: ModelStore, model_name: str = MODEL_NAME
) -> int:
    """Score every employee with the latest model, append the results and return the row count."""
    scored_df = score(normalize_table_records(silver.read()), store.latest(model_name))
    return append_scored(scored_df, predictions, new_commit_id())


def serve_requests(
    requests: DataFrame,
    responses: Table,
    store: ModelStore,
    model_name: str = MODEL_NAME,
) -> int:
    """Score each ``request_body`` with the latest model and return the number of responses.

    Appends the ``response_body`` that a scoring endpoint would return, keyed by ``call_id``.
    """
    scored_df = score(explode_instance_records(requests), store.latest(model_name))
    return responses.append(build_responses(scored_df))
