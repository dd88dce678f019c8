"""Batch scoring with published models, and reports on prediction history and scorer calls."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.jobs import predict
from emberwatch.jobs.predictions import save_latest_file
from emberwatch.model.store import ModelStore
from emberwatch.operators.records import parse_line_records
from emberwatch.operators.scorer_protocol import (
    build_requests,
    parse_responses,
    with_slice_no,
)
from emberwatch.reports import history, scorer, succession, workforce
from emberwatch.schemas import EMPLOYEE_ID, PREDICTION_ROWS
from emberwatch.sources.lake import Lake
from emberwatch.sources.prediction_files import (
    TableBackedPredictionFiles,
    is_prediction_file,
    read_prediction_file,
)


def score_workforce(spark: SparkSession, folder: str) -> DataFrame:
    """Score all employees with the latest model and return the new predictions table."""
    lake = Lake(spark, folder)
    predictions = Lake.scratch(spark, "scores").table("predictions")
    predict.score_workforce(
        lake.table("silver_employees"), predictions, ModelStore(lake)
    )
    return predictions.read().select(
        EMPLOYEE_ID, "model_id", "probability", "prediction"
    )


def workforce_risk_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed burnout in each workforce risk decile."""
    lake = Lake(spark, folder)
    return workforce.risk_deciles(
        lake.read("silver_employees"), ModelStore(lake).latest()
    )


def top_risk_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk employees in each department."""
    lake = Lake(spark, folder)
    return workforce.top_risks(lake.read("silver_employees"), ModelStore(lake).latest())


def explain_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's contribution to each employee's odds, and the top risk driver."""
    lake = Lake(spark, folder)
    return workforce.explain_scores(
        lake.read("silver_employees"), ModelStore(lake).latest()
    )


def backtest_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each published model version on current labels and compare it with the latest."""
    lake = Lake(spark, folder)
    return workforce.backtest(
        lake.read("silver_employees"), ModelStore(lake).versions()
    )


def predict_batch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending batch lines and read the results back from the prediction file."""
    lake = Lake(spark, folder)
    output_dir = Lake.scratch(spark, "predictions").folder
    path = predict.predict_lines(
        lake.read_for_parsing("batch_lines"), output_dir, ModelStore(lake)
    )
    return read_prediction_file(spark, path).drop("raw_features", "predicted_at")


def save_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest prediction file into a new predictions table and return its rows."""
    files = TableBackedPredictionFiles(Lake(spark, folder).table("prediction_rows"))
    scratch = Lake.scratch(spark, "predictions")
    predictions = scratch.table("predictions")
    save_latest_file(files, predictions, scratch.table("set_aside_predictions"))
    return predictions.read().select(*PREDICTION_ROWS.names)


def latest_prediction_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and previous stored scores for each employee."""
    return history.latest_per_employee(_read_file_predictions(Lake(spark, folder)))


def risk_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive high-risk scores per employee to distinguish sustained risk from spikes."""
    return history.risk_episodes(_read_file_predictions(Lake(spark, folder)))


def predictions_against_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each day's stored predictions against the labels in silver."""
    lake = Lake(spark, folder)
    return history.daily_agreement(
        _read_file_predictions(lake), lake.read("silver_employees")
    )


def rescore_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore stored predictions with the latest model and summarize differences per file."""
    lake = Lake(spark, folder)
    return succession.compare_with_history(
        _read_file_predictions(lake), ModelStore(lake).latest()
    )


def serve_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the logged requests with the latest model and return the result for each instance."""
    lake = Lake(spark, folder)
    responses = Lake.scratch(spark, "serving").table("responses")
    predict.serve_requests(
        lake.read_for_parsing("scorer_calls"), responses, ModelStore(lake)
    )
    return parse_responses(responses.read())


def scorer_request_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Batch pending check-ins into scoring requests of at most 100 instances."""
    records = parse_line_records(Lake(spark, folder).read_for_parsing("batch_lines"))
    return build_requests(with_slice_no(records))


def align_scorer_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Match the remote scorer's logged responses to their request instances."""
    return scorer.aligned_answers(Lake(spark, folder).read_for_parsing("scorer_calls"))


def scorer_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the remote scorer's daily failure counts and fraction of instances scored."""
    return scorer.daily_health(Lake(spark, folder).read_for_parsing("scorer_calls"))


def remote_scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest model's predictions with the remote scorer's, per day."""
    lake = Lake(spark, folder)
    calls = lake.read_for_parsing("scorer_calls")
    return succession.compare_with_remote_scorer(calls, ModelStore(lake).latest())


def _read_file_predictions(lake: Lake) -> DataFrame:
    return lake.read("prediction_rows").filter(is_prediction_file())
