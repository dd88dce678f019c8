"""Streaming jobs, each run on a new subscription until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.model.store import ModelStore
from emberwatch.reports import history
from emberwatch.schemas import EMPLOYEE_ID
from emberwatch.sources.lake import Lake
from emberwatch.sources.prediction_files import TableBackedPredictionFiles
from emberwatch.streaming.ingest import ingest_topic
from emberwatch.streaming.loads import load_new_prediction_files
from emberwatch.streaming.monitors import (
    DepartmentRisk,
    HourlyRisk,
    LatestRisk,
    Monitor,
)
from emberwatch.streaming.scoring import (
    retrain_and_score,
    run_file_scoring_pipeline,
    score_topic,
)


def topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic into JSON Lines files and return the outcome of each delivery."""
    topic = Lake(spark, folder).table("topic_messages")
    scratch = Lake.scratch(spark, "ingest")
    ingest_topic(topic, scratch.path("subscription"), scratch.path("batches"), scratch)
    return scratch.table("ingest_log").read()


def realtime_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic with the latest model and return the predictions table."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "realtime")
    score_topic(
        lake.table("topic_messages"),
        scratch.path("subscription"),
        ModelStore(lake),
        scratch,
    )
    predictions = scratch.table("predictions").read()
    return predictions.select(
        "message_id", EMPLOYEE_ID, "model_id", "probability", "prediction"
    )


def scoring_through_files(spark: SparkSession, folder: str) -> DataFrame:
    """Score the topic via batch files and a prediction file, and return the predictions table.

    The three steps can be scheduled independently. The result matches realtime scoring.
    """
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "scoring-steps")
    run_file_scoring_pipeline(lake.table("topic_messages"), ModelStore(lake), scratch)
    return (
        scratch.table("predictions")
        .read()
        .select(EMPLOYEE_ID, "probability", "prediction")
    )


def retrain_and_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the model on silver and return its predictions for scorable deliveries."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "retrain")
    silver = lake.table("silver_employees")
    topic = lake.table("topic_messages")
    retrain_and_score(silver, topic, scratch.path("subscription"), scratch)
    scored = scratch.table("predictions").read().filter("probability is not null")
    return scored.select("message_id", EMPLOYEE_ID, "probability", "prediction")


def prediction_files_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Load each prediction file once and summarize its saved and quarantined rows."""
    files = TableBackedPredictionFiles(Lake(spark, folder).table("prediction_rows"))
    scratch = Lake.scratch(spark, "catch-up")
    predictions = scratch.table("predictions")
    quarantine = scratch.table("set_aside_predictions")
    load_new_prediction_files(
        files, scratch.path("subscription"), predictions, quarantine
    )
    return history.file_totals(predictions.read(), quarantine.read())


def stream_hourly_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate live burnout risk by hour over deduplicated messages."""
    return _run_and_read_monitor(
        HourlyRisk(Lake.scratch(spark, "hourly-risk")), Lake(spark, folder)
    )


def stream_latest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each employee's current risk, based on their latest scorable message."""
    return _run_and_read_monitor(
        LatestRisk(Lake.scratch(spark, "latest-risk")), Lake(spark, folder)
    )


def stream_department_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate live burnout risk by day and department."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "department-risk")
    return _run_and_read_monitor(
        DepartmentRisk(scratch, lake.table("silver_employees")), lake
    )


def _run_and_read_monitor(monitor: Monitor, lake: Lake) -> DataFrame:
    monitor.update(lake.table("topic_messages"), ModelStore(lake).latest())
    return monitor.read()
