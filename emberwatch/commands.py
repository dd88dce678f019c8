"""Job entry points for schedulers. Each runs against one lake and takes scalar arguments."""

import hashlib
import json
from pathlib import Path
from typing import Literal

from pyspark.sql import DataFrame

from emberwatch.errors import MissingInputError
from emberwatch.jobs import (
    bronze,
    gold,
    medallion,
    predict,
    predictions,
    silver,
    snapshot,
    training,
)
from emberwatch.model.store import MODEL_NAME, ModelStore
from emberwatch.operators.scorer_protocol import DEFAULT_SLICE_SIZE
from emberwatch.operators.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION
from emberwatch.plans.catalog import PLANS
from emberwatch.schemas import EMPLOYEE_ID
from emberwatch.sources import database, endpoint
from emberwatch.sources.bucket import FileSystemBucket
from emberwatch.sources.files import Location
from emberwatch.sources.lake import Lake
from emberwatch.sources.prediction_files import PredictionFolder
from emberwatch.sources.table import Table
from emberwatch.sources.topic import BrokerTopic, Topic
from emberwatch.streaming import ingest, loads, monitors, scoring

BRONZE = "bronze_employees"
SILVER = "silver_employees"
GOLD = "gold_employees"
TOPIC = "topic_messages"


def load_file(
    lake: Lake,
    bucket: str,
    object_name: str = bronze.SURVEY_OBJECT,
    table: str = BRONZE,
) -> bronze.BronzeLoadResult:
    """Append one survey CSV from the bucket to the bronze table."""
    source = FileSystemBucket(lake.spark, bucket)
    malformed_table = lake.table("malformed_lines")
    return bronze.load_named_object(
        source, object_name, lake.table(table), malformed_table
    )


def load_newest_file(
    lake: Lake, bucket: str, prefix: str = "", table: str = BRONZE
) -> bronze.BronzeLoadResult:
    """Append the latest CSV under a bucket prefix to the bronze table."""
    source = FileSystemBucket(lake.spark, bucket)
    malformed_table = lake.table("malformed_lines")
    return bronze.load_newest_object(source, prefix, lake.table(table), malformed_table)


def load_all_files(lake: Lake, bucket: str, table: str = BRONZE) -> DataFrame:
    """Append every CSV in the bucket that fully passes validation to the existing bronze table."""
    return bronze.append_objects(
        FileSystemBucket(lake.spark, bucket), lake.table(table)
    )


def load_silver(
    lake: Lake,
    source: str = BRONZE,
    target: str = SILVER,
    quarantine: str = "rejected_rows",
    mode: Literal["first", "strict", "latest"] = "first",
) -> silver.SilverLoadResult | DataFrame:
    """Conform bronze rows and load them into silver.

    Mode "first" keeps each employee's first survey. Mode "strict" does the same, but fails the
    load if any row is rejected. Mode "latest" upserts each employee's latest survey.
    """
    if mode == "strict":
        return silver.load_silver_strict(lake.table(source), lake.table(target))
    load = silver.load_silver if mode == "first" else silver.upsert_silver
    return load(lake.table(source), lake.table(target), lake.table(quarantine))


def load_gold(lake: Lake, source: str = SILVER, target: str = GOLD) -> str:
    """Insert employees from silver that are not yet in gold."""
    return f"{gold.load_gold(lake.table(source), lake.table(target))} rows written"


def load_gold_in_database(
    lake: Lake,
    url: str,
    source: str = SILVER,
    target: str = GOLD,
    connections: int = database.DEFAULT_CONNECTIONS,
    properties_file: Path | None = None,
) -> str:
    """Load gold from silver in the database at a JDBC URL.

    The properties file is a JSON object of connection settings, such as user and password.
    """
    properties = json.loads(properties_file.read_text()) if properties_file else {}
    db = database.Database(lake.spark, url, properties, connections)
    return f"{gold.load_gold_in_database(db, source, target)} rows written"


def run_medallion(
    lake: Lake,
    bucket: str,
    object_name: str = bronze.SURVEY_OBJECT,
    prefix: str | None = None,
) -> medallion.MedallionResult:
    """Load the named survey CSV, or the latest under a prefix, through bronze, silver and gold."""
    return medallion.run_medallion(
        FileSystemBucket(lake.spark, bucket), lake, object_name, prefix
    )


def load_newest_survey(
    lake: Lake,
    bucket: str,
    prefix: str = "",
    silver_path: str | None = None,
    gold_path: str | None = None,
) -> medallion.SurveyLoadResult:
    """Load the latest CSV under a prefix through to gold, adopting silver if written externally.

    Silver and gold default to the lake's tables unless their paths are given.
    """
    tables = (
        Table(lake.spark, path) if path else lake.table(name)
        for name, path in ((SILVER, silver_path), (GOLD, gold_path))
    )
    return medallion.load_newest_survey(
        FileSystemBucket(lake.spark, bucket), prefix, lake, *tables
    )


def adopt(lake: Lake, table: str = SILVER) -> str:
    """Validate an externally written plain Parquet table and allow jobs to write to it."""
    keys = [EMPLOYEE_ID] if table in (SILVER, GOLD) else []
    return f"{lake.table(table).adopt(keys)} rows adopted"


def backfill(lake: Lake, bucket: str) -> medallion.BackfillResult:
    """Backfill silver and gold from every CSV in the bucket, oldest first."""
    tables = map(lake.table, (SILVER, GOLD, "refused_lines"))
    return medallion.backfill(FileSystemBucket(lake.spark, bucket), *tables)


def follow_bronze(
    lake: Lake, subscription: str, batch_size: int = loads.LOADS_PER_BATCH
) -> str:
    """Incrementally load silver and gold from the subscription's unprocessed bronze loads."""
    targets = map(lake.table, (SILVER, GOLD, "rejected_rows"))
    count = loads.load_bronze_incrementally(
        lake.table(BRONZE), subscription, *targets, batch_size
    )
    return f"{count} employees inserted"


def export_snapshot(lake: Lake, folder: str, table: str = SILVER) -> str:
    """Overwrite the CSV training snapshot with the contents of the silver table."""
    result = snapshot.export_snapshot(lake.table(table), folder)
    return f"{result.saved_rows} rows saved in {result.path}"


def train(
    lake: Lake,
    snapshot_folder: str | None = None,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    allow_synthetic: bool = False,
) -> training.TrainingRun:
    """Fit, evaluate, log and publish the burnout model."""
    settings = (model_name, test_share, seed, snapshot_folder, allow_synthetic)
    return training.train_and_publish(lake.table(SILVER), lake, *settings)


def challenge(
    lake: Lake,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> training.TrainingRun:
    """Train a challenger and publish it only if it beats the latest model on the holdout set."""
    settings = (model_name, test_share, seed)
    return training.train_and_publish_if_better(
        lake.table(SILVER), ModelStore(lake), *settings
    )


def train_on_surveys(
    lake: Lake,
    bucket: str,
    label_header: str = training.LABEL_HEADER,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> training.TrainingRun:
    """Train and publish a model directly from a bucket's CSV files. Employee IDs are optional."""
    settings = (label_header, model_name, test_share, seed)
    return training.train_on_surveys(
        FileSystemBucket(lake.spark, bucket), lake, *settings
    )


def score_workforce(lake: Lake, model_name: str = MODEL_NAME) -> str:
    """Append a prediction for every employee in silver."""
    tables = map(lake.table, (SILVER, "predictions"))
    return f"{predict.score_workforce(*tables, ModelStore(lake), model_name)} predictions appended"


def serve_requests(
    lake: Lake,
    requests: str = "scorer_calls",
    responses: str = "responses",
    model_name: str = MODEL_NAME,
) -> str:
    """Score the requests table and write the results to the responses table."""
    count = predict.serve_requests(
        lake.read(requests), lake.table(responses), ModelStore(lake), model_name
    )
    return f"{count} requests answered"


def ingest_topic(
    lake: Lake,
    subscription: str,
    folder: str,
    topic: str = TOPIC,
    brokers: str | None = None,
    batch_size: int | None = None,
) -> str:
    """Ingest the topic into JSON Lines files, from Kafka if brokers are set, else from a table."""
    source = _get_topic(lake, topic, brokers)
    return f"{ingest.ingest_topic(source, subscription, folder, lake, batch_size)} lines written"


def predict_files(
    lake: Lake,
    input_folder: str,
    output_folder: str,
    model_name: str = MODEL_NAME,
    rescore: bool = False,
) -> str:
    """Score the JSON Lines files that have no predictions in the output folder yet.

    With rescore, score all files into a single new prediction file, e.g. after a model change.
    """
    if not rescore:
        path_hash = hashlib.sha256(
            Location(lake.spark, input_folder).path.encode()
        ).hexdigest()
        subscription = f"{output_folder}/_scored/{path_hash}"
        return follow_batch_files(
            lake, input_folder, output_folder, subscription, model_name
        )
    store = ModelStore(lake)
    path = predict.predict_batch_files(
        lake.spark, input_folder, output_folder, store, model_name
    )
    return path or "no lines are waiting"


def follow_batch_files(
    lake: Lake,
    input_folder: str,
    output_folder: str,
    subscription: str,
    model_name: str = MODEL_NAME,
) -> str:
    """Score the subscription's unprocessed JSON Lines files and write prediction files."""
    store = ModelStore(lake)
    count = scoring.score_new_batch_files(
        input_folder, subscription, output_folder, store, model_name
    )
    return f"{count} lines scored"


def predict_files_remotely(
    lake: Lake,
    input_folder: str,
    output_folder: str,
    url: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
    timeout: float = endpoint.DEFAULT_TIMEOUT_SECONDS,
    connections: int | None = None,
) -> str:
    """Score JSON Lines files via an HTTP endpoint and write a prediction file."""
    lines_df = predict.read_batch_lines(lake.spark, input_folder)
    call_log = lake.table("call_log")
    scorer = endpoint.ScoringEndpoint(
        endpoint.create_http_transport(url), timeout, connections
    )
    path = predict.predict_lines_remotely(
        lines_df, output_folder, scorer, call_log, slice_size
    )
    return path or "no lines are waiting"


def save_predictions(
    lake: Lake, folder: str, table: str = "predictions"
) -> predictions.PredictionSaveResult:
    """Append the latest prediction file in the folder to the predictions table."""
    tables = map(lake.table, (table, "set_aside_predictions"))
    return predictions.save_latest_file(PredictionFolder(lake.spark, folder), *tables)


def follow_predictions(
    lake: Lake, folder: str, subscription: str, table: str = "predictions"
) -> str:
    """Append the subscription's unprocessed prediction files to the predictions table."""
    source = PredictionFolder(lake.spark, folder)
    tables = map(lake.table, (table, "set_aside_predictions"))
    return (
        f"{loads.load_new_prediction_files(source, subscription, *tables)} rows saved"
    )


def score_topic(
    lake: Lake,
    subscription: str,
    topic: str = TOPIC,
    brokers: str | None = None,
    batch_size: int | None = None,
    model_name: str = MODEL_NAME,
    retrain: bool = False,
) -> str:
    """Score the topic's new messages into the predictions table, optionally retraining first."""
    source = _get_topic(lake, topic, brokers)
    settings = (lake, model_name, batch_size)
    if retrain:
        count = scoring.retrain_and_score(
            lake.table(SILVER), source, subscription, *settings
        )
    else:
        count = scoring.score_topic(source, subscription, ModelStore(lake), *settings)
    return f"{count} predictions appended"


def update_monitor(
    lake: Lake,
    view: Literal["hourly", "latest", "department"],
    topic: str = TOPIC,
    brokers: str | None = None,
    batch_size: int | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Refresh a live burnout risk view from the topic and show it."""
    monitor_lake = Lake(lake.spark, lake.path(f"monitors/{view}"))
    if view == "department":
        monitor = monitors.DepartmentRisk(monitor_lake, lake.table(SILVER))
    else:
        monitor = (
            monitors.HourlyRisk(monitor_lake)
            if view == "hourly"
            else monitors.LatestRisk(monitor_lake)
        )
    monitor.update(
        _get_topic(lake, topic, brokers),
        ModelStore(lake).latest(model_name),
        batch_size,
    )
    return monitor.read()


def query(lake: Lake, name: str, output: str | None = None) -> DataFrame:
    """Run a predefined query and preview it, optionally writing all rows to an output table."""
    if name not in PLANS:
        raise MissingInputError(
            f"there is no query {name!r}; there are {', '.join(PLANS)}"
        )
    df = PLANS[name](lake.spark, lake.folder)
    return df if output is None else Table.of(df, lake.table(output).path).read()


def show(lake: Lake, table: str) -> DataFrame:
    """Show a table's schema and its first rows."""
    df = lake.read(table)
    df.printSchema()
    return df


def compact(lake: Lake, table: str) -> str:
    """Compact a table's small files. Do not run while a stream is reading from the table."""
    return f"{lake.table(table).replace(lake.read(table))} rows rewritten"


def _get_topic(lake: Lake, name: str, brokers: str | None) -> Topic:
    if brokers is None:
        return lake.table(name)
    return BrokerTopic(
        lake.spark, {"kafka.bootstrap.servers": brokers, "subscribe": name}
    )


COMMANDS = (
    load_file,
    load_newest_file,
    load_all_files,
    load_silver,
    load_gold,
    load_gold_in_database,
    run_medallion,
    load_newest_survey,
    adopt,
    backfill,
    follow_bronze,
    export_snapshot,
    train,
    challenge,
    train_on_surveys,
    score_workforce,
    serve_requests,
    ingest_topic,
    predict_files,
    follow_batch_files,
    predict_files_remotely,
    save_predictions,
    follow_predictions,
    score_topic,
    update_monitor,
    query,
    show,
    compact,
)
