"""Score check-ins incrementally, directly from the topic or from new batch files."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.jobs.predict import write_prediction_file
from emberwatch.jobs.predictions import append_scored
from emberwatch.model.features import build_training_table
from emberwatch.model.fitting import Trainer
from emberwatch.model.scoring import score
from emberwatch.model.store import MODEL_NAME, ModelStore
from emberwatch.operators.frames import repartition_small_scan
from emberwatch.operators.records import parse_line_records, parse_message_records
from emberwatch.schemas import BATCH_LINES
from emberwatch.session import run_concurrently
from emberwatch.sources.files import Location
from emberwatch.sources.lake import Lake
from emberwatch.sources.line_files import ORIGIN_COLUMNS, open_text_table, to_text_lines
from emberwatch.sources.prediction_files import PredictionFolder
from emberwatch.sources.table import Table
from emberwatch.sources.topic import Topic
from emberwatch.streaming.drain import process_available_batches
from emberwatch.streaming.ingest import ingest_topic, quarantine_undecodable
from emberwatch.streaming.loads import load_new_prediction_files


def score_topic(
    topic: Topic,
    subscription: str,
    model_store: ModelStore,
    lake: Lake,
    model_name: str = MODEL_NAME,
    batch_size: int | None = None,
) -> int:
    """Append one row per decodable delivery to the lake's ``predictions`` and return the count.

    The latest model version is loaded once per run, so a new version takes effect on the next run
    and existing rows are not rescored. Text that is not a JSON object is stored unscored in
    ``raw_message``. Undecodable payloads are quarantined in ``undecodable_messages``.
    """
    model = model_store.latest(model_name)
    predictions = lake.table("predictions")
    quarantine = lake.table("undecodable_messages")
    raw_message = F.when(~F.col("is_object"), F.col("text")).alias("raw_message")

    def process_batch(batch_df: DataFrame, commit_id: str) -> int:
        scored_df = score(
            parse_message_records(
                repartition_small_scan(batch_df, "message_id")
            ).dropna(subset="text"),
            model,
        )
        appended_count, _ = run_concurrently(
            lake.spark,
            lambda: append_scored(
                scored_df, predictions, commit_id, "message_id", raw_message
            ),
            lambda: quarantine_undecodable(batch_df, quarantine, commit_id),
        )
        return appended_count

    return process_available_batches(
        topic.stream(batch_size), subscription, process_batch
    )


def retrain_and_score(
    silver: Table,
    topic: Topic,
    subscription: str,
    lake: Lake,
    model_name: str = MODEL_NAME,
    batch_size: int | None = None,
) -> int:
    """Train a model on all usable employees, publish it to the lake, and score the topic with it.

    The model's commit ID is derived from its name and the checkpoint path, so a run that resumes
    from the same checkpoint does not retrain once the model has been published.
    """
    model_store = ModelStore(lake)
    checkpoint_path = Location(lake.spark, subscription).path
    commit_id = hashlib.sha256(
        f"{model_name} for {checkpoint_path}".encode()
    ).hexdigest()
    if not model_store.has_published(commit_id):
        model = Trainer.of(build_training_table(silver.read_as_stored())).fit_all()
        model_store.publish(model, model_name, commit_id)
    return score_topic(topic, subscription, model_store, lake, model_name, batch_size)


def score_new_batch_files(
    input_folder: str,
    subscription: str,
    output_folder: str,
    model_store: ModelStore,
    model_name: str = MODEL_NAME,
    batch_size: int | None = None,
) -> int:
    """Score unprocessed JSON Lines files, writing one prediction file per batch.

    Returns the number of lines scored.
    """
    model = model_store.latest(model_name)
    input_table = open_text_table(model_store.lake.spark, input_folder)
    if not input_table.exists():
        return 0

    def process_batch(batch_df: DataFrame, commit_id: str) -> int:
        lines_df = to_text_lines(batch_df).toDF(*BATCH_LINES.names)
        if line_count := lines_df.count():
            write_prediction_file(
                score(parse_line_records(lines_df), model), output_folder, commit_id
            )
        return line_count

    return process_available_batches(
        input_table.stream(batch_size, metadata=ORIGIN_COLUMNS),
        subscription,
        process_batch,
    )


def run_file_scoring_pipeline(
    topic: Topic, model_store: ModelStore, lake: Lake, model_name: str = MODEL_NAME
) -> int:
    """Ingest new messages to batch files, score them, and load the results into ``predictions``.

    Each of the three stages reads its input incrementally with its own checkpoint, so the stages
    can also be scheduled independently, and repeated runs score each delivery exactly once.
    Returns the number of rows saved.
    """
    batch_dir = lake.path("batches")
    scored_dir = lake.path("scored")
    ingest_topic(topic, lake.path("subscriptions/ingest"), batch_dir, lake)
    if Location(lake.spark, batch_dir).exists():
        score_new_batch_files(
            batch_dir,
            lake.path("subscriptions/predict"),
            scored_dir,
            model_store,
            model_name,
        )
    prediction_files = PredictionFolder(lake.spark, scored_dir)
    output_tables = lake.table("predictions"), lake.table("set_aside_predictions")
    return load_new_prediction_files(
        prediction_files, lake.path("subscriptions/save"), *output_tables
    )
