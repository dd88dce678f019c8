"""Batch analysis of all check-in messages delivered by the topic."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.inputs import RECORD_COLUMNS
from emberwatch.model.store import ModelStore
from emberwatch.operators.records import parse_message_records
from emberwatch.reports import messages
from emberwatch.sources.lake import Lake


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each delivered JSON object to the model's input schema."""
    records = parse_message_records(_read_deliveries(spark, folder))
    return records.filter("is_object").select("message_id", *RECORD_COLUMNS)


def message_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile message payload keys by JSON type and frequency."""
    return messages.profile_json_keys(_read_deliveries(spark, folder))


def topic_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, redelivered, unparseable and unscorable messages per day."""
    return messages.daily_quality(_read_deliveries(spark, folder))


def support_recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw support value in bronze, silver and the messages, with its encoded value."""
    lake = Lake(spark, folder)
    bronze = lake.read("bronze_employees")
    silver = lake.read("silver_employees")
    return messages.support_spellings(bronze, silver, _read_deliveries(spark, folder))


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Find live input values that are missing from the latest model's vocabulary."""
    model = ModelStore(Lake(spark, folder)).latest()
    return messages.unseen_categories(_read_deliveries(spark, folder), model)


def input_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each live feature's weekly drift from the silver baseline."""
    silver = Lake(spark, folder).read("silver_employees")
    return messages.weekly_drift(_read_deliveries(spark, folder), silver)


def replay_with_model_of_the_day(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message with the latest model version as of its publish time."""
    return messages.replay_scores(
        _read_deliveries(spark, folder), ModelStore(Lake(spark, folder)).versions()
    )


def approx_daily_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct employees checking in per day and trailing week."""
    return messages.daily_reach(Lake(spark, folder).read("topic_messages"))


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).read_for_parsing("topic_messages")
