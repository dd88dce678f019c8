"""Reports comparing a model's scores with previous scores for the same check-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import has_required_inputs
from emberwatch.functions.values import finite_or_null
from emberwatch.model.scoring import BurnoutModel, score
from emberwatch.operators.classification import predict_label
from emberwatch.operators.records import parse_json_records
from emberwatch.operators.scorer_protocol import (
    with_answers,
    with_instance_count,
    with_instance_record,
)


def compare_with_history(predictions: DataFrame, model: BurnoutModel) -> DataFrame:
    """Rescore each prediction's stored features and compare with the stored scores per file."""
    previous_score = finite_or_null(F.col("probability")).alias("earlier")
    stored = predictions.select("file_name", previous_score, "raw_features")
    return _compare_scores(
        parse_json_records(stored, F.col("raw_features")), model, "file_name"
    )


def compare_with_remote_scorer(calls: DataFrame, model: BurnoutModel) -> DataFrame:
    """Rescore logged request instances and compare with the remote scorer's responses per day."""
    instance_scores = with_answers(with_instance_count(calls)).select(
        F.col("called_at").cast("date").alias("call_date"),
        F.inline(F.arrays_zip("instances", "answers.probability")).alias(
            "instance", "earlier"
        ),
    )
    return _compare_scores(
        with_instance_record(instance_scores.dropna(subset="earlier")),
        model,
        "call_date",
    )


def _compare_scores(
    records: DataFrame, model: BurnoutModel, group_key: str
) -> DataFrame:
    """Summarize score and prediction changes for scorable records with an ``earlier`` score."""
    previous = F.col("earlier")
    current = F.col("probability")
    scored = score(records.filter(has_required_inputs() & previous.isNotNull()), model)
    return scored.groupBy(group_key).agg(
        F.count("*").alias("compared"),
        F.avg(previous).alias("earlier_mean"),
        F.avg(current).alias("current_mean"),
        F.avg(F.abs(current - previous)).alias("mean_difference"),
        F.count_if(predict_label(current) > predict_label(previous)).alias(
            "newly_flagged"
        ),
        F.count_if(predict_label(current) < predict_label(previous)).alias(
            "no_longer_flagged"
        ),
    )
