"""Reports on the remote scorer call log, computed from ``SCORER_CALLS`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.scorer_protocol import (
    MIN_HTTP_ERROR_STATUS,
    explode_answers,
    with_answers,
    with_instance_count,
)


def aligned_answers(calls: DataFrame) -> DataFrame:
    """Return the scorer's response for each request instance, or null if there was none."""
    return explode_answers(with_instance_count(calls), "call_id")


def daily_health(calls: DataFrame) -> DataFrame:
    """Report daily failed call counts and the fraction of instances that received a probability."""
    status = F.col("http_status")
    scored_count = F.array_size(F.array_compact("answers.probability"))
    responses = with_answers(with_instance_count(calls))
    daily_stats = responses.groupBy(
        F.col("called_at").cast("date").alias("call_date")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status >= MIN_HTTP_ERROR_STATUS).alias("http_errors"),
        F.sum("instance_count").alias("instances_sent"),
        F.sum(scored_count).alias("instances_scored"),
    )
    return daily_stats.withColumn(
        "coverage", F.try_divide("instances_scored", "instances_sent")
    )
