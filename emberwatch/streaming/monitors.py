"""Materialized views of burnout risk, updated incrementally from the topic.

Each monitor has its own lake for its tables and checkpoint. ``update`` processes the messages that
arrived since the last call, and ``read`` returns the view. Results are unaffected by duplicate
deliveries, late-arriving messages and restarts.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from emberwatch.functions.inputs import has_required_inputs
from emberwatch.functions.times import hour_start
from emberwatch.model.scoring import BurnoutModel, score
from emberwatch.operators.frames import repartition_small_scan, sum_aggregates
from emberwatch.operators.joins import prefilter_by_keys
from emberwatch.operators.records import parse_message_records
from emberwatch.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    EMPLOYEE_ID,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
)
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import Table
from emberwatch.sources.topic import Topic
from emberwatch.streaming.drain import process_available_batches
from emberwatch.streaming.ledger import DeduplicationStore
from emberwatch.streaming.rollup import Rollup

# Field order matters: structs compare field by field, so max() selects the latest message's score.
_SCORE_SCHEMA = build_schema(
    published_at=TIMESTAMP, message_id=BIGINT, probability=DOUBLE, prediction=INT
)
_METRICS_SCHEMA = build_schema(
    messages=BIGINT, scored=BIGINT, flagged=BIGINT, probability_sum=DOUBLE
)


class Monitor(ABC):
    """Base class for views updated from the scored deliveries of each micro-batch."""

    def __init__(self, lake: Lake) -> None:
        self._subscription = lake.path("subscription")

    def update(
        self, topic: Topic, model: BurnoutModel, batch_size: int | None = None
    ) -> int:
        """Process all new messages in the topic and return the number of view rows written."""

        def process_batch(batch_df: DataFrame, commit_id: str) -> int:
            scored_df = score(
                parse_message_records(repartition_small_scan(batch_df, "message_id")),
                model,
            )
            return self._take(scored_df, batch_df, commit_id)

        return process_available_batches(
            topic.stream(batch_size), self._subscription, process_batch
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last committed batch."""

    @abstractmethod
    def _take(self, scored_df: DataFrame, batch_df: DataFrame, commit_id: str) -> int:
        """Merge a scored batch into the view."""


class HourlyRisk(Monitor):
    """Total, scored and flagged message counts and mean probability per clock hour."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._seen = _create_dedup_store(lake)
        self._hours = _create_metrics_rollup(lake, "hourly_risk", hour_start=TIMESTAMP)

    def read(self) -> DataFrame:
        return _with_mean_probability(self._hours.read())

    def _take(self, scored_df: DataFrame, batch_df: DataFrame, commit_id: str) -> int:
        messages_df = _with_metrics(
            self._seen.first_deliveries(scored_df, batch_df, commit_id)
        )
        with_hour_df = messages_df.withColumn(
            "hour_start", hour_start(F.col("published_at"))
        )
        return self._hours.add(with_hour_df, commit_id)


class DepartmentRisk(Monitor):
    """Scorable and flagged message counts and mean probability per day and sender department."""

    def __init__(self, lake: Lake, silver: Table) -> None:
        super().__init__(lake)
        self._silver = silver
        self._seen = _create_dedup_store(lake, employee_key=BIGINT)
        self._days = _create_metrics_rollup(
            lake,
            "department_risk",
            publish_date=DATE,
            known_employee=BOOLEAN,
            departamento=STRING,
        )

    def read(self) -> DataFrame:
        return _with_mean_probability(self._days.read()).drop("scored")

    def _take(self, scored_df: DataFrame, batch_df: DataFrame, commit_id: str) -> int:
        messages_df = self._seen.first_deliveries(
            scored_df.filter(has_required_inputs()), batch_df, commit_id
        )
        day = F.col("published_at").cast("date").alias("publish_date")
        # Pre-aggregate by sender and day to avoid join skew from high-traffic shared accounts.
        senders_df = (
            _with_metrics(messages_df)
            .groupBy("employee_key", day)
            .agg(*sum_aggregates(_METRICS_SCHEMA.names))
        )
        keys_df = messages_df.select(F.col("employee_key").alias(EMPLOYEE_ID))
        departments_df = prefilter_by_keys(
            self._silver.read().select(EMPLOYEE_ID, "departamento"), keys_df
        )
        joined_df = senders_df.join(
            departments_df, F.col("employee_key") == F.col(EMPLOYEE_ID), "left"
        )
        is_known = F.col(EMPLOYEE_ID).isNotNull()
        return self._days.add(
            joined_df.withColumn("known_employee", is_known), commit_id
        )


class LatestRisk(Monitor):
    """The latest scorable message's score and the first flagged timestamp per employee key."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        schema = build_schema(
            employee_key=BIGINT, latest=_SCORE_SCHEMA, first_flagged_at=TIMESTAMP
        )
        aggregates = {
            "latest": F.max("latest"),
            "first_flagged_at": F.min("first_flagged_at"),
        }
        self._employees = Rollup(
            lake.table("latest_risk", schema), ["employee_key"], aggregates
        )

    def read(self) -> DataFrame:
        return self._employees.read().select(
            "employee_key",
            "latest.message_id",
            "latest.published_at",
            "latest.probability",
            "latest.prediction",
            "first_flagged_at",
        )

    def _take(self, scored_df: DataFrame, batch_df: DataFrame, commit_id: str) -> int:
        messages_df = scored_df.filter(
            has_required_inputs() & F.col("employee_key").isNotNull()
        ).select(
            "employee_key",
            F.struct(*_SCORE_SCHEMA.names).alias("latest"),
            F.when(F.col("prediction") == 1, F.col("published_at")).alias(
                "first_flagged_at"
            ),
        )
        return self._employees.add(messages_df, commit_id)


def _create_dedup_store(lake: Lake, **extra_columns: DataType) -> DeduplicationStore:
    recent = lake.table("seen_messages", build_schema(*_SCORE_SCHEMA, **extra_columns))
    return DeduplicationStore(
        recent, lake.table("seen_ids", build_schema(message_id=BIGINT))
    )


def _create_metrics_rollup(lake: Lake, table_name: str, **keys: DataType) -> Rollup:
    table = lake.table(
        table_name, build_schema(*build_schema(**keys), *_METRICS_SCHEMA)
    )
    return Rollup(
        table, list(keys), {metric: F.sum(metric) for metric in _METRICS_SCHEMA.names}
    )


def _with_metrics(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {
            "messages": F.lit(1),
            "scored": F.col("probability").isNotNull().cast("int"),
            "flagged": F.coalesce("prediction", F.lit(0)),
            "probability_sum": F.col("probability"),
        }
    )


def _with_mean_probability(metrics_df: DataFrame) -> DataFrame:
    mean = F.try_divide("probability_sum", "scored")
    return metrics_df.withColumn("mean_probability", mean).drop("probability_sum")
