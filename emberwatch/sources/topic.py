"""Sources of check-in messages: an append-only table or a message broker."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.times import to_utc_ntz
from emberwatch.functions.values import parse_integer
from emberwatch.sources.feed import StreamSource

MESSAGES_PER_BATCH = 10_000_000

_PARTITION_BITS = 16


class Topic(Protocol):
    """A streaming source with the ``DELIVERIES`` schema, such as a ``Table`` of deliveries."""

    def stream(self, batch_size: int | None = None) -> StreamSource:
        """Stream deliveries in batches of up to ``batch_size`` table commits or broker messages."""


@dataclass(frozen=True)
class BrokerTopic:
    """A topic read through Spark's Kafka connector or another connector with the same schema.

    ``options``, such as ``kafka.bootstrap.servers`` and ``subscribe``, are passed to the connector.
    """

    spark: SparkSession
    options: Mapping[str, str]
    connector: str = "kafka"

    def stream(self, batch_size: int | None = None) -> StreamSource:
        """Stream deliveries from the earliest offset, up to ``batch_size`` messages per batch."""
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": batch_size or MESSAGES_PER_BATCH,
        }
        reader = self.spark.readStream.format(self.connector).options(
            **{**defaults, **self.options}
        )
        return StreamSource(to_deliveries(reader.load()))


def to_deliveries(messages_df: DataFrame) -> DataFrame:
    """Convert broker records to deliveries, deriving ``message_id`` from partition and offset."""
    return messages_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        parse_integer(F.col("key").cast("string")).alias("employee_key"),
        to_utc_ntz(F.col("timestamp")).alias("published_at"),
        F.col("value").alias("payload"),
    )
