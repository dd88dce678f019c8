"""Ingest topic messages into JSON Lines batch files for later scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.frames import repartition_small_scan
from emberwatch.operators.json_text import with_json_members
from emberwatch.operators.records import payload_text
from emberwatch.session import run_concurrently
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import Table, TextTable
from emberwatch.sources.topic import Topic
from emberwatch.streaming.drain import process_available_batches


def ingest_topic(
    topic: Topic,
    subscription: str,
    output_folder: str,
    lake: Lake,
    batch_size: int | None = None,
) -> int:
    """Write one JSON line per decodable delivery to ``output_folder`` and return the line count.

    The outcome of each delivery is recorded in the lake's ``ingest_log``. Payloads that cannot be
    decoded as text are quarantined as raw bytes in ``undecodable_messages``.
    """
    ingest_log = lake.table("ingest_log")
    output_table = TextTable(lake.spark, output_folder)

    def write_lines(batch_df: DataFrame, commit_id: str) -> int:
        ingest_log.append(
            to_json_lines(repartition_small_scan(batch_df, "message_id")), commit_id
        )
        lines_df = (
            ingest_log.read_commits(commit_id)
            .select(F.col("json_line").alias("value"))
            .dropna()
        )
        return output_table.append(lines_df, commit_id)

    def process_batch(batch_df: DataFrame, commit_id: str) -> int:
        line_count, _ = run_concurrently(
            lake.spark,
            lambda: write_lines(batch_df, commit_id),
            lambda: quarantine_undecodable(
                batch_df, lake.table("undecodable_messages"), commit_id
            ),
        )
        return line_count

    return process_available_batches(
        topic.stream(batch_size), subscription, process_batch
    )


def to_json_lines(deliveries_df: DataFrame) -> DataFrame:
    """Classify each delivery by ``payload_kind`` and build its ``json_line``.

    An ``object`` keeps its original text with line breaks replaced by spaces, which is safe because
    they can only be whitespace in JSON. Other text is ``raw`` and is wrapped under the key
    ``_raw_message``. An ``undecodable`` payload gets a null ``json_line``.
    """
    text = F.col("text")
    is_object = F.col("members").isNotNull()
    parsed_df = with_json_members(
        deliveries_df.withColumn("text", payload_text()), "members", text
    )
    payload_kind = (
        F.when(is_object, "object")
        .when(text.isNotNull(), "raw")
        .otherwise("undecodable")
    )
    single_line = F.replace(
        F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    wrapped_text = F.to_json(F.struct(text.alias("_raw_message")))
    return parsed_df.select(
        "message_id",
        payload_kind.alias("payload_kind"),
        F.when(~is_object, text).alias("raw_message"),
        F.array_size(F.array_distinct("members.keys")).alias("key_count"),
        F.when(is_object, single_line)
        .when(text.isNotNull(), wrapped_text)
        .alias("json_line"),
    )


def quarantine_undecodable(
    deliveries_df: DataFrame, quarantine: Table, commit_id: str
) -> int:
    """Quarantine deliveries whose payload is null or invalid UTF-8, preserving the raw bytes."""
    return quarantine.append(deliveries_df.filter(payload_text().isNull()), commit_id)
