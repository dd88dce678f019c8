"""Process all available data in a stream with exactly-once semantics.

A *subscription* is a checkpoint directory on shared storage where Spark tracks a job's progress.
On restart, Spark replays the unfinished micro-batch with the same rows. The replay also gets the
same commit ID, so tables skip any write that they have already committed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from emberwatch.sources.feed import StreamSource

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def process_available_batches(
    source: StreamSource, subscription: str, handler: Callable[[DataFrame, str], int]
) -> int:
    """Call ``handler(df, commit_id)`` on all available data and return the sum of its results."""
    row_counts = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the query ID keeps commit IDs unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        for chunk_index, chunk_df in enumerate(source.portions(batch_df)):
            row_counts.append(
                handler(chunk_df, f"{query_id}-{batch_id:08d}-{chunk_index}")
            )

    writer = source.arrivals.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=subscription)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sum(row_counts)
