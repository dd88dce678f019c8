"""Deduplicate messages across batches, with no time limit on redeliveries."""

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import search_sorted_right
from emberwatch.operators.records import deduplicate_messages
from emberwatch.sources.table import Table
from emberwatch.streaming.rollup import MAX_UNCOMPACTED_BATCHES

IDS_PER_BUCKET = 50_000_000


@dataclass(frozen=True)
class DeduplicationStore:
    """Deduplication state: one narrow row per message in ``recent``, and older IDs in ``buckets``.

    ``recent`` is compacted every few batches. Once it reaches ``ids_per_bucket`` rows, its IDs are
    archived to a bucket named after their range. IDs increase along the topic, so a batch is checked
    against ``recent`` and only those buckets whose range contains one of its IDs.
    """

    recent: Table
    buckets: Table
    ids_per_bucket: int = IDS_PER_BUCKET

    def first_deliveries(
        self, df: DataFrame, batch_df: DataFrame, commit_id: str
    ) -> DataFrame:
        """Record and return one row per previously unseen message, with the schema of ``recent``.

        ``df`` must be derived from ``batch_df``, whose IDs are used to prune buckets.
        """
        if not self.recent.has_commit(commit_id):
            columns = [
                name for name in self.recent.schema.names if name != "message_id"
            ]
            new_df = deduplicate_messages(df, *columns)
            if self.recent.exists():
                self._fold(commit_id)
                new_df = new_df.join(
                    self._seen_near(batch_df), "message_id", "left_anti"
                )
            self.recent.append(new_df, commit_id)
        return self.recent.read_commits(commit_id)

    def _fold(self, commit_id: str) -> None:
        recent_df = self.recent.read()
        id_col = F.col("message_id")
        id_count, min_id, max_id = recent_df.agg(
            F.count(id_col), F.min(id_col), F.max(id_col)
        ).first()
        if id_count >= self.ids_per_bucket:
            self.buckets.append(
                recent_df.select(id_col), f"{commit_id}_{min_id}_{max_id}"
            )
            self.recent.replace(recent_df.limit(0))
        elif len(self.recent.commits()) >= MAX_UNCOMPACTED_BATCHES:
            self.recent.replace(recent_df)

    def _seen_near(self, batch_df: DataFrame) -> DataFrame:
        seen_df = self.recent.read().select("message_id")
        bucket_ranges = {
            name: [*map(int, name.rsplit("_", 2)[1:])]
            for name in self.buckets.commits()
        }
        if not bucket_ranges:
            return seen_df
        # IDs between adjacent boundaries fall in the same buckets, so only the minimum is needed.
        boundaries = sorted(
            {bound for low, high in bucket_ranges.values() for bound in (low, high)}
        )
        interval_index = search_sorted_right(boundaries, F.col("message_id"))
        min_ids_df = batch_df.groupBy(interval_index).agg(
            F.min("message_id").alias("message_id")
        )
        min_ids = sorted(row.message_id for row in min_ids_df.collect())
        matching_buckets = [
            name
            for name, (low, high) in bucket_ranges.items()
            if bisect_left(min_ids, low) < bisect_left(min_ids, high + 1)
        ]
        return (
            seen_df.union(self.buckets.read_commits(*matching_buckets))
            if matching_buckets
            else seen_df
        )
