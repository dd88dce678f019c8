"""Streaming aggregates maintained incrementally in a table.

Late data is always accepted, so no watermark could evict anything from Spark's state store.
State is kept in the output table instead, so executors do not have to hold it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from emberwatch.operators.frames import named
from emberwatch.sources.table import Table

MAX_UNCOMPACTED_BATCHES = 16


@dataclass(frozen=True)
class Rollup:
    """Incremental aggregation by key, for mergeable aggregates such as sum or max.

    Each batch appends partial aggregates for its own keys, which are merged on read. The table is
    periodically compacted to one row per key, which bounds both read and write costs.
    """

    table: Table
    keys: Sequence[str]
    aggregates: Mapping[str, Column]
    max_unfolded: int = MAX_UNCOMPACTED_BATCHES

    def add(self, df: DataFrame, commit_id: str) -> int:
        """Add a batch with the key and aggregate columns, and return the number of rows written."""
        if self.table.has_commit(commit_id):
            return 0
        df = df.select(*self.keys, *self.aggregates)
        if len(self.table.commits()) < self.max_unfolded:
            return self.table.append(self._combined(df), commit_id)
        return self.table.replace(
            self._combined(self.table.read().unionByName(df)), commit_id
        )

    def read(self) -> DataFrame:
        """Return the aggregates over all committed batches, one row per key."""
        stored_df = self.table.read()
        return self._combined(stored_df) if len(self.table.commits()) > 1 else stored_df

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*named(self.aggregates))
