"""Deterministic range partitioning with precomputed boundaries.

Spark's range partitioner resamples every time a plan runs. With fixed boundaries a row's range
depends only on its key, so per-range statistics stay valid when lost partitions are recomputed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import search_sorted_right
from emberwatch.llm.corpus import get_shuffle_partitions

_SAMPLES_PER_RANGE = 500
_MAX_SAMPLES = 2_000_000


@dataclass(frozen=True)
class Ranges:
    """Contiguous, zero-indexed ranges of a bigint key. Each edge is an inclusive lower bound."""

    edges: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Ranges":
        """Build up to one range per shuffle partition, balanced using a bounded key sample."""
        num_partitions = get_shuffle_partitions(df)
        step = 1 + df.count() // min(_SAMPLES_PER_RANGE * num_partitions, _MAX_SAMPLES)
        sample = df.select(key).dropna().filter(F.xxhash64(key) % step == 0).distinct()
        keys = sample.toArrow()[key].sort().to_numpy()
        edge_indices = {
            i * len(keys) // num_partitions for i in range(num_partitions)
        } - {0}
        return cls([int(keys[index]) for index in sorted(edge_indices)])

    def __len__(self) -> int:
        return len(self.edges) + 1

    def number(self, key: str) -> Column:
        """Return the index of the range containing the key. Null keys map to range 0."""
        return search_sorted_right(self.edges, F.col(key))
