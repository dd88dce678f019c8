"""Deduplication and top-N selection per key. Each task prunes skewed keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the ``order_by`` columns."""
    return top_n_per_key(df, keys, [F.asc(name) for name in order_by], 1).drop("rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the ``order_by`` columns."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1).drop("rank")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, with a 1-based ``rank`` column.

    Spark applies a limit on ``row_number`` both before and after the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default). Each window partition
    therefore receives at most ``n`` rows from each task, regardless of key skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)
