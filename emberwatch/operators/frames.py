"""Small DataFrame helpers, including conversions between Python values and Spark rows."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.errors import TooLargeError


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, raising rather than truncating if it exceeds ``max_rows``."""
    collected = df.take(max_rows + 1)
    if len(collected) > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return collected


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan before expensive parsing if it would leave at least half the cores idle.

    A scan that already has enough splits, as any large table does, is returned unchanged.
    """
    return _repartition_if_few_splits(df, df.rdd.getNumPartitions(), keys)


def repartition_filtered_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_small_scan``, for a filtered scan that may have few non-empty splits."""
    num_splits = df.select(F.spark_partition_id()).distinct().count()
    return _repartition_if_few_splits(df, num_splits, keys)


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Catalyst inlines an ordinary column's expression into every filter that references it, which
    would parse the same text again for each filter. A generator acts as an optimizer barrier.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expr.alias(name) for name, expr in columns.items()]


def stack(entries: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator that expands each row to one row per entry, with its keys as columns."""
    return F.inline(F.array(*(F.struct(*named(entry)) for entry in entries)))


def summarize(df: DataFrame, entries: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute every entry's aggregates in a single pass and return one row per entry."""
    summary_rows = F.array(*(F.struct(*named(entry)) for entry in entries))
    return df.agg(summary_rows.alias("lines")).select(F.inline("lines"))


def sum_aggregates(names: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, keeping the column's name."""
    return [F.sum(name).alias(name) for name in names]


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Build a ``count_if`` aggregate for each condition, aliased with its key."""
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _repartition_if_few_splits(
    df: DataFrame, num_splits: int, keys: Sequence[str]
) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, *keys) if 2 * num_splits <= num_cores else df
