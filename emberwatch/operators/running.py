"""Running totals within groups of any size.

A window partitioned by group sorts the whole group in one task. To avoid that, each group is split
into ordered chunks: a window runs within each chunk, and only the per-chunk totals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.operators.frames import sum_aggregates
from emberwatch.session import checkpoint

CHUNK_COLUMN = "_chunk"


def with_range_chunks(
    df: DataFrame, by: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into even chunks and add the partition ID as ``CHUNK_COLUMN``.

    Within a group, the ID increases with ``order_cols``. Range boundaries are sampled and may
    differ each time a plan runs, so the result is checkpointed.
    """
    partitioned = df.repartitionByRange(*by, *order_cols)
    return checkpoint(partitioned.withColumn(CHUNK_COLUMN, F.spark_partition_id()))


def repartition_by_chunk(df: DataFrame, stored_chunks: DataFrame) -> DataFrame:
    """Put each chunk in its own partition before a window, avoiding skew from hash collisions."""
    return df.repartitionById(
        max(stored_chunks.rdd.getNumPartitions(), 1), CHUNK_COLUMN
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add three columns per value column, computed per group in ascending ``order_cols`` order.

    ``<name>_before`` is the sum over all preceding rows, ``<name>_total`` is the group total, and
    ``<name>_previous`` is the previous row's value, or null for the first row.
    ``order_cols`` must be unique within a group, and values must not be null.

    Pass a ``chunk`` expression to save a shuffle; it must increase with the sort order and produce
    chunks of bounded size. The result keeps ``CHUNK_COLUMN``, which subsequent calls reuse.
    """
    if chunk is not None:
        df = df.withColumn(CHUNK_COLUMN, chunk)
    chunked = (
        checkpoint(df)
        if CHUNK_COLUMN in df.columns
        else with_range_chunks(df, by, order_cols)
    )
    # Prepend an offset row with the preceding chunks' totals to each chunk to avoid a join.
    with_offsets = chunked.withColumn("_is_row", F.lit(True)).unionByName(
        _chunk_offset_rows(chunked, by, order_cols, value_cols),
        allowMissingColumns=True,
    )
    if chunk is None:
        with_offsets = repartition_by_chunk(with_offsets, chunked)
    ordered_window = Window.partitionBy(*by, CHUNK_COLUMN).orderBy(
        "_is_row", *order_cols
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in value_cols:
        before = f"{name}_before"
        total = f"{name}_total"
        previous = f"{name}_previous"
        totals[before] = F.sum(F.coalesce(name, before)).over(running_window) - F.col(
            name
        )
        totals[total] = F.first(total).over(running_window)
        totals[previous] = F.lag(F.coalesce(name, previous)).over(ordered_window)
    return with_offsets.withColumns(totals).filter("_is_row").drop("_is_row")


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group, ordered by ``order_cols``."""
    counted = running_totals(
        df.withColumn("_one", F.lit(1)), by, order_cols, ["_one"], chunk
    )
    return counted.select(*df.columns, F.col("_one_before").alias("position"))


def _chunk_offset_rows(
    chunked: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    last_values = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_last")
    chunk_totals = chunked.groupBy(*by, CHUNK_COLUMN).agg(
        *sum_aggregates(value_cols), last_values
    )
    ordered_window = Window.partitionBy(*by).orderBy(CHUNK_COLUMN)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = []
    for name in value_cols:
        offset_cols += [
            (F.sum(name).over(ordered_window) - F.col(name)).alias(f"{name}_before"),
            F.sum(name).over(full_window).alias(f"{name}_total"),
            F.lag(f"_last.{name}").over(ordered_window).alias(f"{name}_previous"),
        ]
    return chunk_totals.select(
        *by, CHUNK_COLUMN, F.lit(False).alias("_is_row"), *offset_cols
    )
