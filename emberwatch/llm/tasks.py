"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberwatch.session import ship_package

BATCH_BYTES = 4 * 2**20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition.

    ``func`` yields the columns of zero or more output batches. Input batches are limited to
    ``BATCH_BYTES``, unless they consist of a single row.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_oversized_batch(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain all Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[..., Columns], schema: StructType | str
) -> DataFrame:
    """Map each batch to one output batch, passing its columns to ``func`` as Arrow arrays."""
    return map_partitions(
        df, lambda batches: (func(*b.columns) for b in batches), schema
    )


def derive_columns(
    df: DataFrame,
    keep: Sequence[str | Column],
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns ``func`` computes from ``inputs``."""
    projected = df.select(
        *keep, *(col.alias(f"_input{i}") for i, col in enumerate(inputs))
    )
    num_keep = len(keep)
    output_schema = StructType(
        projected.schema.fields[:num_keep] + StructType.fromDDL(schema).fields
    )
    return map_batches(
        projected,
        lambda *arrays: [*arrays[:num_keep], *func(*arrays[num_keep:])],
        output_schema,
    )


def list_array(sizes: Sequence[int], values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _split_oversized_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
        yield from _split_oversized_batch(batch[: len(batch) // 2])
        yield from _split_oversized_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
