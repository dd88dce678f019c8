"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from emberwatch.functions.values import array_literal
from emberwatch.operators.frames import create_local_df
from emberwatch.schemas import STRING, build_schema

BROADCAST_BYTES = 32 * 2**20
SKEWED_KEY_FRACTION = 0.005
# Spark scans a map linearly and prints it in every plan, so only a small map outperforms a join.
MAX_INLINE_ENTRIES = 512
MAX_INLINE_CHARACTERS = 100_000

_VALUE_BYTES = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    join_type: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` (inner or left) to a lookup ``table`` that has one row per key.

    The table is scanned first to estimate its size, so it should be cheap to read twice. A small
    table is broadcast. Otherwise skewed keys are salted across all shuffle partitions, and only the
    lookup rows for those keys, at most ``1 / SKEWED_KEY_FRACTION``, are replicated for each salt.
    """
    if estimate_size_bytes(table) <= broadcast_bytes:
        return rows.join(F.broadcast(table), list(keys), join_type)

    key_hash = F.xxhash64(*keys)
    skewed_hashes = (
        rows.select(key_hash.alias("key"))
        .stat.freqItems(["key"], SKEWED_KEY_FRACTION)
        .first()[0]
    )
    is_skewed = key_hash.isin(skewed_hashes)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.when(is_skewed, F.spark_partition_id() % num_salts).otherwise(0)
    )
    salt_values = F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    replicated_df = table.withColumn("_salt", F.explode(salt_values))
    return salted_df.join(
        replicated_df.hint("merge"), [*keys, "_salt"], join_type
    ).drop("_salt")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` to the given ``keys`` before a join, using a broadcast semi join.

    This avoids shuffling a large table for a small batch. If the keys are too large to broadcast,
    the table is returned unfiltered.
    """
    if estimate_size_bytes(keys) > BROADCAST_BYTES:
        return table
    return table.join(F.broadcast(keys), keys.columns, "left_semi")


def with_mapped_column(
    rows: DataFrame,
    name: str,
    text: Column,
    mapping: Mapping[str, object],
    value_type: DataType,
) -> DataFrame:
    """Add a column by looking up ``text`` in ``mapping``; null if there is no match."""
    if (
        len(mapping) <= MAX_INLINE_ENTRIES
        and len(str(mapping)) <= MAX_INLINE_CHARACTERS
    ):
        values = array_literal(mapping.values(), value_type.simpleString())
        map_literal = F.map_from_arrays(array_literal(mapping, "string"), values)
        return rows.withColumn(name, F.try_element_at(map_literal, text))
    schema = build_schema(_text=STRING, **{name: value_type})
    lookup_df = create_local_df(rows.sparkSession, mapping.items(), schema)
    return lookup_join(
        rows.withColumn("_text", text), lookup_df, ["_text"], "left"
    ).drop("_text")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from its actual values."""
    row_bytes = sum(
        (_variable_bytes(field) for field in rows.schema), F.lit(0).cast("bigint")
    )
    row_count, variable_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count * len(rows.columns) * _VALUE_BYTES + (variable_bytes or 0)


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return 0
