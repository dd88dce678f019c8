"""DataFrame helpers for text corpora, where shuffling the text should be kept to a minimum."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.operators.frames import repartition_filtered_scan
from emberwatch.operators.joins import lookup_join, estimate_size_bytes
from emberwatch.session import checkpoint, new_work_dir
from emberwatch.sources.files import escape_glob
from emberwatch.sources.lake import Lake

BROADCAST_BYTES = 16 * 2**20

_ROW_GROUP_BYTES = 8 * 2**20


def read_corpus(spark: SparkSession, folder: str, name: str, key: str) -> DataFrame:
    """Read a table, repartitioning by ``key`` if it has too few input splits to use all cores."""
    return repartition_filtered_scan(Lake(spark, folder).read(name), key)


def text_or_empty(name: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(name, F.lit(""))


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 hash."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def evaluate_once(value: str | Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a binary column once and apply ``func`` to it.

    Referencing the column directly inside a loop would copy the entire value each time.
    """
    return F.transform(F.array(value), func)[0]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize wide rows as Parquet in the shared work directory to allow column pruning."""
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is at most ``BROADCAST_BYTES``."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with unique keys. Broadcast it if small, else salt hot keys."""
    return lookup_join(rows, table, keys, how, BROADCAST_BYTES)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_docs``, preserving all columns."""
    # Wrap the id in a struct for a null-safe join: unlike plain nulls, null fields compare equal.
    key = F.struct("doc_id").alias("key")
    excluded_ids = checkpoint(
        excluded_docs.select(key, F.lit(True).alias("unwanted")).distinct()
    )
    flagged_df = broadcast_or_salted_join(
        docs.select(key, F.struct("*").alias("row")), excluded_ids, ["key"], "left"
    )
    return flagged_df.filter(F.col("unwanted").isNull()).select("row.*")
