"""File readers that add line numbers, which Spark's built-in readers do not provide."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwatch.errors import MissingInputError
from emberwatch.operators.frames import create_local_df
from emberwatch.operators.joins import lookup_join
from emberwatch.schemas import BIGINT, STRING, build_schema
from emberwatch.session import checkpoint
from emberwatch.sources.files import Location, escape_glob
from emberwatch.sources.table import TextTable

ORIGIN_COLUMNS = ["file_path", "file_block_start"]

_LINES_SCHEMA = build_schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING)


def with_origin(df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each row of a file scan or stream."""
    return df.select("*", *(f"_metadata.{name}" for name in ORIGIN_COLUMNS))


def with_line_no(df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` per file. ``df`` must come directly from ``with_origin``.

    Each task numbers the rows of its own split, then a per-split offset is joined in and added.
    The data rows are neither sorted nor shuffled, regardless of file size.
    """
    indexed_df = checkpoint(df.withColumn("line_no", F.monotonically_increasing_id()))
    splits_df = indexed_df.groupBy(*ORIGIN_COLUMNS).agg(
        F.max("line_no").alias("_last"), F.count("*").alias("_rows")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = checkpoint(
        splits_df.select(
            *ORIGIN_COLUMNS, (running_count - F.col("_last")).alias("_shift")
        )
    )
    joined_df = lookup_join(indexed_df, offsets_df, ORIGIN_COLUMNS)
    return joined_df.withColumn("line_no", F.col("line_no") + F.col("_shift")).drop(
        "_shift"
    )


def to_text_lines(text_df: DataFrame) -> DataFrame:
    """Convert a text scan with origin columns to ``file_id``, ``line_no`` and ``line_text``."""
    return with_line_no(text_df).select(
        F.xxhash64("file_path").alias("file_id"),
        "line_no",
        F.col("value").alias("line_text"),
    )


def open_text_table(spark: SparkSession, path: str) -> TextTable:
    """Open a UTF-8 file or a directory of them as a table. The path must exist but may be empty."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"there is no file or folder at {path}")
    return TextTable(spark, path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory recursively, into the ``to_text_lines`` format."""
    table = open_text_table(spark, path)
    return (
        to_text_lines(table.read(*ORIGIN_COLUMNS))
        if table.exists()
        else create_local_df(spark, [], _LINES_SCHEMA)
    )


def read_each_file(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the URIs read, which hash to ``file_id``, and the files' ``to_text_lines`` rows.

    Spark skips files whose names start with a dot or an underscore. For this read only, such
    files are mounted under non-hidden names in a Hadoop ViewFs. No data is copied.
    """
    if not paths:
        return [], create_local_df(spark, [], _LINES_SCHEMA)
    mount_table = f"files{uuid.uuid4().hex}"
    mounts = {}
    uris = []
    patterns = []
    for i, path in enumerate(paths):
        uri = Location(spark, path).uri
        pattern = escape_glob(path)
        if path.rpartition("/")[2].startswith(("_", ".")):
            mounts[f"fs.viewfs.mounttable.{mount_table}.link./{i}"] = uri
            uri = pattern = f"viewfs://{mount_table}/{i}"
        uris.append(uri)
        patterns.append(pattern)
    return uris, to_text_lines(with_origin(spark.read.options(**mounts).text(patterns)))
