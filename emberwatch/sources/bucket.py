"""Access to the landing bucket for survey CSV files.

A bucket exposes an object listing and the lines of each object. It is backed by either a
directory on any Spark-accessible storage, or two tables ingested from such a directory.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.errors import MissingInputError
from emberwatch.functions.csv_text import header_names
from emberwatch.functions.times import to_utc_ntz
from emberwatch.operators.frames import (
    create_local_df,
    repartition_small_scan,
    repartition_filtered_scan,
)
from emberwatch.schemas import BIGINT, STRING, SURVEY_LINES, build_schema
from emberwatch.sources.files import ListedFile, Location
from emberwatch.sources.lake import Lake
from emberwatch.sources.line_files import read_each_file


class CsvObject(NamedTuple):
    """A CSV object's name, header columns (empty if unreadable) and data lines."""

    name: str
    header: list[str | None]
    lines: DataFrame


class CsvObjects(NamedTuple):
    """An object listing with each ``header_line``, and data lines that join on ``object_id``."""

    objects: DataFrame
    lines: DataFrame


class Bucket(ABC):
    """Base class for looking up CSV objects by name or modification time."""

    def named(self, object_name: str) -> CsvObject:
        """Return the object with exactly this name."""
        if (csv_object := self._named(object_name)) is None:
            raise MissingInputError(f"the bucket has no object named {object_name!r}")
        return csv_object

    def newest(self, prefix: str = "") -> CsvObject:
        """Return the most recently modified CSV under ``prefix``; on a tie, the first by name."""
        if (csv_object := self._newest(prefix)) is None:
            raise MissingInputError(f"the bucket has no CSV object under {prefix!r}")
        return csv_object

    @abstractmethod
    def csv_objects(self) -> CsvObjects:
        """Return all objects whose name ends in ``.csv`` (case-insensitive)."""

    @abstractmethod
    def _named(self, object_name: str) -> CsvObject | None:
        """Look up the object for ``named``, returning None if there is no match."""

    @abstractmethod
    def _newest(self, prefix: str) -> CsvObject | None:
        """Look up the object for ``newest``, returning None if there is no match."""


class FileSystemBucket(Bucket):
    """A bucket backed by a path such as ``s3a://surveys``, including hidden and empty files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Location(spark, folder)

    def csv_objects(self) -> CsvObjects:
        return self._read(self._csv_files())

    def _named(self, object_name: str) -> CsvObject | None:
        file = self._folder.child(object_name)
        return self._open(next(file.files())) if file.is_file() else None

    def _newest(self, prefix: str) -> CsvObject | None:
        files = self._csv_files(prefix)
        return (
            self._open(min(files, key=lambda f: (-f.modified, f.path)))
            if files
            else None
        )

    def _csv_files(self, prefix: str = "") -> list[ListedFile]:
        if not self._folder.exists():
            raise MissingInputError(f"there is no bucket at {self._folder.path}")
        prefix_dir = self._folder.child(prefix.rpartition("/")[0])
        return [
            file
            for file in (prefix_dir.files() if prefix_dir.exists() else [])
            if self._name(file).startswith(prefix)
            and file.path.lower().endswith(".csv")
        ]

    def _name(self, file: ListedFile) -> str:
        return file.path.removeprefix(self._folder.path.rstrip("/") + "/")

    def _open(self, file: ListedFile) -> CsvObject:
        objects_df, lines_df = self._read([file])
        (header,) = objects_df.select(header_names(F.col("header_line"))).first()
        return CsvObject(self._name(file), header or [], lines_df)

    def _read(self, files: Sequence[ListedFile]) -> CsvObjects:
        uris, lines_df = read_each_file(self._spark, [file.path for file in files])
        entries = [
            (uri, self._name(f), f.modified) for uri, f in zip(uris, files, strict=True)
        ]
        schema = build_schema(read_as=STRING, object_name=STRING, modified=BIGINT)
        listing_df = create_local_df(self._spark, entries, schema).select(
            F.xxhash64("read_as").alias("object_id"),
            "object_name",
            to_utc_ntz(F.timestamp_millis("modified")).alias("last_modified"),
        )
        lines_df = lines_df.toDF(*SURVEY_LINES.names)
        headers_df = lines_df.filter("line_no = 1").selectExpr(
            "object_id", "line_text as header_line"
        )
        return CsvObjects(
            listing_df.join(headers_df, "object_id", "left"),
            lines_df.filter("line_no > 1"),
        )


class TableBackedBucket(Bucket):
    """A bucket backed by the lake tables ``bucket_objects`` and ``survey_lines``."""

    def __init__(self, lake: Lake) -> None:
        self._objects = lake.read("bucket_objects")
        self._lines = lake.read("survey_lines")

    def csv_objects(self) -> CsvObjects:
        lines_df = repartition_small_scan(self._lines, "object_id", "line_no")
        return CsvObjects(self._objects.filter(_is_csv()), lines_df)

    def _named(self, object_name: str) -> CsvObject | None:
        return self._newest_where(F.col("object_name") == object_name)

    def _newest(self, prefix: str) -> CsvObject | None:
        return self._newest_where(_is_csv() & F.col("object_name").startswith(prefix))

    def _newest_where(self, condition: Column) -> CsvObject | None:
        objects_df = self._objects.withColumn(
            "header", header_names(F.col("header_line"))
        )
        newest_first = [F.desc("last_modified"), "object_name", "object_id"]
        if (row := objects_df.filter(condition).orderBy(*newest_first).first()) is None:
            return None
        lines_df = self._lines.filter(F.col("object_id") == row.object_id)
        return CsvObject(
            row.object_name,
            row.header or [],
            repartition_filtered_scan(lines_df, "line_no"),
        )


def _is_csv() -> Column:
    return F.col("object_name").rlike(r"(?i)\.csv\z")
