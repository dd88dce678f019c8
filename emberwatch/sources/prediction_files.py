"""Read and write prediction files, the CSV output of a scoring run.

A prediction file is named ``predictions_<epoch seconds>.csv``. Spark writes it as a directory of
part files; a single file of that name from another tool is also supported. Jobs read the files as
``PREDICTION_LINES`` rows, from a directory or from a table ingested from one. A row is identified
by its file, part and line number within that part, regardless of which other parts are read.
"""

from abc import ABC, abstractmethod
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.functions.times import timestamp_ntz_literal, utc_now
from emberwatch.functions.values import column_named, parse_number, parse_truncated
from emberwatch.operators.frames import create_local_df, named
from emberwatch.schemas import EMPLOYEE_ID, PREDICTION_FILE, STRING, build_schema
from emberwatch.sources.feed import StreamSource
from emberwatch.sources.files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    FILES_PER_BATCH,
    Location,
    escape_glob,
)
from emberwatch.sources.line_files import ORIGIN_COLUMNS, with_line_no, with_origin
from emberwatch.sources.table import Table

_PREFIX, _SUFFIX = "predictions_", ".csv"
_PATTERN = f"{_PREFIX}*{_SUFFIX}"


class PredictionFiles(ABC):
    """Base class for sources of prediction files."""

    @abstractmethod
    def latest(self) -> DataFrame | None:
        """Return the rows of the file whose name sorts last, or None if there are no files."""

    @abstractmethod
    def stream(self, batch_size: int | None = None) -> StreamSource:
        """Stream the rows of all files as they arrive."""


class PredictionFolder(PredictionFiles):
    """Prediction files stored directly under a directory.

    ``latest`` takes its columns from the file's header; ``stream`` expects ``PREDICTION_FILE``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._location = Location(spark, folder)

    def write(
        self, predictions_df: DataFrame, timestamp: datetime, commit_id: str
    ) -> str:
        """Write a file named for the UTC timestamp, or the next unused second, and return its path.

        Idempotent per ``commit_id``: a retry returns the file already published. On storage without
        atomic directory renames, it first moves in any part files left by an interrupted write.
        """
        marker = f"_commit-{commit_id}"
        if existing_marker := self._location.last_match(f"{_PATTERN}/{marker}_*"):
            path, _, staging_name = existing_marker.rpartition(f"/{marker}")
            staging = self._location.child(staging_name)
            target = Location(self._spark, path)
            for part in set(staging.names("part-*")) - set(target.names("part-*")):
                staging.child(part).move_to(target.child(part))
            return path
        epoch_seconds = int(timestamp.replace(tzinfo=UTC).timestamp())
        while (target := self._file(epoch_seconds)).exists():
            epoch_seconds += 1
        with target.staged() as staging_dir:
            predictions_df.to(PREDICTION_FILE).write.options(**CSV_WRITE_OPTIONS).csv(
                staging_dir
            )
            Location(
                self._spark, f"{staging_dir}/{marker}{staging_dir.rpartition('/')[2]}"
            ).write_marker()
        return target.path

    def latest(self) -> DataFrame | None:
        path = self._location.last_match(_PATTERN)
        if path is None:
            return None
        raw_df = self._spark.read.options(**CSV_READ_OPTIONS).csv(escape_glob(path))
        return (
            _parse_prediction_rows(with_origin(raw_df), raw_df.columns)
            if raw_df.columns
            else None
        )

    def stream(self, batch_size: int | None = None) -> StreamSource:
        options = CSV_READ_OPTIONS | {
            "maxFilesPerTrigger": batch_size or FILES_PER_BATCH
        }
        string_schema = build_schema(**dict.fromkeys(PREDICTION_FILE.names, STRING))
        pattern = f"{escape_glob(self._location.path)}/{_PATTERN}"
        raw_df = with_origin(
            self._spark.readStream.load(pattern, "csv", string_schema, **options)
        )
        return StreamSource(
            raw_df,
            lambda batch_df: [_parse_prediction_rows(batch_df, PREDICTION_FILE.names)],
        )

    def _file(self, epoch_seconds: int) -> Location:
        return self._location.child(f"{_PREFIX}{epoch_seconds}{_SUFFIX}")


class TableBackedPredictionFiles(PredictionFiles):
    """Prediction files ingested into a table. Rows from unrelated files are filtered out."""

    def __init__(self, table: Table) -> None:
        self._table = table

    def latest(self) -> DataFrame | None:
        lines_df = self._lines(self._table.read())
        (latest_name,) = lines_df.agg(F.max("file_name")).first()
        return (
            None
            if latest_name is None
            else lines_df.filter(F.col("file_name") == latest_name)
        )

    def stream(self, batch_size: int | None = None) -> StreamSource:
        source = self._table.stream(batch_size)
        return StreamSource(
            source.arrivals,
            lambda batch_df: map(self._lines, source.portions(batch_df)),
        )

    @staticmethod
    def _lines(df: DataFrame) -> DataFrame:
        return df.filter(is_prediction_file()).withColumn("file_part", F.lit(""))


def read_prediction_file(spark: SparkSession, path: str | None) -> DataFrame:
    """Read all columns of a file written by this library; return no rows if ``path`` is None."""
    if path is None:
        return create_local_df(spark, [], PREDICTION_FILE)
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        escape_glob(path), PREDICTION_FILE
    )


def is_prediction_file() -> Column:
    """Check whether ``file_name`` matches the prediction file pattern (case-sensitive)."""
    return F.col("file_name").startswith(_PREFIX) & F.col("file_name").endswith(_SUFFIX)


def _parse_prediction_rows(raw_df: DataFrame, header: list[str]) -> DataFrame:
    """Cast the string columns. If absent, features default to the row as JSON and times to now."""

    def col_or_default(name: str, default: Column | None = None) -> Column:
        return F.col(name) if name in header else F.lit(default).cast("string")

    row_json = F.to_json(F.struct(*map(column_named, header)))
    path_regex = rf".*/({_PREFIX}[^/]*\{_SUFFIX})(?:/|\z)(.*)"
    columns = {
        "file_name": F.regexp_extract("file_path", path_regex, 1),
        "file_part": F.regexp_extract("file_path", path_regex, 2),
        EMPLOYEE_ID: parse_truncated(col_or_default(EMPLOYEE_ID)),
        "prediction": parse_number(col_or_default("prediction")),
        "probability": parse_number(col_or_default("probability")),
        "raw_features": col_or_default(
            "raw_features", col_or_default("_raw_features", row_json)
        ),
        "predicted_at": col_or_default(
            "predicted_at", timestamp_ntz_literal(utc_now())
        ).try_cast("timestamp_ntz"),
    }
    return with_line_no(raw_df.select(*named(columns), *ORIGIN_COLUMNS)).select(
        "line_no", *columns
    )
