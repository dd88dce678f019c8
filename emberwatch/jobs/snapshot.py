"""CSV snapshots of the silver table, used to pin the data that a model is trained on.

Files are stored in ``<folder>/current``, where any CSV reader sees each row exactly once. Earlier
snapshots are retained in underscore-prefixed sibling folders, which readers ignore.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberwatch.model.features import SOURCE_COLUMNS
from emberwatch.operators.conform import cast_to_schema
from emberwatch.schemas import EMPLOYEE_ID, SILVER
from emberwatch.session import checkpoint
from emberwatch.sources.files import Location
from emberwatch.sources.table import CsvTable, Table

_COMPLETION_MARKER = "_complete"
# Spark error classes that indicate a bad file rather than a cluster failure.
_READ_ERROR_CLASSES = (
    "FAILED_READ_FILE",
    "MALFORMED_RECORD_IN_PARSING",
    "UNABLE_TO_INFER_SCHEMA",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """The path of the CSV folder and the number of rows exported."""

    path: str
    saved_rows: int


class TrainingSource(NamedTuple):
    """Employee rows with the columns available in the source, and the name of that source type."""

    employees: DataFrame
    name: str


def export_snapshot(silver: Table, folder: str) -> Snapshot:
    """Replace the snapshot with a full export of silver, unless silver is missing or empty."""
    current = _current_location(silver.spark, folder)
    if silver.is_empty():
        return Snapshot(current.path, 0)
    with current.staged(superseding=True) as staging:
        saved_rows = CsvTable.write_plain(silver.read().to(SILVER), staging)
    current.child(_COMPLETION_MARKER).write_marker()
    return Snapshot(current.path, saved_rows)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshot with the silver schema. All exported values round-trip exactly."""
    return CsvTable(spark, _current_location(spark, folder).path, SILVER).read()


def load_training_source(folder: str | None, silver: Table) -> TrainingSource:
    """Load training data from the snapshot, falling back to silver if it cannot be read.

    Snapshot columns are resolved by header, so a manually created CSV file or folder also works.
    """
    employees = None if folder is None else _try_read_snapshot(silver.spark, folder)
    if employees is not None:
        return TrainingSource(employees, "snapshot")
    return TrainingSource(silver.with_default_schema(SILVER).read_as_stored(), "silver")


def _try_read_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    current = _current_location(spark, folder)
    snapshot = CsvTable(spark, current.path if current.exists() else folder)
    if not snapshot.exists() or (
        current.exists() and not current.child(_COMPLETION_MARKER).exists()
    ):
        _log.warning("there is no complete snapshot in %s", folder)
        return None
    try:
        raw_df = snapshot.read()
        return checkpoint(_select_training_columns(raw_df)) if raw_df.columns else None
    except (PySparkException, Py4JJavaError) as exc:
        if not any(error_class in str(exc) for error_class in _READ_ERROR_CLASSES):
            raise
        _log.warning("the snapshot in %s cannot be read: %s", folder, exc)
        return None


def _select_training_columns(raw_df: DataFrame) -> DataFrame:
    columns = [
        name for name in (EMPLOYEE_ID, *SOURCE_COLUMNS) if name in raw_df.columns
    ]
    schema = StructType([field for field in SILVER if field.name in raw_df.columns])
    return cast_to_schema(raw_df, schema).select(*columns)


def _current_location(spark: SparkSession, folder: str) -> Location:
    return Location(spark, f"{folder}/current")
