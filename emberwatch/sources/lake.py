"""A data lake directory that stores the library's tables under their standard names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberwatch import schemas
from emberwatch.errors import MissingInputError
from emberwatch.operators.frames import repartition_small_scan
from emberwatch.session import new_work_dir
from emberwatch.sources.table import Table

# Tables that are not listed here, such as bronze, take their schema from the first write.
DECLARED_SCHEMAS = {
    "bucket_objects": schemas.BUCKET_OBJECTS,
    "survey_lines": schemas.SURVEY_LINES,
    "silver_employees": schemas.SILVER,
    "gold_employees": schemas.GOLD,
    "topic_messages": schemas.DELIVERIES,
    "undecodable_messages": schemas.DELIVERIES,
    "ingest_log": schemas.INGEST_LOG,
    "batch_lines": schemas.BATCH_LINES,
    "scorer_calls": schemas.SCORER_CALLS,
    "prediction_rows": schemas.PREDICTION_ROWS,
    "predictions": schemas.PREDICTIONS,
    "set_aside_predictions": schemas.PREDICTION_LINES,
    "holdout_scores": schemas.HOLDOUT_SCORES,
    "model_versions": schemas.MODEL_VERSIONS,
    "model_weights": schemas.MODEL_WEIGHTS,
    "training_runs": schemas.TRAINING_RUNS,
}

# Key columns of each raw text table.
_RAW_TEXT_KEYS = {
    "topic_messages": ("message_id",),
    "batch_lines": ("batch_id", "line_no"),
    "scorer_calls": ("call_id",),
}


@dataclass(frozen=True)
class Lake:
    """A collection of tables, each stored at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Lake":
        """Return a new, empty lake in the cluster's shared directory."""
        return cls(spark, new_work_dir(spark, prefix))

    def path(self, name: str) -> str:
        """Return a path in the lake for non-table data, such as an export directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        return Table(
            self.spark,
            self.path(f"{name}.parquet"),
            schema or DECLARED_SCHEMAS.get(name),
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``MissingInputError`` if it does not exist."""
        return self._existing(name).read()

    def read_as_stored(self, name: str) -> DataFrame:
        """Like ``read``, but use the schema of the stored files instead of the declared schema."""
        return self._existing(name).read_as_stored()

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a raw text table with enough partitions to use all cores."""
        return repartition_small_scan(self.read(name), *_RAW_TEXT_KEYS[name])

    def copy_from(self, source: "Lake", name: str) -> Table:
        """Copy the named table from ``source`` into this lake and return the copy."""
        return Table.of(source.read(name), self.table(name).path)

    def _existing(self, name: str) -> Table:
        table = self.table(name)
        if not table.exists():
            raise MissingInputError(f"there is no table at {table.path}")
        return table
