"""Batch pipelines that load survey files through to the gold table.

Every stage writes atomically and inserts only new keys, so a pipeline that fails at any point can
simply be rerun.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.jobs.bronze import SURVEY_OBJECT, BronzeLoadResult, load_object
from emberwatch.jobs.gold import load_gold
from emberwatch.jobs.silver import SilverLoadResult, load_silver_incremental
from emberwatch.operators.conform import conform
from emberwatch.operators.csv_lines import read_by_header, read_with_header
from emberwatch.operators.keyed import first_per_key
from emberwatch.schemas import EMPLOYEE_ID, SILVER, SILVER_NAMES
from emberwatch.session import checkpoint, run_concurrently
from emberwatch.sources.bucket import Bucket
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import Table

_LINE_KEY = ["object_name", "line_no"]


@dataclass(frozen=True)
class MedallionResult:
    """Row counts for each stage."""

    bronze: BronzeLoadResult
    silver: SilverLoadResult
    gold_rows: int


@dataclass(frozen=True)
class BackfillResult:
    """Number of rows a backfill inserted into each table."""

    quarantined_lines: int
    silver_rows: int
    gold_rows: int


@dataclass(frozen=True)
class SurveyLoadResult:
    """Counts of existing silver rows adopted and of rows inserted by each stage."""

    adopted_rows: int
    bronze: BronzeLoadResult
    rejected_lines: int
    silver_rows: int
    gold_rows: int


def run_medallion(
    bucket: Bucket,
    lake: Lake,
    object_name: str = SURVEY_OBJECT,
    prefix: str | None = None,
) -> MedallionResult:
    """Load a survey file into the lake's bronze table, bronze into silver, and silver into gold.

    If ``prefix`` is given, the latest CSV under it is loaded instead of the named file. A new
    bronze table stores all survey fields as strings, so values reach silver without losing
    precision or formatting, and a bad value in a later file rejects only its row, not the file.
    """
    source = bucket.named(object_name) if prefix is None else bucket.newest(prefix)
    bronze = lake.table("bronze_employees")
    silver = lake.table("silver_employees")
    return MedallionResult(
        load_object(source, bronze, lake.table("malformed_lines"), as_text=True),
        load_silver_incremental(bronze, silver, lake.table("rejected_rows")),
        load_gold(silver, lake.table("gold_employees")),
    )


def load_newest_survey(
    bucket: Bucket, prefix: str, lake: Lake, silver: Table, gold: Table
) -> SurveyLoadResult:
    """Load the latest CSV under the prefix through to gold, adopting silver if written externally.

    Raw rows go to the lake's ``bronze_employees`` with inferred types, and invalid lines are
    quarantined in ``malformed_lines`` and ``refused_lines``. Silver is loaded from the raw text,
    since type inference may round a long ID or reformat a numeric string. Tables that declare
    ``object_name`` and ``line_no`` get each row's source lineage in those columns.
    """
    source = bucket.newest(prefix)
    silver = silver.with_default_schema(SILVER)
    adopted_rows = silver.adopt([EMPLOYEE_ID])
    bronze_result = load_object(
        source, lake.table("bronze_employees"), lake.table("malformed_lines")
    )
    raw_df = read_with_header(source.header, source.lines, SILVER_NAMES).filter(
        "well_formed"
    )
    raw_df = raw_df.withColumn("object_name", F.lit(source.name))
    counts = _insert_lines(raw_df, _LINE_KEY, silver, lake.table("refused_lines"))
    return SurveyLoadResult(
        adopted_rows, bronze_result, *counts, load_gold(silver, gold)
    )


def backfill(
    bucket: Bucket, silver: Table, gold: Table, quarantine: Table
) -> BackfillResult:
    """Backfill silver and gold from all CSV objects, as if loaded sequentially, oldest first.

    Each object is parsed with its own header, so they need not share a bronze schema. Malformed
    and rejected lines go to ``quarantine``. Tables that declare ``object_id`` and ``line_no`` get
    each row's source lineage in those columns.
    """
    object_order = ["last_modified", "object_name"]
    silver = silver.with_default_schema(SILVER)
    raw_df = read_by_header(*bucket.csv_objects(), SILVER_NAMES, carried=object_order)
    counts = _insert_lines(
        raw_df, [*object_order, "line_no", "object_id"], silver, quarantine
    )
    return BackfillResult(*counts, load_gold(silver, gold))


def _insert_lines(
    raw_df: DataFrame, order_by: Sequence[str], silver: Table, quarantine: Table
) -> list[int]:
    """Quarantine invalid lines, insert each new employee's first record and return both counts."""
    parsed_df = conform(raw_df)
    # Checkpoint because parsing dominates the cost and feeds both the accepted and rejected rows.
    records_df = checkpoint(
        parsed_df.withColumn(
            "line_text", F.when(~parsed_df.accepted, parsed_df.line_text)
        )
    )
    deduped_df = first_per_key(records_df.filter("accepted"), [EMPLOYEE_ID], order_by)
    reason = (
        F.when(F.col("well_formed"), "rejected").otherwise("malformed").alias("reason")
    )
    rejected_df = records_df.filter("not accepted").select(
        *_LINE_KEY, "object_id", reason, "line_text"
    )
    return run_concurrently(
        silver.spark,
        lambda: quarantine.insert_absent(rejected_df, [*_LINE_KEY, "line_text"]),
        lambda: silver.insert_absent(
            deduped_df.select(*silver.schema.names), [EMPLOYEE_ID]
        ),
    )
