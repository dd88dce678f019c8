"""The conformed silver layer: one row per employee, with a fixed schema.

A bronze row is *accepted* if it has an id and all its values can be cast to the silver types. The
loads differ in how they deduplicate accepted rows and in how a rejected row affects the rest of
its load. All are idempotent. In addition to the silver columns, a target table may declare
lineage columns such as ``row_seq``; each load populates the ones it supports.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import any_of
from emberwatch.operators.conform import (
    answer_comparison_pairs,
    conform_bronze,
    join_stored_and_latest,
)
from emberwatch.operators.joins import lookup_join
from emberwatch.operators.keyed import first_per_key
from emberwatch.operators.running import running_totals
from emberwatch.schemas import EMPLOYEE_ID, SILVER
from emberwatch.session import checkpoint, run_concurrently
from emberwatch.sources.table import Table

_WATERMARK_PREFIX = "up-to-row-"


@dataclass(frozen=True)
class SilverLoadResult:
    """Counts of bronze rows read, rows newly quarantined and silver rows written by a load."""

    processed_rows: int = 0
    quarantined_rows: int = 0
    written_rows: int = 0


def load_silver(bronze: Table, silver: Table, quarantine: Table) -> SilverLoadResult:
    """Insert the first accepted row of each new employee, leaving existing silver rows unchanged.

    Rejected rows go to ``quarantine`` unmodified and do not block later rows with the same id.
    Does nothing if bronze is empty.
    """
    if bronze.is_empty():
        return SilverLoadResult()
    return insert_new_employees(bronze.read(), silver, quarantine)


def load_silver_incremental(
    bronze: Table, silver: Table, quarantine: Table
) -> SilverLoadResult:
    """Like ``load_silver``, but read only bronze rows past the last ``row_seq`` watermark."""
    if not bronze.exists():
        return SilverLoadResult()
    raw_df = bronze.read()
    if last_commit := silver.last_commit(f"{_WATERMARK_PREFIX}*"):
        raw_df = raw_df.filter(
            F.col("row_seq") > int(last_commit.removeprefix(_WATERMARK_PREFIX))
        )
    (watermark,) = raw_df.agg(F.max("row_seq")).first()
    if watermark is None:
        return SilverLoadResult()
    return insert_new_employees(
        raw_df, silver, quarantine, f"{_WATERMARK_PREFIX}{watermark:019d}"
    )


def insert_new_employees(
    raw_df: DataFrame, silver: Table, quarantine: Table, commit_id: str | None = None
) -> SilverLoadResult:
    """Like ``load_silver``, but load a DataFrame of bronze rows such as a streaming micro-batch."""
    silver = silver.with_default_schema(SILVER)
    conformed_df = _conform_with_raw(raw_df)
    counts = run_concurrently(
        silver.spark,
        raw_df.count,
        lambda: _quarantine_rejected(conformed_df, raw_df, quarantine),
    )
    # Write silver last, because its commit marks these rows as processed.
    deduped_df = first_per_key(
        conformed_df.filter("accepted"), [EMPLOYEE_ID], ["row_seq"]
    )
    written_count = silver.insert_absent(
        deduped_df.select(*silver.schema.names), [EMPLOYEE_ID], commit_id
    )
    return SilverLoadResult(*counts, written_count)


def load_silver_strict(bronze: Table, silver: Table) -> DataFrame:
    """Insert bronze loads in order, skipping any load that contains a rejected row.

    Returns each load's ``status``, ``rows_read``, ``bad_rows``, ``inserted_rows`` and the resulting
    ``silver_rows`` total. The result is equivalent to applying the loads sequentially, but all
    loads are processed together and committed in a single write.
    """
    silver = silver.with_default_schema(SILVER)
    existing_df = silver.read()
    conformed_df = conform_bronze(bronze.read())
    load_stats = conformed_df.groupBy("load_id").agg(
        F.min("row_seq").alias("load_start"),
        F.count("*").alias("rows_read"),
        F.count_if(~F.col("accepted")).alias("bad_rows"),
    )
    loads, existing_count = run_concurrently(
        silver.spark, lambda: checkpoint(load_stats), existing_df.count
    )

    valid_loads = loads.filter("bad_rows = 0").select("load_id", "load_start")
    valid_df = lookup_join(conformed_df, valid_loads, ["load_id"])
    deduped_df = first_per_key(valid_df, [EMPLOYEE_ID], ["load_start", "row_seq"])
    new_df = checkpoint(
        deduped_df.join(existing_df.select(EMPLOYEE_ID), EMPLOYEE_ID, "left_anti")
    )
    insert_counts = new_df.groupBy("load_id").agg(F.count("*").alias("inserted_rows"))
    load_results = loads.join(insert_counts, "load_id", "left").fillna(
        0, "inserted_rows"
    )
    _, cumulative_df = run_concurrently(
        silver.spark,
        lambda: silver.append(new_df.select(*silver.schema.names)),
        lambda: running_totals(load_results, [], ["load_start"], ["inserted_rows"]),
    )
    return cumulative_df.select(
        "load_id",
        F.when(F.col("bad_rows") == 0, "committed")
        .otherwise("refused")
        .alias("status"),
        "rows_read",
        "bad_rows",
        "inserted_rows",
        (existing_count + F.col("inserted_rows_before") + F.col("inserted_rows")).alias(
            "silver_rows"
        ),
    )


def upsert_silver(
    bronze: Table, silver: Table, quarantine: Table, target: Table | None = None
) -> SilverLoadResult:
    """Upsert the latest accepted row for each employee.

    The merged rows are written as a new version of ``target`` (silver by default), and the previous
    version stays readable throughout. If the target declares a ``change_kind`` column, it records
    whether each row was ``inserted``, ``updated`` or ``kept``.
    """
    existing_df = silver.with_default_schema(SILVER).read()
    target = (target or silver).with_default_schema(SILVER)
    raw_df = bronze.read()
    conformed_df = _conform_with_raw(raw_df)
    old, new = F.col("stored"), F.col("newest")
    has_changed = any_of(
        ~before.eqNullSafe(after)
        for before, after in answer_comparison_pairs().values()
    )
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & has_changed, "updated")
        .otherwise("kept")
    )
    merged_df = (
        join_stored_and_latest(existing_df, conformed_df, "full")
        .select(F.coalesce(new, old).alias("row"), change_kind.alias("change_kind"))
        .select("row.*", "change_kind")
    )
    counts = run_concurrently(
        target.spark,
        raw_df.count,
        lambda: _quarantine_rejected(conformed_df, raw_df, quarantine),
        lambda: target.replace(merged_df.select(*target.schema.names)),
    )
    return SilverLoadResult(*counts)


def _conform_with_raw(raw_df: DataFrame) -> DataFrame:
    """Conform and checkpoint bronze rows, keeping each rejected row's original in ``raw``."""
    conformed_df = conform_bronze(raw_df, F.struct("*").alias("raw"))
    return checkpoint(
        conformed_df.withColumn("raw", F.when(~F.col("accepted"), F.col("raw")))
    )


def _quarantine_rejected(
    conformed_df: DataFrame, raw_df: DataFrame, quarantine: Table
) -> int:
    rejected_df = conformed_df.filter("not accepted").select("raw.*")
    return quarantine.insert_absent(rejected_df, ["row_seq"], key_range=raw_df)
