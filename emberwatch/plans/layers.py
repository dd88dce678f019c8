"""Loads from bronze to silver and gold, with data quality and reconciliation reports."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.jobs.gold import load_gold
from emberwatch.jobs.silver import load_silver, load_silver_strict, upsert_silver
from emberwatch.jobs.snapshot import export_snapshot, read_snapshot
from emberwatch.reports import loads
from emberwatch.schemas import SILVER, STRING, build_schema
from emberwatch.sources.lake import Lake


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new employees from bronze into a copy of silver and return the result."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "silver")
    silver = scratch.copy_from(lake, "silver_employees")
    load_silver(lake.table("bronze_employees"), silver, scratch.table("rejected_rows"))
    return silver.read()


def silver_load_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each bronze load to a copy of silver, all or nothing, and return the outcomes."""
    lake = Lake(spark, folder)
    silver = Lake.scratch(spark, "silver").copy_from(lake, "silver_employees")
    return load_silver_strict(lake.table("bronze_employees"), silver)


def silver_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each employee's latest survey into a copy of silver, adding ``change_kind``."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "silver")
    merged = scratch.table(
        "silver_employees", build_schema(*SILVER, change_kind=STRING)
    )
    bronze = lake.table("bronze_employees")
    silver = lake.table("silver_employees")
    upsert_silver(bronze, silver, scratch.table("rejected_rows"), merged)
    return merged.read()


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new gold table from silver and return it."""
    gold = Lake.scratch(spark, "gold").table("gold_employees")
    load_gold(Lake(spark, folder).table("silver_employees"), gold)
    return gold.read()


def silver_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export silver to a CSV snapshot and read it back."""
    snapshot_path = Lake.scratch(spark, "snapshot").path("silver_snapshot")
    export_snapshot(Lake(spark, folder).table("silver_employees"), snapshot_path)
    return read_snapshot(spark, snapshot_path)


def bronze_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each bronze load's size and the earlier load it duplicates, if any."""
    return loads.find_duplicate_loads(Lake(spark, folder).read("bronze_employees"))


def cast_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether all values in each bronze column can be cast to its silver type."""
    return loads.whole_column_casts(Lake(spark, folder).read("bronze_employees"))


def silver_rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the bronze values rejected by the silver load, so they can be fixed at the source."""
    return loads.rejected_values(Lake(spark, folder).read("bronze_employees"))


def silver_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, existing, duplicate and inserted rows in each load."""
    lake = Lake(spark, folder)
    return loads.load_outcomes(
        lake.read("bronze_employees"), lake.read("silver_employees")
    )


def silver_ignored_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the updates per column that the insert-only load ignores."""
    lake = Lake(spark, folder)
    return loads.ignored_changes(
        lake.read("bronze_employees"), lake.read("silver_employees")
    )
