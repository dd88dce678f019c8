"""Survey file ingestion from the bucket through the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.jobs.bronze import (
    SURVEY_OBJECT,
    append_objects,
    load_named_object,
    load_newest_object,
)
from emberwatch.jobs.medallion import backfill, load_newest_survey, run_medallion
from emberwatch.reports import loads
from emberwatch.schemas import BIGINT, GOLD, SILVER, STRING, build_schema
from emberwatch.sources.bucket import TableBackedBucket
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import Table


def bronze_load_named_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the main survey file into a new bronze table and profile its columns."""
    bucket = TableBackedBucket(Lake(spark, folder))
    scratch = Lake.scratch(spark, "bronze")
    bronze = scratch.table("bronze_employees")
    load_named_object(bucket, SURVEY_OBJECT, bronze, scratch.table("malformed_lines"))
    return loads.profile_bronze_columns(bronze)


def bronze_load_newest_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest CSV object into a new bronze table and profile its columns."""
    bucket = TableBackedBucket(Lake(spark, folder))
    scratch = Lake.scratch(spark, "bronze")
    bronze = scratch.table("bronze_employees")
    load = load_newest_object(bucket, "", bronze, scratch.table("malformed_lines"))
    return loads.profile_bronze_columns(bronze).select(
        F.lit(load.object_name).alias("object_name"), "*"
    )


def bronze_append_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Try appending each CSV object to a copy of bronze; report outcomes and rejection reasons."""
    lake = Lake(spark, folder)
    bronze = Lake.scratch(spark, "bronze").copy_from(lake, "bronze_employees")
    outcomes = append_objects(TableBackedBucket(lake), bronze)
    return outcomes.withColumn(
        "bronze_rows", F.lit(bronze.read().count()).cast("bigint")
    )


def survey_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each CSV object's column types and flag which columns are in the survey schema."""
    return loads.column_types(TableBackedBucket(Lake(spark, folder)))


def survey_read_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read all survey lines with the silver schema, flagging malformed lines and invalid values."""
    return loads.read_as_silver(TableBackedBucket(Lake(spark, folder)))


def medallion_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the main survey file through bronze and a copy of silver, and return the gold table."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "medallion")
    scratch.copy_from(lake, "silver_employees")
    run_medallion(TableBackedBucket(lake), scratch)
    return scratch.table("gold_employees").read()


def newest_survey_into_existing_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest survey into a plain copy of silver and return gold with row lineage."""
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "newest-survey")
    lineage_schema = build_schema(object_name=STRING, line_no=BIGINT)
    silver = scratch.table("silver_employees", build_schema(*SILVER, *lineage_schema))
    gold = scratch.table("gold_employees", build_schema(*GOLD, *lineage_schema))
    Table.write_plain(lake.read_as_stored("silver_employees"), silver.path)
    load_newest_survey(TableBackedBucket(lake), "", scratch, silver, gold)
    return gold.read()


def survey_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the gold table from all survey files, recording each employee's source line."""
    scratch = Lake.scratch(spark, "backfill")
    lineage_schema = build_schema(object_id=BIGINT, line_no=BIGINT)
    silver = scratch.table("silver_employees", build_schema(*SILVER, *lineage_schema))
    gold = scratch.table("gold_employees", build_schema(*GOLD, *lineage_schema))
    backfill(
        TableBackedBucket(Lake(spark, folder)),
        silver,
        gold,
        scratch.table("refused_lines"),
    )
    return gold.read()
