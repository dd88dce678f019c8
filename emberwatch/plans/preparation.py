"""Data profiling and feature preparation on silver before training."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.functions.inputs import has_required_inputs
from emberwatch.jobs.scaling import fit_and_standardize
from emberwatch.model.encoder import fit_encoder
from emberwatch.model.features import (
    LABEL,
    TrainingTable,
    binary_label,
    build_training_table,
)
from emberwatch.operators import columns
from emberwatch.operators.records import parse_line_records
from emberwatch.operators.splits import with_split
from emberwatch.reports import workforce
from emberwatch.schemas import (
    DOUBLE_COLUMNS,
    EMPLOYEE_ID,
    NUMERIC_FEATURE_COLUMNS,
    STRING_COLUMNS,
)
from emberwatch.sources.lake import Lake


def silver_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each silver column: type, missing and distinct counts, range and median."""
    return columns.profile_columns(_silver(spark, folder))


def burnout_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headcount, case count and burnout rate for each categorical segment."""
    return workforce.burnout_by_segment(_silver(spark, folder))


def training_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many employees training would drop, why, and whether enough remain."""
    return workforce.training_readiness(_silver(spark, folder))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features of usable training rows. Silver has no categorical commute values."""
    return _load_training_table(spark, folder).features().drop("commute_word")


def median_fill_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in each double column with its exact median."""
    features = _silver(spark, folder).select(EMPLOYEE_ID, *DOUBLE_COLUMNS)
    return columns.impute_missing(
        features, columns.column_medians(features, DOUBLE_COLUMNS)
    )


def standardize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize all numeric features to zero mean and unit variance."""
    features = _silver(spark, folder).select(EMPLOYEE_ID, *NUMERIC_FEATURE_COLUMNS)
    return fit_and_standardize(
        features, Lake.scratch(spark, "scales").table("measure_scales")
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List each string column's categories with their one-hot index and frequency."""
    return columns.build_vocabulary(_silver(spark, folder), STRING_COLUMNS)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the labelled employees 70/30, stratified by label."""
    silver = Lake(spark, folder).read_as_stored("silver_employees")
    labelled = silver.select(EMPLOYEE_ID, binary_label(silver).alias(LABEL)).dropna()
    return with_split(labelled, EMPLOYEE_ID, LABEL)


def encode_batch_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode scorable pending check-ins as sparse vectors, using an encoder fitted on silver."""
    encoder = fit_encoder(_load_training_table(spark, folder))
    records = parse_line_records(Lake(spark, folder).read_for_parsing("batch_lines"))
    encoded = encoder.encode(records.filter(has_required_inputs()))
    return encoded.select("batch_id", "line_no", "width", "hours_scaled", "hot_slots")


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).read("silver_employees")


def _load_training_table(spark: SparkSession, folder: str) -> TrainingTable:
    return build_training_table(Lake(spark, folder).read_as_stored("silver_employees"))
