"""Row filtering and feature preparation for the training table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from emberwatch.errors import NotTrainableError
from emberwatch.functions.inputs import (
    COMMUTE,
    GENDER,
    HOURS,
    INPUT_COLUMNS,
    MODEL_INPUTS,
    RECORD_COLUMNS,
    SLEEP,
    SUPPORT,
    ModelInput,
    sleep_band,
)
from emberwatch.functions.values import any_of, cast_or_null, to_binary_label
from emberwatch.operators.frames import collect_bounded
from emberwatch.operators.records import resolve_input_fields, normalize_table_records
from emberwatch.operators.roc import label_counts
from emberwatch.schemas import BURNOUT_RISK, DOUBLE, EMPLOYEE_ID

LABEL = "burnout"
LABEL_NAMES = ("Burnout", BURNOUT_RISK)
SOURCE_COLUMNS = (
    *(name for model_input in MODEL_INPUTS for name in model_input),
    *LABEL_NAMES,
)
MIN_TRAINING_ROWS = 10
# Group key used when no grouping column is given.
ALL_ROWS_GROUP = ""

_SLEEP_BANDS = 3
_COLUMNS_BY_INPUT = {
    HOURS: ["work_hours"],
    SLEEP: ["sleep_band"],
    GENDER: ["gender"],
    COMMUTE: ["commute_minutes", "commute_word"],
    SUPPORT: ["support"],
}


@dataclass(frozen=True)
class TrainingTable:
    """Records with a binary ``burnout`` label and no missing values in any of the ``inputs``.

    ``inputs`` lists the model inputs present in the source. The others do not affect the fit: an
    absent hours column is replaced by a constant, which gets a weight of 0.
    """

    rows: DataFrame
    inputs: Sequence[ModelInput]

    @property
    def categorical(self) -> list[str]:
        """Names of the features to one-hot encode."""
        return [
            model_input.feature for model_input in self.inputs if model_input != HOURS
        ]

    def cells(self, group_col: str | None = None) -> DataFrame:
        """Count ``positives`` and ``negatives`` per cell (a distinct combination of inputs).

        ``group_col`` must not contain nulls. It is cast to string and returned as ``group``.
        """
        group = (
            F.lit(ALL_ROWS_GROUP)
            if group_col is None
            else F.col(group_col).cast("string")
        )
        labelled_df = self.rows.withColumnRenamed(LABEL, "label")
        return labelled_df.groupBy(group.alias("group"), *INPUT_COLUMNS).agg(
            *label_counts()
        )

    def features(self) -> DataFrame:
        """Return the rows without the columns of inputs absent from the source."""
        absent_cols = (
            names
            for model_input, names in _COLUMNS_BY_INPUT.items()
            if model_input not in self.inputs
        )
        return self.rows.drop(*(name for names in absent_cols for name in names))

    def with_rows(self, df: DataFrame) -> "TrainingTable":
        """Return a copy with its rows replaced, for example after adding a split column."""
        return replace(self, rows=df)


def binary_label(employees_df: DataFrame) -> Column:
    """Return the label as 0 or 1, or null for any other value."""
    for name in LABEL_NAMES:
        if name in employees_df.columns:
            return to_binary_label(
                cast_or_null(F.col(name), employees_df.schema[name].dataType, DOUBLE)
            )
    raise NotTrainableError(
        f"the data has no label column: one of {LABEL_NAMES} is needed"
    )


def lacks(model_input: ModelInput) -> Column:
    """Return a condition that is true when all of the input's columns are null."""
    return ~any_of(F.col(name).isNotNull() for name in _COLUMNS_BY_INPUT[model_input])


def build_training_table(
    employees_df: DataFrame, *passthrough_cols: str
) -> TrainingTable:
    """Impute and bin sleep, recode support, and drop rows that still have missing values.

    Accepts silver or feature column names. Missing sleep is imputed with the median over all
    employees, including those later dropped. IDs are null if the source has no ID column.
    """
    label = binary_label(employees_df)
    fields = resolve_input_fields(employees_df)
    if not fields:
        raise NotTrainableError("the data has none of the model's inputs")
    records_df = normalize_table_records(employees_df)
    if EMPLOYEE_ID not in employees_df.columns:
        records_df = records_df.withColumn(EMPLOYEE_ID, F.lit(None).cast("bigint"))
    if sleep_field := fields.get(SLEEP):
        median_band = _median_band(
            employees_df,
            cast_or_null(F.col(sleep_field.name), sleep_field.dataType, DOUBLE),
        )
        records_df = records_df.withColumn(
            "sleep_band", F.coalesce("sleep_band", median_band)
        )
    if HOURS not in fields:
        records_df = records_df.withColumn("work_hours", F.lit(0))
    elif isinstance(fields[HOURS].dataType, IntegralType):
        records_df = records_df.withColumn("work_hours", F.col(fields[HOURS].name))
    valid_df = records_df.filter(label.isNotNull() & ~any_of(map(lacks, fields)))
    return TrainingTable(
        valid_df.select(*RECORD_COLUMNS, label.alias(LABEL), *passthrough_cols),
        [*fields],
    )


def is_trainable(
    row_count: int | Column, positive_count: int | Column
) -> bool | Column:
    """Return whether there are enough rows to train on and both classes are present."""
    return (
        (row_count >= MIN_TRAINING_ROWS)
        & (positive_count > 0)
        & (positive_count < row_count)
    )


def require_trainable(row_count: int, positive_count: int) -> None:
    """Raise ``NotTrainableError`` if there are too few rows or only one class."""
    if not is_trainable(row_count, positive_count):
        raise NotTrainableError(
            f"a fit needs {MIN_TRAINING_ROWS} usable rows and both labels,"
            f" but there are {row_count} rows, {positive_count} of them with burnout"
        )


def _median_band(employees_df: DataFrame, sleep_hours: Column) -> Column:
    """Return the sleep band of the exact median, using band counts to avoid ranking the rows.

    If the two middle values fall in different bands, they are the maximum of one and the minimum
    of the next. Otherwise any value in their band gives the same result.
    """
    hours_df = employees_df.select(sleep_hours.alias("hours")).dropna()
    bands_df = hours_df.groupBy(sleep_band(F.col("hours"))).agg(
        F.min("hours").alias("lowest"),
        F.max("hours").alias("highest"),
        F.count("*").alias("size"),
    )
    sorted_bands = sorted(
        collect_bounded(bands_df, _SLEEP_BANDS, "bands"), key=lambda band: band.lowest
    )
    rows_to_median = sum(band.size for band in sorted_bands) / 2
    for i, band in enumerate(sorted_bands):
        rows_to_median -= band.size
        if rows_to_median < 0:
            return sleep_band(F.lit(band.highest))
        if rows_to_median == 0:
            return sleep_band(F.lit(band.highest / 2 + sorted_bands[i + 1].lowest / 2))
    return F.lit(None)
