"""Conform raw survey rows to the column names and types of a declared schema."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from emberwatch.functions.values import (
    column_named,
    cast_or_null,
    count_true,
    parse_as,
    missing_to_null,
)
from emberwatch.operators.frames import named, with_column_once
from emberwatch.operators.keyed import last_per_key
from emberwatch.schemas import (
    ARRIVAL_COLUMNS,
    COMMENT_HEADER,
    EMPLOYEE_ID,
    SILVER,
    STRING,
    SURVEY_FIELDS,
    SURVEY_HEADERS,
)

_HEADERS_BY_LOWER_CASE = {
    header.lower(): header for header in (*SURVEY_HEADERS, COMMENT_HEADER)
}


class CastFailure(NamedTuple):
    """The number of values in a column that failed to cast, and the first failing row."""

    values: int
    first_row: int


def get_header_name(field: StructField) -> str | None:
    """Return the original CSV header for a bronze column.

    Ingested columns store it in their metadata. External tables may use it as a lowercase name.
    """
    if "header" in field.metadata:
        return field.metadata["header"] or None
    return _HEADERS_BY_LOWER_CASE.get(field.name, field.name)


def get_fields_by_header(bronze_schema: StructType) -> dict[str | None, StructField]:
    """Return the bronze fields that came from CSV objects, keyed by header name."""
    return {
        get_header_name(field): field
        for field in bronze_schema
        if field.name not in ARRIVAL_COLUMNS
    }


def with_silver_names(
    bronze_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Select survey columns under their silver names, without casting. Absent columns are null."""
    fields = get_fields_by_header(bronze_df.schema)
    survey_cols = {
        name: (
            column_named(fields[header].name)
            if header in fields
            else F.lit(None).cast(data_type)
        )
        for header, name, data_type in SURVEY_FIELDS
    }
    return bronze_df.select(*named(survey_cols), *passthrough_cols)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each value to its type in the schema and add a ``bad_fields`` count.

    A non-missing value that fails to cast becomes null and counts as a bad field.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        f.name: cast_or_null(F.col(f.name), source_types[f.name], f.dataType)
        for f in schema
    }
    cols_to_cast = [
        field.name for field in schema if source_types[field.name] != field.dataType
    ]
    non_null_before = count_true(
        missing_to_null(F.col(name), source_types[name]).isNotNull()
        for name in cols_to_cast
    )
    non_null_after = count_true(F.col(name).isNotNull() for name in cols_to_cast)
    cast_df = df.withColumns({**casts, "bad_fields": non_null_before})
    return cast_df.withColumn("bad_fields", F.col("bad_fields") - non_null_after)


def conform(df: DataFrame) -> DataFrame:
    """Cast columns that already have silver names to the silver types and add ``accepted``.

    A row is accepted if it has an employee ID and no cast failures.
    """
    is_accepted = F.col(EMPLOYEE_ID).isNotNull() & (F.col("bad_fields") == 0)
    return with_column_once(cast_to_schema(df, SILVER), "accepted", is_accepted)


def conform_bronze(bronze_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Conform bronze rows to the silver schema, keeping arrival columns and adding ``accepted``."""
    return conform(with_silver_names(bronze_df, *ARRIVAL_COLUMNS, *passthrough_cols))


def join_stored_and_latest(
    stored_df: DataFrame, conformed_df: DataFrame, how: str
) -> DataFrame:
    """Join each employee's ``stored`` silver row to their ``newest`` accepted bronze row."""
    latest_df = last_per_key(
        conformed_df.filter("accepted"), [EMPLOYEE_ID], ["row_seq"]
    )
    row_struct = F.struct(*SILVER.names)
    return stored_df.select(EMPLOYEE_ID, row_struct.alias("stored")).join(
        latest_df.select(EMPLOYEE_ID, row_struct.alias("newest")), EMPLOYEE_ID, how
    )


def answer_comparison_pairs() -> dict[str, tuple[Column, Column]]:
    """Return each answer's ``stored`` and ``newest`` columns, with missing values set to null."""
    return {
        field.name: (
            missing_to_null(F.col("stored")[field.name], field.dataType),
            missing_to_null(F.col("newest")[field.name], field.dataType),
        )
        for field in SILVER
        if field.name != EMPLOYEE_ID
    }


def cast_whole_columns(
    df: DataFrame, target_fields: Sequence[StructField], order_col: str
) -> tuple[DataFrame, dict[str, CastFailure]]:
    """Cast each target column if all of its values can be cast, otherwise leave it unchanged.

    All columns are validated in one pass. Returns the DataFrame and the cast failures by column.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        f.name: _cast(F.col(f.name), source_types[f.name], f.dataType)
        for f in target_fields
    }
    checks = {}
    for name in (
        field.name
        for field in target_fields
        if source_types[field.name] != field.dataType
    ):
        cast_failed = (
            missing_to_null(F.col(name), source_types[name]).isNotNull()
            & casts[name].isNull()
        )
        failing_row = F.when(cast_failed, F.col(order_col))
        checks[name] = F.struct(F.count(failing_row), F.min(failing_row))
    results = df.agg(*named(checks)).first().asDict() if checks else {}
    failures = {
        name: CastFailure(*result) for name, result in results.items() if result[0]
    }
    return (
        df.withColumns({n: cast for n, cast in casts.items() if n not in failures}),
        failures,
    )


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    return (
        parse_as(value, target_type)
        if source_type == STRING
        else cast_or_null(value, source_type, target_type)
    )
