"""Normalize check-ins and table rows into records, the common schema for model inputs."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from emberwatch.functions.inputs import (
    COMMUTE,
    GENDER,
    HOURS,
    MODEL_INPUTS,
    RECORD_COLUMNS,
    SLEEP,
    SUPPORT,
    ModelInput,
    sleep_band,
    support_code,
)
from emberwatch.functions.values import cast_or_null, parse_integer
from emberwatch.operators.frames import stack, with_column_once
from emberwatch.operators.json_text import with_json_object
from emberwatch.schemas import DOUBLE, EMPLOYEE_ID, STRING

RECORD_KEYS = (
    EMPLOYEE_ID,
    *(key for model_input in MODEL_INPUTS for key in model_input),
)


def payload_text() -> Column:
    """Decode a delivery's ``payload`` as text; null if it is missing or not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def with_record_columns(df: DataFrame, get_field: Callable[[str], Column]) -> DataFrame:
    """Add record columns, reading each key's text via ``get_field``. English keys take priority."""
    raw_values = {
        model_input: F.coalesce(
            get_field(model_input.feature), get_field(model_input.silver_name)
        )
        for model_input in MODEL_INPUTS
    }
    with_id_df = df.withColumn(EMPLOYEE_ID, parse_integer(get_field(EMPLOYEE_ID)))
    return _with_model_inputs(
        with_id_df, raw_values, dict.fromkeys(MODEL_INPUTS, STRING)
    )


def parse_json_records(df: DataFrame, text: Column) -> DataFrame:
    """Parse JSON text and add the record columns and an ``is_object`` flag.

    Text that is not one JSON object gives a record without id or hours, so it is never scorable.
    """
    parsed = F.col("_object")
    records = with_record_columns(
        with_json_object(df, "_object", text, RECORD_KEYS), parsed.getField
    )
    new_cols = {
        "is_object": parsed.isNotNull(),
        **{name: F.col(name) for name in RECORD_COLUMNS},
    }
    # The generator prevents downstream filters from re-evaluating these columns' expressions.
    return records.select(*df.columns, stack([new_cols]))


def parse_message_records(deliveries: DataFrame) -> DataFrame:
    """Add each delivery's payload as ``text``, its record columns, and ``is_object``."""
    return parse_json_records(
        with_column_once(deliveries, "text", payload_text()), F.col("text")
    )


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Parse each batch line into a record. Lines that are not JSON objects go in ``raw_text``."""
    raw_text = F.when(~F.col("is_object"), F.btrim("line_text", F.lit(" \t\r\n")))
    records = parse_json_records(lines, F.col("line_text"))
    return records.select(
        "batch_id", "line_no", raw_text.alias("raw_text"), *RECORD_COLUMNS
    )


def resolve_input_fields(df: DataFrame) -> dict[ModelInput, StructField]:
    """Map each available input to its schema field, by feature name or else by silver name."""
    fields = {field.name: field for field in df.schema}
    resolved = {
        model_input: fields.get(
            model_input.feature, fields.get(model_input.silver_name)
        )
        for model_input in MODEL_INPUTS
    }
    return {
        model_input: field
        for model_input, field in resolved.items()
        if field is not None
    }


def normalize_table_records(df: DataFrame) -> DataFrame:
    """Add the record columns to a table such as silver. Missing columns are treated as null."""
    values = dict.fromkeys(MODEL_INPUTS, F.lit(None))
    types = dict.fromkeys(MODEL_INPUTS, STRING)
    for model_input, field in resolve_input_fields(df).items():
        values[model_input], types[model_input] = F.col(field.name), field.dataType
    return _with_model_inputs(df, values, types)


def deduplicate_messages(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``message_id`` and the given columns, dropping duplicate deliveries.

    A redelivery is an exact duplicate row, so deduplication can run after the payload has been
    projected to a few narrow columns. Each task also deduplicates locally before the shuffle.
    """
    return deliveries.select("message_id", *columns).distinct()


def _with_model_inputs(
    df: DataFrame,
    values: Mapping[ModelInput, Column],
    types: Mapping[ModelInput, DataType],
) -> DataFrame:
    def to_double(model_input: ModelInput) -> Column:
        return cast_or_null(values[model_input], types[model_input], DOUBLE)

    def to_category(model_input: ModelInput) -> Column:
        is_numeric = isinstance(types[model_input], NumericType)
        return (F.lit(None) if is_numeric else values[model_input]).cast("string")

    typed_df = df.withColumns(
        {
            "work_hours": to_double(HOURS),
            "_sleep_hours": to_double(SLEEP),
            "gender": values[GENDER].cast("string"),
            "commute_minutes": to_double(COMMUTE),
            "support": support_code(values[SUPPORT].cast("string")),
        }
    )
    derived_cols = {
        "sleep_band": F.coalesce(sleep_band(F.col("_sleep_hours")), to_category(SLEEP)),
        "commute_word": F.when(F.col("commute_minutes").isNull(), to_category(COMMUTE)),
    }
    return typed_df.withColumns(derived_cols).drop("_sleep_hours")
