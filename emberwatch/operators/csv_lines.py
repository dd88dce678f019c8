"""Parse the lines of CSV objects using each object's header, and infer their column types.

A line is *well-formed* if its quoting is valid and it has as many fields as its header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.csv_text import field_text, header_names, split_record
from emberwatch.functions.values import (
    array_literal,
    parse_boolean,
    parse_integer,
    parse_number,
)
from emberwatch.operators.frames import with_column_once
from emberwatch.operators.joins import lookup_join
from emberwatch.schemas import BIGINT, BOOLEAN, DOUBLE, STRING

INFERRED_TYPES = {
    "BIGINT": BIGINT,
    "DOUBLE": DOUBLE,
    "BOOLEAN": BOOLEAN,
    "TEXT": STRING,
}

# Field types are bit flags, so the types seen in a column can be aggregated with a bitwise OR.
_EMPTY = 0
_INTEGER = 1
_FRACTION = 2
_TRUTH = 4
_OTHER = 8


def with_csv_fields(lines: DataFrame, field_count: Column | int) -> DataFrame:
    """Split ``line_text`` into raw ``fields`` and add a ``well_formed`` flag."""
    parsed_df = with_column_once(lines, "fields", split_record(F.col("line_text")))
    return parsed_df.withColumn(
        "well_formed", (F.array_size("fields") == field_count).eqNullSafe(True)
    )


def read_by_header(
    objects: DataFrame,
    lines: DataFrame,
    columns: Mapping[str, str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Parse lines by their object's header, adding ``well_formed`` and the requested text columns.

    ``columns`` maps header names to output column names, and ``carried`` lists columns to pass
    through from ``objects``. A header name may appear at any position or be missing; if it is
    duplicated, the first occurrence is used. All parsed columns are null for malformed lines.
    """
    header = F.col("_header")
    requested_names = array_literal(columns, "string")
    indexes = F.transform(
        requested_names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )
    layouts = objects.withColumn("_header", header_names(F.col("header_line"))).select(
        "object_id",
        *carried,
        F.array_size(header).alias("_width"),
        indexes.alias("_at"),
    )
    joined_df = lookup_join(lines, layouts, ["object_id"])
    return _extract_text_columns(joined_df, [*lines.columns, *carried], columns)


def read_with_header(
    header: Sequence[str | None], lines: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Like ``read_by_header``, for the lines of a single object whose header is known."""
    indexes = [header.index(name) if name in header else -1 for name in columns]
    layout = {"_width": F.lit(len(header)), "_at": array_literal(indexes, "int")}
    return _extract_text_columns(lines.withColumns(layout), lines.columns, columns)


def infer_types(
    parsed_df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``column_no``, ``column_type`` and ``value_count`` for each field position.

    The type is the first of ``INFERRED_TYPES`` that can hold every non-empty field, or TEXT if
    all fields are empty. Inference scans every line rather than a sample.
    """
    fields = parsed_df.select("*", F.posexplode("fields").alias("_index", "_raw"))
    raw, type_flags = F.col("_raw"), F.col("_kinds")
    column_stats = fields.groupBy(
        *group_cols, (F.col("_index") + 1).alias("column_no")
    ).agg(
        F.bit_or(_infer_field_type(raw)).alias("_kinds"),
        F.count_if(raw != "").alias("value_count"),
        *aggregates,
    )
    narrowest_type = (
        F.when(type_flags == _INTEGER, "BIGINT")
        .when(type_flags.isin(_FRACTION, _INTEGER | _FRACTION), "DOUBLE")
        .when(type_flags == _TRUTH, "BOOLEAN")
        .otherwise("TEXT")
    )
    return column_stats.withColumn("column_type", narrowest_type).drop("_kinds")


def _extract_text_columns(
    lines: DataFrame, passthrough_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Extract text columns using each line's header ``_width`` and field indexes in ``_at``."""
    ordered_values = F.transform(
        "_at", lambda index: field_text(F.get("fields", index))
    )
    parsed_df = with_csv_fields(lines, F.col("_width"))
    extracted_df = parsed_df.withColumn(
        "_texts", F.when(F.col("well_formed"), ordered_values)
    )
    text_cols = [
        F.col("_texts")[i].alias(name) for i, name in enumerate(columns.values())
    ]
    return extracted_df.select(*passthrough_cols, "well_formed", *text_cols)


def _infer_field_type(raw: Column) -> Column:
    """Return a field's type flag. Cheap checks run first, so most fields need at most one regex."""
    is_boolean = F.octet_length(raw).between(4, 5) & parse_boolean(raw).isNotNull()
    return (
        F.when(raw == "", _EMPTY)
        .when(raw >= "A", F.when(is_boolean, _TRUTH).otherwise(_OTHER))
        .when(~raw.contains(".") & parse_integer(raw).isNotNull(), _INTEGER)
        .when(parse_number(raw).isNotNull(), _FRACTION)
        .otherwise(_OTHER)
    )
