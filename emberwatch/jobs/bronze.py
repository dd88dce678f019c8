"""Bronze layer: append raw survey CSV objects to the bronze table without any cleaning.

Each row gets a non-contiguous ``row_seq`` that increases in ingestion order, and its object's
``load_id``. Downstream layers use this ordering to identify an employee's first and latest survey.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from emberwatch.errors import SchemaMismatchError
from emberwatch.functions.csv_text import field_text, header_names
from emberwatch.functions.values import any_of, array_literal, parse_as
from emberwatch.operators.conform import get_fields_by_header
from emberwatch.operators.csv_lines import (
    INFERRED_TYPES,
    infer_types,
    read_by_header,
    with_csv_fields,
)
from emberwatch.operators.frames import collect_bounded
from emberwatch.operators.running import running_totals
from emberwatch.schemas import ARRIVAL_COLUMNS, BIGINT, DOUBLE, STRING
from emberwatch.session import checkpoint, run_concurrently
from emberwatch.sources.bucket import Bucket, CsvObject
from emberwatch.sources.table import Table

SURVEY_OBJECT = "mental_health_workplace_survey.csv"


@dataclass(frozen=True)
class BronzeLoadResult:
    """Row counts from loading one object into bronze."""

    object_name: str
    inserted_rows: int
    malformed_lines: int


def load_named_object(
    bucket: Bucket, object_name: str, bronze: Table, quarantine: Table
) -> BronzeLoadResult:
    """Append the named object to bronze. Not idempotent: reloading it appends its rows again."""
    return load_object(bucket.named(object_name), bronze, quarantine)


def load_newest_object(
    bucket: Bucket, prefix: str, bronze: Table, quarantine: Table
) -> BronzeLoadResult:
    """Append the latest CSV object under the prefix to bronze."""
    return load_object(bucket.newest(prefix), bronze, quarantine)


def load_object(
    source: CsvObject, bronze: Table, quarantine: Table, as_text: bool = False
) -> BronzeLoadResult:
    """Atomically append well-formed lines to bronze, and write malformed lines to ``quarantine``.

    A missing table is created with the inferred schema, or all string columns if ``as_text`` is
    set. An existing table keeps its schema and rejects objects with unknown columns or wider types.
    """
    split_df = with_csv_fields(source.lines, len(source.header))
    object_name = F.lit(source.name).alias("object_name")
    malformed_df = split_df.filter("not well_formed").select(
        object_name, "line_no", "line_text"
    )
    (profiles, malformed_count), (max_row_seq, max_load_id) = run_concurrently(
        bronze.spark,
        lambda: _profile_columns(
            split_df, len(source.header), as_text and bronze.schema is None
        ),
        lambda: _get_high_water_marks(bronze),
    )

    def quarantine_malformed() -> int:
        return malformed_count and quarantine.append(malformed_df)

    if not profiles:
        return BronzeLoadResult(source.name, 0, quarantine_malformed())

    by_header = {}
    for profile in sorted(profiles, key=lambda profile: profile.column_no):
        by_header.setdefault(source.header[profile.column_no - 1], profile)
    fields = (
        _build_unique_fields(by_header)
        if bronze.schema is None
        else _match_target_fields(by_header, bronze)
    )
    parsed_cols = [
        _parse_field(field, F.col("texts")[profile.column_no - 1])
        for profile, field in zip(by_header.values(), fields, strict=True)
    ]
    valid_df = split_df.filter("well_formed").withColumn(
        "texts", F.transform("fields", field_text)
    )
    bronze_df = valid_df.select(
        (F.col("line_no") - profiles[0].first_line + max_row_seq + 1).alias("row_seq"),
        F.lit(max_load_id + 1).cast("bigint").alias("load_id"),
        *parsed_cols,
    )
    counts = run_concurrently(
        bronze.spark, lambda: bronze.append(bronze_df), quarantine_malformed
    )
    return BronzeLoadResult(source.name, *counts)


def append_objects(bucket: Bucket, bronze: Table) -> DataFrame:
    """Append every fully valid CSV object to an existing bronze table, oldest first.

    Returns each object's ``line_count``, ``appended_rows`` and ``status``, the first match among
    ``empty``, ``malformed``, ``unknown_column``, ``bad_value`` and ``appended``. Objects are
    validated in one pass and appended in one write, so a rejected object is never partially loaded.
    """
    objects_df, lines_df = bucket.csv_objects()
    fields = get_fields_by_header(bronze.read().schema)
    aliases = {header: f"_text{i}" for i, header in enumerate(fields)}
    parsed_cols = {
        alias: _parse_field(fields[header], F.col(alias))
        for header, alias in aliases.items()
    }
    has_parse_error = any_of(
        F.isnotnull(alias) & value.isNull() for alias, value in parsed_cols.items()
    )
    checked_df = read_by_header(objects_df, lines_df, aliases).withColumn(
        "unreadable", has_parse_error
    )
    status_df, high_water_marks = run_concurrently(
        bronze.spark,
        lambda: checkpoint(_validate_objects(objects_df, checked_df, list(fields))),
        lambda: _get_high_water_marks(bronze),
    )
    accepted_df = checkpoint(
        _with_load_sequence(status_df.filter("status = 'appended'"), *high_water_marks)
    )
    records_df = read_by_header(
        accepted_df, lines_df, aliases, carried=["load_id", "_shift"]
    )
    row_seq = (F.col("line_no") + F.col("_shift")).alias("row_seq")
    bronze.append(records_df.select(row_seq, "load_id", *parsed_cols.values()))
    return status_df.select(
        "object_id", "object_name", "status", "line_count", "appended_rows"
    )


def _profile_columns(
    split_df: DataFrame, num_columns: int, as_text: bool
) -> tuple[list[Row], int]:
    """Compute each column's type and ``first_line``, and the malformed line count, in one pass."""
    # Malformed lines are grouped separately, with one empty field each.
    fields = F.when(F.col("well_formed"), F.col("fields")).otherwise(F.array(F.lit("")))
    line_aggs = [F.min("line_no").alias("first_line"), F.count("*").alias("lines")]
    types_df = infer_types(
        split_df.withColumn("fields", fields), ["well_formed"], *line_aggs
    )
    if as_text:
        types_df = types_df.withColumn("column_type", F.lit("TEXT"))
    profiles = collect_bounded(types_df, num_columns + 1, "columns")
    malformed_count = sum(
        profile.lines for profile in profiles if not profile.well_formed
    )
    return [profile for profile in profiles if profile.well_formed], malformed_count


def _parse_field(field: StructField, text: Column) -> Column:
    return parse_as(text, field.dataType).alias(field.name, metadata=field.metadata)


def _build_unique_fields(profiles: Mapping[str | None, Row]) -> list[StructField]:
    """Build schema fields from the header, suffixing names that collide case-insensitively."""
    fields, used_names = [], set(ARRIVAL_COLUMNS)
    for header, profile in profiles.items():
        name = header or "unnamed"
        while name.lower() in used_names:
            name += f"_{profile.column_no}"
        used_names.add(name.lower())
        metadata = {"header": header or "", "column_no": profile.column_no}
        fields.append(
            StructField(name, INFERRED_TYPES[profile.column_type], metadata=metadata)
        )
    return fields


def _match_target_fields(
    profiles: Mapping[str | None, Row], bronze: Table
) -> list[StructField]:
    target_fields = get_fields_by_header(bronze.schema)
    for header, profile in profiles.items():
        if header not in target_fields:
            raise SchemaMismatchError(f"{bronze.path} has no column for {header!r}")
        source_type = INFERRED_TYPES[profile.column_type]
        target_type = target_fields[header].dataType
        is_compatible = target_type in (source_type, STRING) or (
            source_type,
            target_type,
        ) == (BIGINT, DOUBLE)
        if profile.value_count and not is_compatible:
            raise SchemaMismatchError(
                f"{header!r} is {target_type.simpleString()} in {bronze.path},"
                f" but the object holds {source_type.simpleString()} values"
            )
    return [target_fields[header] for header in profiles]


def _validate_objects(
    objects_df: DataFrame, lines_df: DataFrame, known_headers: Sequence[str | None]
) -> DataFrame:
    stats_df = lines_df.groupBy("object_id").agg(
        F.count("*").alias("line_count"),
        F.bool_and("well_formed").alias("well_formed"),
        F.bool_or("unreadable").alias("unreadable"),
        F.min("line_no").alias("first_line"),
        (F.max("line_no") - F.min("line_no") + 1).alias("span"),
    )
    unknown_headers = F.array_except(
        header_names(F.col("header_line")), array_literal(known_headers, "string")
    )
    status = (
        F.when(F.col("line_count") == 0, "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.array_size(unknown_headers) > 0, "unknown_column")
        .when(F.col("unreadable"), "bad_value")
        .otherwise("appended")
    )
    appended_rows = F.when(
        F.col("status") == "appended", F.col("line_count")
    ).otherwise(0)
    joined_df = objects_df.join(stats_df, "object_id", "left").fillna(0, "line_count")
    return joined_df.withColumn("status", status).withColumn(
        "appended_rows", appended_rows
    )


def _with_load_sequence(
    objects_df: DataFrame, max_row_seq: int, max_load_id: int
) -> DataFrame:
    """Add each object's ``load_id`` and ``_shift``, the offset from ``line_no`` to ``row_seq``."""
    order_by = ["last_modified", "object_name", "object_id"]
    totals_df = running_totals(
        objects_df.withColumn("loads", F.lit(1)), [], order_by, ["span", "loads"]
    )
    return totals_df.withColumns(
        {
            "load_id": max_load_id + 1 + F.col("loads_before"),
            "_shift": max_row_seq + 1 + F.col("span_before") - F.col("first_line"),
        }
    )


def _get_high_water_marks(bronze: Table) -> tuple[int, int]:
    if not bronze.exists():
        return 0, 0
    max_row_seq, max_load_id = bronze.read().agg(*map(F.max, ARRIVAL_COLUMNS)).first()
    return max_row_seq or 0, max_load_id or 0
