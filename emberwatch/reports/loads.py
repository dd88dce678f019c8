"""Reports on survey files and their ingestion into bronze and silver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from emberwatch.functions.csv_text import header_names
from emberwatch.functions.values import (
    column_named,
    cast_or_null,
    parse_number,
    missing_to_null,
)
from emberwatch.operators.conform import (
    CastFailure,
    get_fields_by_header,
    cast_whole_columns,
    answer_comparison_pairs,
    conform_bronze,
    cast_to_schema,
    join_stored_and_latest,
    with_silver_names,
)
from emberwatch.operators.csv_lines import infer_types, read_by_header, with_csv_fields
from emberwatch.operators.frames import create_local_df, named, stack, summarize
from emberwatch.operators.joins import lookup_join
from emberwatch.schemas import (
    ARRIVAL_COLUMNS,
    BIGINT,
    DOUBLE,
    EMPLOYEE_ID,
    INT,
    NUMERIC_FIELDS,
    SILVER,
    SILVER_NAMES,
    STRING,
    SURVEY_HEADERS,
    build_schema,
)
from emberwatch.sources.bucket import Bucket
from emberwatch.sources.table import Table

_BRONZE_PROFILE_SCHEMA = build_schema(
    column_no=INT,
    column_name=STRING,
    column_type=STRING,
    row_count=BIGINT,
    null_count=BIGINT,
    number_sum=DOUBLE,
    text_chars=BIGINT,
)


def column_types(bucket: Bucket) -> DataFrame:
    """Infer the column types of each CSV object and flag columns that are in the survey schema."""
    objects, lines = bucket.csv_objects()
    headers = objects.select(
        "object_id", header_names(F.col("header_line")).alias("header")
    )
    column_counts = headers.select("object_id", F.array_size("header").alias("width"))
    parsed = with_csv_fields(
        lookup_join(lines, column_counts, ["object_id"]), F.col("width")
    )
    types = infer_types(parsed.filter("well_formed"), ["object_id"])
    name = F.get("header", F.col("column_no") - 1)
    return types.join(headers, "object_id").select(
        "object_id",
        "column_no",
        name.alias("column_name"),
        "column_type",
        "value_count",
        name.isin(*SURVEY_HEADERS).eqNullSafe(True).alias("known_column"),
    )


def read_as_silver(bucket: Bucket) -> DataFrame:
    """Parse every line of every CSV object into the silver schema, with validation results."""
    rows = cast_to_schema(read_by_header(*bucket.csv_objects(), SILVER_NAMES), SILVER)
    bad_fields = F.when(F.col("well_formed"), F.col("bad_fields")).alias("bad_fields")
    return rows.select("object_id", "line_no", "well_formed", bad_fields, *SILVER.names)


def profile_bronze_columns(bronze: Table) -> DataFrame:
    """Return each loaded column's header position, type, row and null counts, and checksum."""
    if not bronze.exists():
        return create_local_df(bronze.spark, [], _BRONZE_PROFILE_SCHEMA)
    fields = enumerate(get_fields_by_header(bronze.schema).items(), 1)
    return summarize(
        bronze.read(),
        (_profile_bronze_column(column_no, *field) for column_no, field in fields),
    )


def find_duplicate_loads(bronze: DataFrame) -> DataFrame:
    """Return each load's total and distinct row counts and the earliest load it duplicates, if any.

    Rows are compared by a 128-bit hash, and loads by the order-independent sums of those hashes.
    """
    data_columns = [
        column_named(field.name)
        for field in get_fields_by_header(bronze.schema).values()
    ]
    # xxhash64 skips nulls, so without the null flags (x, null) and (null, x) would collide.
    hash_inputs = [
        expr for column in data_columns for expr in (column.isNull(), column)
    ]
    hashes = {f"hash{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)}
    distinct_rows = bronze.groupBy("load_id", *named(hashes)).agg(
        F.count("*").alias("copies"), F.min("row_seq").alias("row_seq")
    )
    loads = distinct_rows.groupBy("load_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min("row_seq").alias("row_seq"),
        *(
            F.sum(F.col(name).cast("decimal(20)") * F.col("copies")).alias(name)
            for name in hashes
        ),
    )
    checksum_window = Window.partitionBy("row_count", "distinct_rows", *hashes).orderBy(
        "row_seq"
    )
    duplicate_of = F.nullif(F.col("earliest"), F.col("load_id")).alias("repeats_load")
    with_earliest = loads.withColumn(
        "earliest", F.first("load_id").over(checksum_window)
    )
    return with_earliest.select("load_id", "row_count", "distinct_rows", duplicate_of)


def whole_column_casts(bronze: DataFrame) -> DataFrame:
    """Report bronze cast failures per numeric silver column, and its sum if all values cast."""
    targets = [SILVER[field.name] for field in NUMERIC_FIELDS]
    rows = with_silver_names(bronze, "row_seq")
    converted, failures = cast_whole_columns(rows, targets, "row_seq")
    final_types = dict(converted.dtypes)

    def summarize_cast(target: StructField) -> dict[str, Column]:
        failure = failures.get(target.name, CastFailure(0, None))
        numeric_value = F.lit(None) if failure.values else F.col(target.name)
        return {
            "column_name": F.lit(target.name),
            "target_type": F.lit(target.dataType.simpleString()),
            "final_type": F.lit(final_types[target.name]),
            "failed_values": F.lit(failure.values).cast("bigint"),
            "first_failed_row": F.lit(failure.first_row).cast("bigint"),
            "number_sum": F.sum(numeric_value.cast("double")),
        }

    return summarize(converted, map(summarize_cast, targets))


def rejected_values(bronze: DataFrame) -> DataFrame:
    """List bronze values that violate silver's key or type constraints, with the reason."""
    rows = with_silver_names(bronze, *ARRIVAL_COLUMNS)
    source_types = {field.name: field.dataType for field in rows.schema}
    checks = []
    for _, name, target_type in NUMERIC_FIELDS:
        if source_types[name] == target_type and name != EMPLOYEE_ID:
            continue
        value = missing_to_null(F.col(name), source_types[name])
        text = value if source_types[name] == STRING else F.lit(None).cast("string")
        reason = (
            F.when(value.isNull(), "null_key" if name == EMPLOYEE_ID else None)
            .when(
                cast_or_null(value, source_types[name], target_type).isNotNull(), None
            )
            .when(text.isNotNull() & parse_number(text).isNull(), "not_a_number")
            .otherwise("out_of_range")
        )
        checks.append({"column_name": F.lit(name), "reason": reason, "bad_text": text})
    violations = rows.select(*ARRIVAL_COLUMNS, stack(checks)).dropna(subset="reason")
    return violations.select("row_seq", "column_name", "load_id", "reason", "bad_text")


def load_outcomes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each load's rows by outcome: rejected, already in silver, duplicate or inserted."""
    accepted_id = F.when(F.col("accepted"), F.col(EMPLOYEE_ID)).alias(EMPLOYEE_ID)
    # Pre-aggregate to one row per load and id so hot keys cannot skew the steps below.
    id_counts = (
        conform_bronze(bronze)
        .groupBy("load_id", accepted_id)
        .agg(F.count("*").alias("rows"), F.min("row_seq").alias("row_seq"))
    )
    existing_ids = silver.select(EMPLOYEE_ID, F.lit(True).alias("known"))
    is_first = F.col("row_seq") == F.min("row_seq").over(
        Window.partitionBy(EMPLOYEE_ID)
    )
    ranked = id_counts.join(existing_ids, EMPLOYEE_ID, "left").withColumn(
        "firsts", is_first.cast("bigint")
    )

    def sum_if(condition: Column, value: Column = F.col("rows")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    is_new = F.col(EMPLOYEE_ID).isNotNull() & F.col("known").isNull()
    return ranked.groupBy("load_id").agg(
        F.sum("rows").alias("rows_read"),
        sum_if(F.col(EMPLOYEE_ID).isNull()).alias("rejected_rows"),
        sum_if(F.col("known")).alias("already_known_rows"),
        sum_if(is_new, F.col("rows") - F.col("firsts")).alias("repeated_rows"),
        sum_if(is_new, F.col("firsts")).alias("inserted_rows"),
    )


def ignored_changes(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count per-column differences between silver and existing employees' latest bronze records."""
    changes = (
        {
            "column_name": F.lit(name),
            "employees": F.count("*"),
            "unchanged": F.count_if(old.eqNullSafe(new)),
            "changed": F.count_if(old != new),
            "gained": F.count_if(old.isNull() & new.isNotNull()),
            "lost": F.count_if(old.isNotNull() & new.isNull()),
        }
        for name, (old, new) in answer_comparison_pairs().items()
    )
    return summarize(
        join_stored_and_latest(silver, conform_bronze(bronze), "inner"), changes
    )


def _profile_bronze_column(
    column_no: int, header: str | None, field: StructField
) -> dict[str, Column]:
    value = column_named(field.name)
    null_value = F.lit(None)
    is_numeric = isinstance(field.dataType, NumericType)
    is_text = field.dataType == STRING
    char_count = F.coalesce(F.sum(F.length(value)), F.lit(0))
    return {
        "column_no": F.lit(field.metadata.get("column_no", column_no)),
        "column_name": F.lit(header).cast("string"),
        "column_type": F.lit(
            "TEXT" if is_text else field.dataType.simpleString().upper()
        ),
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(value),
        "number_sum": (
            F.sum(value.cast("double")) if is_numeric else null_value.cast("double")
        ),
        "text_chars": char_count if is_text else null_value.cast("bigint"),
    }
