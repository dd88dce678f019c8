"""Expected results of the bronze, silver and gold plans, in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    GOLD_COLUMNS,
    SILVER_COLUMNS,
    conform_to_silver,
    count_if,
    finite,
    parse_integer,
    number,
    cast_silver_value,
    union_all,
)
from emberwatch.schemas import (
    BIGINT,
    NUMERIC_FIELDS,
    STRING,
    SURVEY_FIELDS,
    SurveyField,
)


def _is_text(field: SurveyField) -> str:
    return f"typeof({field.header}) = 'VARCHAR'"


def _as_text(field: SurveyField) -> str:
    """Return SQL that casts a bronze value of any type to text, or null if it is missing."""
    text = f"{field.header}::VARCHAR"
    is_present = f"{_is_text(field)} OR isfinite(try_cast({text} AS DOUBLE))"
    return f"(CASE WHEN {is_present} THEN {text} END)"


def _value_or_null(table: str, field: SurveyField) -> str:
    value = f"{table}.{field.name}"
    return value if field.data_type == STRING else finite(value)


def _cast_outcome(field: SurveyField) -> str:
    target_type = field.data_type.simpleString()
    value = cast_silver_value("text", field)
    if field.data_type == BIGINT:
        value = f"if({_is_text(field)}, {parse_integer('text')}, {value})"
    cast_failed = "text IS NOT NULL AND value IS NULL"
    return f"""
    SELECT '{field.name}' AS column_name, '{target_type}' AS target_type,
        if({count_if(cast_failed)} = 0, '{target_type}', any_value(source_type)) AS final_type,
        {count_if(cast_failed)} AS failed_values,
        min(row_seq) FILTER (WHERE {cast_failed}) AS first_failed_row,
        CASE WHEN failed_values = 0 THEN sum(value::DOUBLE) END AS number_sum
    FROM (
        SELECT row_seq, {_as_text(field)} AS text, {value} AS value,
            if({_is_text(field)}, 'string', 'double') AS source_type
        FROM bronze_employees)"""


def _rejected_values(field: SurveyField) -> str:
    return f"""
    SELECT row_seq, '{field.name}' AS column_name, load_id,
        if({number("text")} IS NULL, 'not_a_number', 'out_of_range') AS reason,
        CASE WHEN {_is_text(field)} THEN text END AS bad_text
    FROM (SELECT *, {_as_text(field)} AS text FROM bronze_employees)
    WHERE text IS NOT NULL AND {cast_silver_value("text", field)} IS NULL"""


def _change_counts(field: SurveyField) -> str:
    return f"""
    SELECT '{field.name}' AS column_name, count(*) AS employees,
        {count_if("was IS NOT DISTINCT FROM now")} AS unchanged,
        {count_if("was <> now")} AS changed,
        {count_if("was IS NULL AND now IS NOT NULL")} AS gained,
        {count_if("was IS NOT NULL AND now IS NULL")} AS lost
    FROM (
        SELECT {_value_or_null("s", field)} AS was, {_value_or_null("n", field)} AS now
        FROM silver_employees s JOIN newest n USING (id_funcionario))"""


_TEXTS = ", ".join(f"{_as_text(field)} AS {field.name}" for field in SURVEY_FIELDS)
_BRONZE = conform_to_silver(
    f"(SELECT row_seq, load_id, {_TEXTS} FROM bronze_employees)"
)
_LATEST_ACCEPTED = f"""(
    SELECT * FROM {_BRONZE} WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id_funcionario ORDER BY row_seq DESC) = 1)"""
_DIFFERS = " OR ".join(
    f"{_value_or_null('s', f)} IS DISTINCT FROM {_value_or_null('n', f)}"
    for f in SURVEY_FIELDS
)

NEW_EMPLOYEES = f"""(
    SELECT * FROM {_BRONZE} ANTI JOIN silver_employees USING (id_funcionario) WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY id_funcionario ORDER BY row_seq) = 1)"""

SILVER_AFTER_LOAD = f"""
SELECT {SILVER_COLUMNS} FROM silver_employees
UNION ALL
SELECT {SILVER_COLUMNS} FROM {NEW_EMPLOYEES}"""

STRICT_LOAD_OUTCOMES = f"""
WITH judged AS {_BRONZE},
loads AS (
    SELECT load_id, min(row_seq) AS load_start, count(*) AS rows_read,
        {count_if("NOT accepted")} AS bad_rows
    FROM judged GROUP BY load_id),
inserted AS (
    SELECT arg_min(load_id, load_start) AS load_id
    FROM judged JOIN loads USING (load_id) ANTI JOIN silver_employees USING (id_funcionario)
    WHERE bad_rows = 0 GROUP BY id_funcionario)
SELECT load_id, if(bad_rows = 0, 'committed', 'refused') AS status, rows_read, bad_rows,
    coalesce(new_rows, 0) AS inserted_rows,
    ((SELECT count(*) FROM silver_employees)
        + sum(inserted_rows) OVER (ORDER BY load_start))::BIGINT AS silver_rows
FROM loads
LEFT JOIN (SELECT load_id, count(*) AS new_rows FROM inserted GROUP BY load_id) USING (load_id)"""

SILVER_AFTER_UPSERT = f"""
WITH newest AS {_LATEST_ACCEPTED}
SELECT {SILVER_COLUMNS}, 'kept' AS change_kind
FROM silver_employees ANTI JOIN newest USING (id_funcionario)
UNION ALL
SELECT {SILVER_COLUMNS}, change_kind FROM (
    SELECT n.*, CASE WHEN s.id_funcionario IS NULL THEN 'inserted'
        WHEN {_DIFFERS} THEN 'updated' ELSE 'kept' END AS change_kind
    FROM newest n LEFT JOIN silver_employees s ON s.id_funcionario = n.id_funcionario)"""

GOLD_ROWS = f"SELECT {GOLD_COLUMNS} FROM silver_employees"

SNAPSHOT_ROWS = f"SELECT {SILVER_COLUMNS} FROM silver_employees"

REPEATED_LOADS = """
WITH loads AS (
    SELECT load_id, min(row_seq) AS load_start, count(*) AS row_count,
        count(DISTINCT answers) AS distinct_rows, list(answers ORDER BY answers) AS content
    FROM (
        SELECT load_id, row_seq, struct_pack(*COLUMNS(* EXCLUDE (load_id, row_seq))) AS answers
        FROM bronze_employees)
    GROUP BY load_id)
SELECT load_id, row_count, distinct_rows,
    nullif(first(load_id) OVER (PARTITION BY content ORDER BY load_start), load_id) AS repeats_load
FROM loads"""

WHOLE_COLUMN_CASTS = union_all(map(_cast_outcome, NUMERIC_FIELDS))

REJECTED_VALUES = f"""
{union_all(map(_rejected_values, NUMERIC_FIELDS))}
UNION ALL
SELECT row_seq, 'id_funcionario', load_id, 'null_key', NULL
FROM bronze_employees WHERE employeeid IS NULL"""

LOAD_OUTCOMES = f"""
SELECT load_id, count(*) AS rows_read,
    {count_if("outcome = 'rejected'")} AS rejected_rows,
    {count_if("outcome = 'known'")} AS already_known_rows,
    {count_if("outcome = 'repeated'")} AS repeated_rows,
    {count_if("outcome = 'inserted'")} AS inserted_rows
FROM (
    SELECT load_id, CASE WHEN NOT accepted THEN 'rejected'
        WHEN id_funcionario IN (SELECT id_funcionario FROM silver_employees) THEN 'known'
        WHEN row_seq > min(row_seq) OVER (PARTITION BY accepted, id_funcionario) THEN 'repeated'
        ELSE 'inserted' END AS outcome
    FROM {_BRONZE})
GROUP BY load_id"""

IGNORED_CHANGES = f"""
WITH newest AS MATERIALIZED {_LATEST_ACCEPTED}
{union_all(map(_change_counts, SURVEY_FIELDS[1:]))}"""
