"""Expected results of the survey file plans, expressed in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    GOLD_COLUMNS,
    SILVER_COLUMNS,
    sleep_band,
    conform_to_silver,
    count_if,
    parse_integer,
    number,
    support_code,
)
from emberwatch.schemas import SURVEY_FIELDS, SURVEY_HEADERS

_MAIN_OBJECT = "object_name = 'mental_health_workplace_survey.csv'"


def _split_csv_fields(line: str) -> str:
    field = '("([^"]|"")*"|[^,"]*)'
    return f"""(CASE WHEN regexp_full_match({line}, '{field}(,{field})*') THEN list_transform(
        regexp_extract_all(',' || {line}, ',{field}', 1),
        lambda raw: nullif(if(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')) END)"""


_OBJECTS = f"""(
    SELECT *, {_split_csv_fields("header_line")} AS header
    FROM bucket_objects WHERE ends_with(lower(object_name), '.csv'))"""

_LINES = f"""(
    SELECT *, {_split_csv_fields("line_text")} AS fields,
        coalesce(len(fields) = len(header), false) AS well_formed
    FROM survey_lines JOIN {_OBJECTS} USING (object_id))"""

_CELLS = f"""(
    SELECT object_id, object_name, header, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(header) AS column_name, unnest(fields) AS value
    FROM {_LINES} WHERE well_formed)"""

_COLUMNS = f"""(
    SELECT object_id, object_name, column_no, column_name,
        column_no = list_position(header, column_name) AS is_first_of_name,
        CASE count(value)
            WHEN 0 THEN 'TEXT'
            WHEN count({parse_integer("value")}) THEN 'BIGINT'
            WHEN count({number("value")}) THEN 'DOUBLE'
            WHEN {count_if("lower(value) IN ('true', 'false')")} THEN 'BOOLEAN'
            ELSE 'TEXT' END AS column_type,
        count(value) AS value_count,
        count(*) AS row_count,
        sum({number("value")}) AS total,
        coalesce(sum(length(value)), 0)::BIGINT AS characters
    FROM {_CELLS} GROUP BY object_id, object_name, column_no, column_name, header)"""

_LOADED_COLUMNS = f"""(
    SELECT object_name, column_no, column_name, column_type, row_count,
        row_count - value_count AS null_count,
        CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN total END AS number_sum,
        CASE WHEN column_type = 'TEXT' THEN characters END AS text_chars
    FROM {_COLUMNS} WHERE is_first_of_name)"""

_TEXTS = ", ".join(
    f"CASE WHEN well_formed THEN fields[list_position(header, '{header}')] END AS {name}"
    for header, name, _ in SURVEY_FIELDS
)
_SURVEYS = conform_to_silver(f"(SELECT *, {_TEXTS} FROM {_LINES})")

MAIN_FILE_COLUMNS = (
    f"SELECT * EXCLUDE (object_name) FROM {_LOADED_COLUMNS} WHERE {_MAIN_OBJECT}"
)

_LATEST_OBJECT = f"""object_name = (
    SELECT object_name FROM {_OBJECTS} ORDER BY last_modified DESC, object_name LIMIT 1)"""

NEWEST_FILE_COLUMNS = f"SELECT * FROM {_LOADED_COLUMNS} WHERE {_LATEST_OBJECT}"

INFERRED_COLUMN_TYPES = f"""
SELECT object_id, column_no, column_name, column_type, value_count,
    coalesce(column_name IN {SURVEY_HEADERS}, false) AS known_column
FROM {_COLUMNS}"""

LINES_AS_SILVER = f"""
SELECT object_id, line_no, well_formed, CASE WHEN well_formed THEN bad_fields END AS bad_fields,
    {SILVER_COLUMNS}
FROM {_SURVEYS}"""

APPENDED_OBJECTS = f"""
WITH bronze_types AS (SELECT column_name AS name, column_type FROM (DESCRIBE bronze_employees)),
unreadable AS (
    SELECT object_id FROM {_CELLS} JOIN bronze_types ON name = lower(column_name)
    WHERE column_no = list_position(header, column_name) AND value IS NOT NULL
        AND (column_type = 'BIGINT' AND {parse_integer("value")} IS NULL
            OR column_type = 'DOUBLE' AND {number("value")} IS NULL)),
verdicts AS (
    SELECT object_id, object_name,
        CASE WHEN lines IS NULL THEN 'empty'
            WHEN NOT all_well_formed THEN 'malformed'
            WHEN list_count(header) < len(header)
                OR NOT list_has_all({[*SURVEY_HEADERS, "FreeText"]}, header) THEN 'unknown_column'
            WHEN object_id IN (FROM unreadable) THEN 'bad_value'
            ELSE 'appended' END AS status,
        coalesce(lines, 0) AS line_count
    FROM {_OBJECTS} LEFT JOIN (
        SELECT object_id, count(*) AS lines, bool_and(well_formed) AS all_well_formed
        FROM {_LINES} GROUP BY object_id) USING (object_id))
SELECT *, if(status = 'appended', line_count, 0) AS appended_rows,
    (sum(appended_rows) OVER () + (SELECT count(*) FROM bronze_employees))::BIGINT AS bronze_rows
FROM verdicts"""

GOLD_AFTER_MAIN_FILE = f"""
SELECT {GOLD_COLUMNS} FROM silver_employees
UNION ALL
SELECT {GOLD_COLUMNS} FROM {_SURVEYS} ANTI JOIN silver_employees USING (id_funcionario)
WHERE accepted AND {_MAIN_OBJECT}
QUALIFY row_number() OVER (PARTITION BY id_funcionario ORDER BY line_no) = 1"""

GOLD_FROM_ALL_FILES = f"""
SELECT {GOLD_COLUMNS}, object_id, line_no FROM {_SURVEYS} WHERE accepted
QUALIFY row_number() OVER (
    PARTITION BY id_funcionario ORDER BY last_modified, object_name, line_no) = 1"""

GOLD_AFTER_NEWEST_FILE = f"""
SELECT {GOLD_COLUMNS}, NULL::VARCHAR AS object_name, NULL::BIGINT AS line_no FROM silver_employees
UNION ALL
SELECT {GOLD_COLUMNS}, object_name, line_no
FROM {_SURVEYS} ANTI JOIN silver_employees USING (id_funcionario)
WHERE accepted AND {_LATEST_OBJECT}
QUALIFY row_number() OVER (PARTITION BY id_funcionario ORDER BY line_no) = 1"""

TRAINING_LINES = f"""
WITH answers AS (SELECT object_id, line_no, {_TEXTS} FROM {_LINES} WHERE well_formed),
inputs AS (
    SELECT object_id, line_no, {number("horas_trabalhadas_semana")} AS work_hours,
        coalesce({sleep_band(number("horas_sono"))}, horas_sono, {sleep_band("usual_sleep")}) AS sleep_band,
        genero AS gender,
        coalesce(({number("tempo_deslocamento")} + 0)::VARCHAR, tempo_deslocamento) AS commute,
        {support_code("possui_apoio_saude_mental")} AS support, {number("risco_burnout")} AS burnout
    FROM answers, (SELECT median({number("horas_sono")}) AS usual_sleep FROM answers))
FROM inputs WHERE COLUMNS(*) IS NOT NULL AND burnout IN (0, 1)"""
