"""Expected results of the preparation plans, in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    IS_SCORABLE,
    LINE_RECORDS,
    SILVER_RECORDS,
    sleep_band,
    count_if,
    finite,
    union_all,
)
from emberwatch.schemas import (
    DOUBLE_COLUMNS,
    NUMERIC_FEATURE_COLUMNS,
    STRING,
    SURVEY_FIELDS,
    STRING_COLUMNS,
    SurveyField,
)

_SLEEP_MEDIAN = f"(SELECT median({finite('horas_sono')}) FROM silver_employees)"


def _profile(field: SurveyField) -> str:
    is_text = field.data_type == STRING
    value = field.name if is_text else finite(field.name)
    numeric = "NULL::DOUBLE" if is_text else f"{value}::DOUBLE"
    return f"""
    SELECT '{field.name}' AS column_name, '{field.data_type.simpleString()}' AS column_type,
        count(*) AS row_count, count(*) - count({value}) AS missing_count,
        count(DISTINCT {value}) AS distinct_count,
        min({numeric}) AS min_value, max({numeric}) AS max_value, median({numeric}) AS median_value
    FROM silver_employees"""


def _segments(name: str) -> str:
    return f"""
    SELECT '{name}' AS dimension, {name} AS segment, count(*) AS people,
        sum(risco_burnout)::BIGINT AS cases, 100 * cases / people AS burnout_rate,
        100 * people / sum(people) OVER () AS people_share
    FROM silver_employees WHERE risco_burnout IN (0, 1) GROUP BY {name}"""


def _categories(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {name} AS category,
        (row_number() OVER (ORDER BY {name}) - 1)::INT AS category_no, count(*) AS row_count
    FROM silver_employees WHERE {name} IS NOT NULL GROUP BY {name}"""


def _select_finite(column_names: tuple[str, ...]) -> str:
    select_list = ", ".join(f"{finite(name)} AS {name}" for name in column_names)
    return f"(SELECT id_funcionario, {select_list} FROM silver_employees)"


def _standardized(name: str) -> str:
    stddev = f"coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)"
    return f"({name} - avg({name}) OVER ()) / {stddev} AS {name}"


COLUMN_PROFILES = union_all(map(_profile, SURVEY_FIELDS))

BURNOUT_BY_SEGMENT = union_all(
    _segments(n) for n in STRING_COLUMNS if n != "possui_acesso_terapia"
)

VOCABULARY = union_all(map(_categories, STRING_COLUMNS))

TRAINING_ROWS = f"""
SELECT * FROM (
    SELECT id_funcionario, work_hours, coalesce(sleep_band, {sleep_band(_SLEEP_MEDIAN)}) AS sleep_band,
        gender, commute_minutes, support, risco_burnout::INT AS burnout
    FROM {SILVER_RECORDS} WHERE risco_burnout IN (0, 1))
WHERE COLUMNS(*) IS NOT NULL"""

TRAINING_READINESS = f"""
WITH usable AS ({TRAINING_ROWS})
SELECT *, usable_rows >= 10 AND usable_cases NOT IN (0, usable_rows) AS trainable
FROM (
    SELECT count(*) AS total_rows, {_SLEEP_MEDIAN} AS sleep_median,
        {count_if("sleep_band IS NULL")} AS sleep_missing,
        {count_if("work_hours IS NULL")} AS hours_missing,
        {count_if("gender IS NULL")} AS gender_missing,
        {count_if("commute_minutes IS NULL")} AS commute_missing,
        {count_if("support IS NULL")} AS support_without_code,
        count(*) - {count_if("risco_burnout IN (0, 1)")} AS label_unusable,
        (SELECT count(*) FROM usable) AS usable_rows,
        (SELECT count(*) FROM usable WHERE burnout = 1) AS usable_cases
    FROM {SILVER_RECORDS})"""

MEDIAN_FILLED_MEASURES = f"""
SELECT id_funcionario,
    {", ".join(f"coalesce(m.{n}, median(m.{n}) OVER ()) AS {n}" for n in DOUBLE_COLUMNS)},
    {" + ".join(f"(m.{n} IS NULL AND count(m.{n}) OVER () > 0)::INT" for n in DOUBLE_COLUMNS)}
        AS filled_count
FROM {_select_finite(DOUBLE_COLUMNS)} m"""

STANDARDIZED_MEASURES = f"""
SELECT id_funcionario, {", ".join(map(_standardized, NUMERIC_FEATURE_COLUMNS))} FROM {_select_finite(NUMERIC_FEATURE_COLUMNS)}"""

ENCODED_LINES = f"""
WITH usable AS ({TRAINING_ROWS}),
layout AS (
    SELECT avg(work_hours) AS mean, coalesce(nullif(stddev_pop(work_hours), 0), 1) AS deviation,
        list_sort(list(DISTINCT sleep_band)) AS bands,
        list_sort(list(DISTINCT gender)) AS genders,
        list_sort(list(DISTINCT commute_minutes)) AS commutes,
        list_sort(list(DISTINCT support)) AS codes
    FROM usable)
SELECT batch_id, line_no,
    (1 + len(l.bands) + len(l.genders) + len(l.commutes) + len(l.codes))::INT AS width,
    (work_hours - l.mean) / l.deviation AS hours_scaled,
    list_filter([
        list_position(l.bands, sleep_band),
        list_position(l.genders, gender) + len(l.bands),
        list_position(l.commutes, commute_minutes) + len(l.bands) + len(l.genders),
        list_position(l.codes, support) + len(l.bands) + len(l.genders) + len(l.commutes)
    ], lambda slot: slot IS NOT NULL)::INT[] AS hot_slots
FROM (SELECT *, (SELECT layout FROM layout) AS l FROM {LINE_RECORDS} WHERE {IS_SCORABLE})"""
