"""Expected results of the streaming plans after processing all available data, in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    DELIVERY_RECORDS,
    IS_PREDICTION_FILE,
    IS_SCORABLE,
    MESSAGE_RECORDS,
    count_if,
    score_records,
)
from emberwatch.plans.scoring_sql import HAS_JSON_FEATURES

DELIVERY_PREDICTIONS = f"""
SELECT message_id, id_funcionario, model_id, probability, prediction
FROM {score_records(DELIVERY_RECORDS)} WHERE text IS NOT NULL"""

SAVED_SCORES = (
    f"SELECT id_funcionario, probability, prediction FROM ({DELIVERY_PREDICTIONS})"
)

PREDICTION_FILE_TOTALS = f"""
SELECT file_name, {count_if("saved")} AS saved_rows, {count_if("NOT saved")} AS set_aside_rows,
    {count_if("saved AND isfinite(probability)")} AS scored_rows,
    {count_if("saved AND prediction = 1")} AS flagged_rows,
    avg(probability) FILTER (WHERE saved AND isfinite(probability)) AS mean_probability
FROM (SELECT *, {HAS_JSON_FEATURES} AS saved FROM prediction_rows WHERE {IS_PREDICTION_FILE})
GROUP BY file_name"""

HOURLY_RISK = f"""
SELECT date_trunc('hour', published_at) AS hour_start, count(*) AS messages,
    count(probability) AS scored, {count_if("prediction = 1")} AS flagged,
    avg(probability) AS mean_probability
FROM {score_records(MESSAGE_RECORDS)} GROUP BY hour_start"""

LATEST_RISK = f"""
SELECT employee_key, message_id, published_at, probability, prediction,
    min(published_at) FILTER (WHERE prediction = 1) OVER (PARTITION BY employee_key)
        AS first_flagged_at
FROM {score_records(MESSAGE_RECORDS)} WHERE employee_key IS NOT NULL AND {IS_SCORABLE}
QUALIFY row_number() OVER (
    PARTITION BY employee_key ORDER BY published_at DESC, message_id DESC) = 1"""

DEPARTMENT_RISK = f"""
SELECT published_at::DATE AS publish_date, s.id_funcionario IS NOT NULL AS known_employee,
    departamento, count(*) AS messages, {count_if("prediction = 1")} AS flagged,
    avg(probability) AS mean_probability
FROM {score_records(MESSAGE_RECORDS)} m LEFT JOIN silver_employees s ON s.id_funcionario = employee_key
WHERE {IS_SCORABLE} GROUP BY ALL"""
