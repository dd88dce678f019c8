"""Expected results of the message plans, in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    CURRENT_MODEL,
    DELIVERY_RECORDS,
    IS_SCORABLE,
    MESSAGE_RECORDS,
    SILVER_RECORDS,
    VERSIONS,
    count_if,
    number,
    score_records,
    support_code,
)

_FEATURE_VALUES = """
    unnest(['WorkHoursPerWeek', 'SleepHours', 'Gender', 'CommuteTime', 'HasMentalHealthSupport'])
        AS feature_name,
    unnest([NULL, sleep_band, gender, commute_word, support::VARCHAR]) AS word,
    unnest([work_hours, NULL, NULL, commute_minutes, NULL]) AS amount"""

_MODEL_AS_OF_PUBLISH = f"""(
    SELECT model_id FROM {VERSIONS} WHERE created_at <= published_at
    ORDER BY created_at DESC, model_id DESC LIMIT 1)"""

NORMALIZED_MESSAGES = f"""
SELECT message_id, id_funcionario, work_hours, sleep_band, gender, commute_minutes, commute_word,
    support
FROM {DELIVERY_RECORDS} WHERE doc IS NOT NULL"""

KEY_CENSUS = f"""
WITH objects AS (FROM {MESSAGE_RECORDS} WHERE doc IS NOT NULL),
members AS (
    SELECT message_id, published_at, unnest(json_keys(doc)) AS json_key,
        unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM objects)
SELECT json_key,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
    count(*) AS message_count, count(*) / (SELECT count(*) FROM objects) AS message_share,
    max(published_at) AS last_seen
FROM (FROM members QUALIFY place = max(place) OVER (PARTITION BY message_id, json_key))
GROUP BY 1, 2"""

DAILY_QUALITY = f"""
SELECT published_at::DATE AS publish_date, count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (WHERE fault = 'undecodable') AS undecodable,
    count(DISTINCT message_id) FILTER (WHERE fault = 'not_object') AS not_object,
    count(DISTINCT message_id) FILTER (WHERE fault = 'no_hours') AS no_hours,
    count(DISTINCT message_id) FILTER (WHERE fault = 'no_support_code') AS no_support_code,
    count(DISTINCT message_id) FILTER (WHERE fault IS NULL) AS scorable
FROM (
    SELECT *, CASE WHEN text IS NULL THEN 'undecodable' WHEN doc IS NULL THEN 'not_object'
        WHEN work_hours IS NULL THEN 'no_hours'
        WHEN support IS NULL THEN 'no_support_code' END AS fault
    FROM {DELIVERY_RECORDS})
GROUP BY publish_date"""

SUPPORT_SPELLINGS = f"""
SELECT origin, raw_value, count(*) AS row_count, {support_code("raw_value")} AS support_code
FROM (
    SELECT 'bronze' AS origin, hasmentalhealthsupport AS raw_value FROM bronze_employees
    UNION ALL SELECT 'silver', possui_apoio_saude_mental FROM silver_employees
    UNION ALL SELECT 'messages', support_text FROM {DELIVERY_RECORDS} WHERE doc IS NOT NULL)
GROUP BY origin, raw_value"""

UNSEEN_CATEGORIES = f"""
SELECT feature_name, word AS category, amount AS commute_minutes, count(*) AS message_count,
    min(published_at) AS first_seen
FROM (SELECT published_at, {_FEATURE_VALUES} FROM {MESSAGE_RECORDS} WHERE {IS_SCORABLE}) v
WHERE feature_name <> 'WorkHoursPerWeek' AND (word IS NOT NULL OR amount IS NOT NULL)
    AND NOT EXISTS (
        FROM model_weights w WHERE model_id = {CURRENT_MODEL} AND w.feature_name = v.feature_name
            AND (w.category = word OR {number("w.category")} = amount))
GROUP BY feature_name, word, amount"""

WEEKLY_DRIFT = f"""
WITH live AS (
    SELECT date_trunc('week', published_at)::DATE AS week_start, {_FEATURE_VALUES}
    FROM {MESSAGE_RECORDS} WHERE {IS_SCORABLE}),
baseline AS (SELECT {_FEATURE_VALUES} FROM {SILVER_RECORDS} WHERE {IS_SCORABLE}),
sides AS (
    SELECT *, true AS is_live FROM live
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT week_start) FROM live)), *, false FROM baseline),
shares AS (
    SELECT week_start, feature_name,
        {count_if("is_live")} AS seen, {count_if("NOT is_live")} AS usual,
        seen / sum(seen) OVER feature - usual / nullif(sum(usual) OVER feature, 0) AS difference
    FROM sides GROUP BY week_start, feature_name, word, amount
    WINDOW feature AS (PARTITION BY week_start, feature_name))
SELECT week_start, feature_name, sum(seen)::BIGINT AS message_count,
    sum(abs(difference)) / 2 AS distance
FROM shares GROUP BY week_start, feature_name"""

REPLAYED_SCORES = f"""
SELECT message_id, id_funcionario, model_id, probability, prediction
FROM {score_records(MESSAGE_RECORDS, _MODEL_AS_OF_PUBLISH)} WHERE {IS_SCORABLE}"""

EXACT_DAILY_REACH = """
WITH keyed AS (
    SELECT published_at::DATE AS publish_date, employee_key
    FROM topic_messages WHERE employee_key IS NOT NULL)
SELECT publish_date, count(*) AS deliveries, count(DISTINCT employee_key) AS day_employees,
    (SELECT count(DISTINCT employee_key) FROM keyed k
        WHERE k.publish_date BETWEEN d.publish_date - 6 AND d.publish_date) AS week_employees
FROM keyed d GROUP BY publish_date"""
