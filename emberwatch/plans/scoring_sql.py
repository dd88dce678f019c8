"""Expected results of the scoring plans, in DuckDB SQL."""

from emberwatch.plans.common_sql import (
    CURRENT_MODEL,
    IS_PREDICTION_FILE,
    IS_SCORABLE,
    LINE_RECORDS,
    SILVER_RECORDS,
    LOG_ODDS_TERMS,
    VERSIONS,
    count_if,
    finite,
    json_object,
    json_array_member,
    json_member,
    number,
    ranked_auc,
    parse_json_records,
    score_records,
    strict_json,
    with_deciles,
)
from emberwatch.reports.workforce import FACTOR_COLUMNS

HAS_JSON_FEATURES = (
    f"(raw_features IS NULL OR {strict_json('raw_features')} IS NOT NULL)"
)

_SCORABLE_EMPLOYEES = f"(FROM {SILVER_RECORDS} WHERE {IS_SCORABLE})"

_CALLS = f"""(
    SELECT *, {json_array_member("request", "instances")} AS instances,
        {json_array_member("answer", "predictions")} AS predictions,
        {json_array_member("answer", "probabilities")} AS probabilities,
        {json_array_member("answer", "items")} AS items
    FROM (
        SELECT *, {json_object("request_body")} AS request,
            CASE WHEN http_status < 400 THEN {json_object("response_body")} END AS answer
        FROM scorer_calls))"""

_INSTANCES = f"""(
    SELECT *, generate_subscripts(instances, 1)::INT AS instance_no,
        unnest(instances)::VARCHAR AS instance
    FROM {_CALLS})"""


def _compare_scores(relation: str, group_key: str) -> str:
    return f"""
SELECT {group_key}, count(*) AS compared, avg(earlier) AS earlier_mean,
    avg(probability) AS current_mean, avg(abs(probability - earlier)) AS mean_difference,
    {count_if("earlier < 0.5 AND probability >= 0.5")} AS newly_flagged,
    {count_if("earlier >= 0.5 AND probability < 0.5")} AS no_longer_flagged
FROM {relation} WHERE isfinite(earlier) AND probability IS NOT NULL GROUP BY {group_key}"""


WORKFORCE_SCORES = f"""
SELECT id_funcionario, model_id, probability, prediction FROM {score_records(SILVER_RECORDS)}"""

WORKFORCE_DECILES = f"""
WITH risks AS (
    SELECT 0 AS run_id, probability AS score, risco_burnout FROM {score_records(_SCORABLE_EMPLOYEES)})
SELECT decile, count(*) AS people, {count_if("risco_burnout IN (0, 1)")} AS labelled,
    {count_if("risco_burnout = 1")} AS cases,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    100 * cases / nullif(labelled, 0) AS burnout_rate,
    100 * sum(cases) OVER (ORDER BY decile) / nullif(sum(cases) OVER (), 0) AS cases_captured
FROM {with_deciles("(FROM risks)")} GROUP BY decile"""

TOP_RISKS = f"""
SELECT departamento,
    row_number() OVER (PARTITION BY departamento ORDER BY probability DESC, id_funcionario)::INT
        AS risk_rank,
    id_funcionario, probability, count(*) OVER (PARTITION BY departamento) AS department_size
FROM {score_records(_SCORABLE_EMPLOYEES)} QUALIFY risk_rank <= 10"""

_FACTORS = ", ".join(
    f"exp({key}_term - avg({key}_term) OVER ()) AS {name}"
    for key, name in FACTOR_COLUMNS.items()
)
_MAX_FACTOR = f"greatest({', '.join(FACTOR_COLUMNS.values())})"
_DRIVERS = " ".join(
    f"WHEN {n} >= {_MAX_FACTOR} - 1e-9 THEN '{k}'" for k, n in FACTOR_COLUMNS.items()
)

EXPLAINED_SCORES = f"""
WITH terms AS (
    SELECT id_funcionario, probability,
        {", ".join(f"{term} AS {feature}_term" for feature, term in LOG_ODDS_TERMS.items())}
    FROM {score_records(_SCORABLE_EMPLOYEES)} r JOIN model_versions USING (model_id))
SELECT *, CASE {_DRIVERS} END AS main_driver
FROM (SELECT id_funcionario, probability, {_FACTORS} FROM terms)"""

VERSION_BACKTEST = f"""
WITH labelled AS (FROM {_SCORABLE_EMPLOYEES} WHERE risco_burnout IN (0, 1)),
trials AS (
    SELECT model_id, risco_burnout AS label, probability AS score, prediction,
        max(prediction) FILTER (WHERE model_id = {CURRENT_MODEL})
            OVER (PARTITION BY id_funcionario) AS current_prediction
    FROM {score_records("labelled", f"unnest((SELECT list(model_id) FROM {VERSIONS}))")})
SELECT model_id, model_id = {CURRENT_MODEL} AS is_current, count(label) AS row_count,
    {count_if("prediction = 1")} AS flagged, avg((prediction = label)::INT) AS accuracy,
    any_value(roc_auc) AS roc_auc,
    {count_if("prediction <> current_prediction")} AS changed_decisions
FROM {VERSIONS}
LEFT JOIN trials USING (model_id)
LEFT JOIN {ranked_auc("trials", "model_id")} USING (model_id)
GROUP BY model_id"""

LINE_PREDICTIONS = rf"""
SELECT batch_id, line_no, id_funcionario,
    CASE WHEN doc IS NULL THEN trim(line_text, E' \t\r\n') END AS raw_text, probability, prediction
FROM {score_records(LINE_RECORDS)}"""

LATEST_FILE_PREDICTIONS = f"""
SELECT file_name, line_no, id_funcionario,
    CASE prediction WHEN 0 THEN 0 WHEN 1 THEN 1 END AS prediction,
    {finite("probability")} AS probability, raw_features, predicted_at
FROM prediction_rows
WHERE file_name = (SELECT max(file_name) FROM prediction_rows WHERE {IS_PREDICTION_FILE})
    AND {HAS_JSON_FEATURES}"""

LATEST_PER_EMPLOYEE = f"""
SELECT id_funcionario, predicted_at, probability,
    lag(probability) OVER history AS previous_probability,
    count(*) OVER employee AS prediction_count, max(probability) OVER employee AS max_probability
FROM prediction_rows
WHERE {IS_PREDICTION_FILE} AND id_funcionario IS NOT NULL AND predicted_at IS NOT NULL
    AND isfinite(probability)
WINDOW employee AS (PARTITION BY id_funcionario),
    history AS (PARTITION BY id_funcionario ORDER BY predicted_at, file_name, line_no)
QUALIFY row_number() OVER history = prediction_count"""

RISK_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(lag(probability) OVER history < 0.5, true) AS opens,
        CASE WHEN lead(probability) OVER history < 0.5 THEN lead(predicted_at) OVER history END
            AS cleared_at
    FROM prediction_rows
    WHERE {IS_PREDICTION_FILE} AND id_funcionario IS NOT NULL AND predicted_at IS NOT NULL
        AND isfinite(probability)
    WINDOW history AS (PARTITION BY id_funcionario ORDER BY predicted_at, file_name, line_no)),
flagged AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY id_funcionario ORDER BY predicted_at, file_name, line_no)::BIGINT AS episode_no
    FROM marked WHERE probability >= 0.5)
SELECT id_funcionario, episode_no, min(predicted_at) AS started_at,
    max(predicted_at) AS last_flagged_at, count(*) AS prediction_count,
    max(probability) AS peak_probability, max(cleared_at) AS cleared_at
FROM flagged GROUP BY id_funcionario, episode_no"""

DAILY_AGREEMENT = f"""
WITH judged AS (
    SELECT predicted_at::DATE AS predicted_date, id_funcionario, prediction,
        probability AS score, risco_burnout AS label
    FROM prediction_rows JOIN silver_employees USING (id_funcionario)
    WHERE {IS_PREDICTION_FILE} AND prediction IN (0, 1) AND isfinite(probability)
        AND predicted_at IS NOT NULL AND risco_burnout IN (0, 1))
SELECT predicted_date, count(DISTINCT id_funcionario) AS employees,
    {count_if("prediction = 1 AND label = 1")} AS true_positives,
    {count_if("prediction = 1 AND label = 0")} AS false_positives,
    {count_if("prediction = 0 AND label = 1")} AS false_negatives,
    {count_if("prediction = 0 AND label = 0")} AS true_negatives,
    any_value(roc_auc) AS roc_auc
FROM judged JOIN {ranked_auc("judged", "predicted_date")} USING (predicted_date)
GROUP BY predicted_date"""

SERVED_INSTANCES = f"""
SELECT call_id, instance_no, if(probability IS NULL, 'unscorable', 'ok') AS status,
    model_id, probability, prediction
FROM {score_records(parse_json_records(f"(SELECT call_id, instance_no, instance FROM {_INSTANCES})", "instance"))}
UNION ALL
SELECT call_id, 0, 'bad_request', {CURRENT_MODEL}, NULL, NULL
FROM {_CALLS} WHERE instances IS NULL"""

ALIGNED_ANSWERS = f"""
SELECT call_id, instance_no,
    CASE {number("said")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS prediction,
    {number("chance")} AS probability
FROM (
    SELECT call_id, instance_no,
        len(predictions) > 0 AND (probabilities IS NOT NULL
            OR NOT list_contains(json_keys(answer), 'probabilities')) AS in_lists,
        if(in_lists, json_extract_string(predictions[instance_no], '$'),
            {json_member("items[instance_no]", "prediction")}) AS said,
        if(in_lists, json_extract_string(probabilities[instance_no], '$'),
            {json_member("items[instance_no]", "probability")}) AS chance
    FROM {_INSTANCES})"""

SCORER_HEALTH = f"""
SELECT called_at::DATE AS call_date, count(*) AS calls,
    {count_if("http_status IS NULL")} AS timeouts, {count_if("http_status >= 400")} AS http_errors,
    coalesce(sum(sent), 0)::BIGINT AS instances_sent,
    coalesce(sum(answered), 0)::BIGINT AS instances_scored,
    instances_scored / nullif(instances_sent, 0) AS coverage
FROM scorer_calls LEFT JOIN (
    SELECT call_id, count(*) AS sent, count(probability) AS answered
    FROM ({ALIGNED_ANSWERS}) GROUP BY call_id) USING (call_id)
GROUP BY call_date"""

_STORED_PREDICTIONS = f"""(
    SELECT file_name, probability AS earlier, raw_features
    FROM prediction_rows WHERE {IS_PREDICTION_FILE})"""

RESCORED_HISTORY = _compare_scores(
    score_records(parse_json_records(_STORED_PREDICTIONS, "raw_features")), "file_name"
)

_PAIRED_SCORES = f"""(
    SELECT called_at::DATE AS call_date, remote.probability AS earlier, served.probability
    FROM ({ALIGNED_ANSWERS}) remote
    JOIN ({SERVED_INSTANCES}) served USING (call_id, instance_no)
    JOIN scorer_calls USING (call_id))"""

SCORER_AGREEMENT = _compare_scores(_PAIRED_SCORES, "call_date")
