"""DuckDB reference queries for the evaluation plans."""

from emberwatch.plans.common_sql import (
    count_if,
    edges,
    finite,
    ranked_auc,
    with_deciles,
)

_VALID_SCORES = """(
    SELECT run_id, id_funcionario, true_burnout AS label, probability_score AS score
    FROM holdout_scores WHERE true_burnout IN (0, 1) AND isfinite(probability_score))"""


def _class_scores(true_positives: str, predicted: str, actual: str) -> str:
    return f"""coalesce({true_positives} / nullif({predicted}, 0), 0) AS precision_score,
    coalesce({true_positives} / nullif({actual}, 0), 0) AS recall_score,
    coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
        AS f1_score"""


AUC_BY_RUN = f"""
SELECT run_id, coalesce(a.positives, 0) AS positives, coalesce(a.negatives, 0) AS negatives,
    all_rows - coalesce(a.positives + a.negatives, 0) AS ignored_rows, roc_auc
FROM (SELECT run_id, count(*) AS all_rows FROM holdout_scores GROUP BY run_id)
LEFT JOIN {ranked_auc(_VALID_SCORES, "run_id")} a USING (run_id)"""

AUC_BY_DEPARTMENT = f"""
WITH placed AS (FROM {_VALID_SCORES} JOIN silver_employees USING (id_funcionario))
SELECT * FROM {ranked_auc("placed", "run_id, departamento")}"""

ROC_POINTS = f"""
WITH steps AS (
    SELECT run_id, score, {count_if("label = 0")} AS zeros, {count_if("label = 1")} AS ones
    FROM {_VALID_SCORES} GROUP BY run_id, score),
kept AS (
    SELECT run_id, score AS threshold,
        sum(zeros) OVER falling / sum(zeros) OVER run AS fpr,
        sum(ones) OVER falling / sum(ones) OVER run AS tpr
    FROM steps
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY sum(zeros) OVER run > 0 AND sum(ones) OVER run > 0
        AND (row_number() OVER falling = 1
            OR [zeros, ones] IS DISTINCT FROM lead([zeros, ones]) OVER falling))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point_no,
    threshold, fpr, tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM kept"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, class, hits, support, {_class_scores("hits", "predicted", "support")}
    FROM (
        SELECT run_id, class, {count_if("label = class AND said = class")} AS hits,
            {count_if("said = class")} AS predicted, {count_if("label = class")} AS support
        FROM (SELECT *, (score >= 0.5)::INT AS said, unnest([0, 1]) AS class FROM {_VALID_SCORES})
        GROUP BY run_id, class))
SELECT run_id, if(class = 1, 'Burnout', 'NoBurnout') AS report_row,
    precision_score, recall_score, f1_score, support
FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id"""

_FLAGGED = "true_positives + false_positives"
_CASES = "true_positives + false_negatives"

THRESHOLD_SWEEP = f"""
SELECT *, {_class_scores("true_positives", _FLAGGED, _CASES)}
FROM (
    SELECT run_id, threshold_percent,
        {count_if("flagged AND label = 1")} AS true_positives,
        {count_if("flagged AND label = 0")} AS false_positives,
        {count_if("NOT flagged AND label = 1")} AS false_negatives,
        {count_if("NOT flagged AND label = 0")} AS true_negatives
    FROM (
        SELECT *, score >= threshold_percent / 100 AS flagged
        FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_percent FROM {_VALID_SCORES}))
    GROUP BY run_id, threshold_percent)"""

CALIBRATION = f"""
SELECT run_id, greatest(1, least(10, floor(score * 10) + 1))::INT AS band, count(*) AS people,
    avg(score) AS predicted_rate, avg(label) AS observed_rate,
    avg((score - label) ^ 2) AS brier_score
FROM {_VALID_SCORES} GROUP BY run_id, band"""

DECILE_TABLE = f"""
SELECT run_id, decile, count(*) AS people, sum(label)::BIGINT AS cases,
    min(score) AS min_score, max(score) AS max_score, 100 * cases / people AS burnout_rate,
    100 * people / sum(people) OVER (PARTITION BY run_id) AS people_share
FROM {with_deciles(_VALID_SCORES)} GROUP BY run_id, decile"""

ASSIGNED_DECILES = f"""
SELECT h.run_id, id_funcionario, true_burnout, {finite("probability_score")} AS probability_score,
    decile
FROM holdout_scores h
LEFT JOIN (SELECT DISTINCT run_id, label, score, decile FROM {with_deciles(_VALID_SCORES)}) d
    ON d.run_id = h.run_id AND label = true_burnout AND score = probability_score"""

DECILE_EDGES = f"""
SELECT *,
    (SELECT count(*) FROM {_VALID_SCORES} u WHERE u.run_id = e.run_id AND score <= edge_value)
        AS rows_up_to,
    edge_value IS NOT DISTINCT FROM lag(edge_value) OVER (PARTITION BY run_id ORDER BY edge_no)
        AS repeated_edge
FROM {edges(_VALID_SCORES)} e"""
