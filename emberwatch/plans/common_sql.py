"""DuckDB SQL fragments shared by the plans' reference queries.

The queries favour readability over speed, and read the lake's tables through views of the same
names. The functions in this module take and return SQL strings.
"""

from collections.abc import Iterable

from emberwatch.schemas import BIGINT, GOLD, SILVER, STRING, SURVEY_FIELDS, SurveyField

SILVER_COLUMNS = ", ".join(SILVER.names)
GOLD_COLUMNS = ", ".join(GOLD.names[:-1]) + ", risco_burnout::DOUBLE AS risco_burnout"
IS_SCORABLE = "work_hours IS NOT NULL AND support IS NOT NULL"
IS_PREDICTION_FILE = (
    "starts_with(file_name, 'predictions_') AND ends_with(file_name, '.csv')"
)


def count_if(condition: str) -> str:
    """Return an aggregate that counts the rows matching the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(queries)


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def number(text: str) -> str:
    """Parse the entire string as a finite number, or return null."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END)"


def parse_integer(text: str) -> str:
    """Parse the entire string as a 64-bit integer, or return null."""
    is_integer = f"regexp_full_match({text}, '[+-]?[0-9]+')"
    return f"(CASE WHEN {is_integer} THEN try_cast({text} AS BIGINT) END)"


def cast_silver_value(text: str, field: SurveyField) -> str:
    """Cast a string to the silver column's type, or return null if the cast fails."""
    if field.data_type != BIGINT:
        return text if field.data_type == STRING else number(text)
    return rf"""(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?')
        THEN try_cast(split_part({text}, '.', 1) AS BIGINT)
        ELSE try_cast(trunc({number(text)}) AS BIGINT) END)"""


def conform_to_silver(relation: str) -> str:
    """Cast silver-named string columns to their types and add ``bad_fields`` and ``accepted``."""
    casts = ", ".join(
        f"{cast_silver_value(f't.{f.name}', f)} AS {f.name}" for f in SURVEY_FIELDS
    )
    failed_cast_count = " + ".join(
        f"(t.{f.name} IS NOT NULL AND {cast_silver_value(f't.{f.name}', f)} IS NULL)::INT"
        for f in SURVEY_FIELDS
    )
    return f"""(
    SELECT *, id_funcionario IS NOT NULL AND bad_fields = 0 AS accepted
    FROM (SELECT * REPLACE ({casts}), {failed_cast_count} AS bad_fields FROM {relation} t))"""


def strict_json(text: str) -> str:
    """Return the string if it is strictly valid JSON, otherwise null.

    DuckDB's own validation accepts NaN, Infinity and trailing commas.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    extensions = r"(?i)nan|inf|,\s*[\]}]"
    is_strict = (
        f"json_valid({text}) AND NOT regexp_matches({without_strings}, '{extensions}')"
    )
    return f"(CASE WHEN {is_strict} THEN {text} END)"


def json_object(text: str) -> str:
    """Return the string if it is a single JSON object, otherwise null."""
    return (
        rf"(CASE WHEN regexp_matches({text}, '^\s*\{{') THEN {strict_json(text)} END)"
    )


def json_member(doc: str, key: str, extract_fn: str = "json_extract_string") -> str:
    """Extract a JSON member with ``extract_fn``, using the last value if the key is duplicated."""
    index = f"list_position(list_reverse(json_keys({doc})), '{key}')"
    return f"list_reverse({extract_fn}({doc}, '$.*'))[{index}]"


def json_array_member(doc: str, key: str) -> str:
    """Return the elements of a JSON member, or null if it is not an array."""
    value = json_member(doc, key, "json_extract")
    return f"(CASE WHEN json_type({value}) = 'ARRAY' THEN json_extract({value}, '$[*]') END)"


def sleep_band(hours: str) -> str:
    """Bucket hours of sleep into a sleep band."""
    return f"""(CASE WHEN {hours} <= 6 THEN '<6' WHEN {hours} <= 8 THEN '6-8'
        WHEN {hours} > 8 THEN '>8' END)"""


def support_code(text: str) -> str:
    """Encode a mental health support answer as 1 (yes), 0 (no or missing) or null (invalid)."""
    return f"""(CASE WHEN {text} IN ('Sim', 'yes') OR {number(text)} = 1 THEN 1
        WHEN {text} IS NULL OR {text} IN ('Não', 'Nao', 'no') OR {number(text)} = 0 THEN 0 END)"""


def parse_json_records(relation: str, text: str) -> str:
    """Add record columns parsed from a JSON string, and the string as ``doc`` if it is an object."""

    def coalesce_members(english_key: str, portuguese_key: str) -> str:
        return f"coalesce({json_member('doc', english_key)}, {json_member('doc', portuguese_key)})"

    return f"""(
    SELECT *,
        {parse_integer("id_text")} AS id_funcionario,
        {number("hours_text")} AS work_hours,
        coalesce({sleep_band(number("sleep_text"))}, sleep_text) AS sleep_band,
        {number("commute_text")} AS commute_minutes,
        CASE WHEN {number("commute_text")} IS NULL THEN commute_text END AS commute_word,
        {support_code("support_text")} AS support
    FROM (
        SELECT *,
            {json_member("doc", "id_funcionario")} AS id_text,
            {coalesce_members("WorkHoursPerWeek", "horas_trabalhadas_semana")} AS hours_text,
            {coalesce_members("SleepHours", "horas_sono")} AS sleep_text,
            {coalesce_members("Gender", "genero")} AS gender,
            {coalesce_members("CommuteTime", "tempo_deslocamento")} AS commute_text,
            {coalesce_members("HasMentalHealthSupport", "possui_apoio_saude_mental")} AS support_text
        FROM (SELECT *, {json_object(text)} AS doc FROM {relation})))"""


VERSIONS = "(SELECT * FROM model_versions WHERE model_name = 'burnout_model')"
CURRENT_MODEL = (
    f"(SELECT model_id FROM {VERSIONS} ORDER BY created_at DESC, model_id DESC LIMIT 1)"
)


def _weight(feature: str, condition: str) -> str:
    return f"""coalesce((SELECT sum(weight) FROM model_weights w
        WHERE w.model_id = r.model_id AND feature_name = '{feature}' AND ({condition})), 0)"""


_COMMUTE_MATCHES = f"category = commute_word OR {number('category')} = commute_minutes"
_SCALED_HOURS = "(work_hours - hours_mean) / coalesce(nullif(hours_scale, 0), 1)"

# Each feature's log-odds contribution. Expects records aliased as r and joined to model_versions.
LOG_ODDS_TERMS = {
    "WorkHoursPerWeek": f"hours_weight * {_SCALED_HOURS}",
    "SleepHours": _weight("SleepHours", "category = sleep_band"),
    "Gender": _weight("Gender", "category = gender"),
    "CommuteTime": _weight("CommuteTime", _COMMUTE_MATCHES),
    "HasMentalHealthSupport": _weight(
        "HasMentalHealthSupport", "category = support::VARCHAR"
    ),
}


def score_records(relation: str, model_id: str = CURRENT_MODEL) -> str:
    """Add ``probability`` and ``prediction``, using the ``model_id`` expression to select a model."""
    return f"""(
    SELECT *, (probability >= 0.5)::INT AS prediction
    FROM (
        SELECT r.*, CASE WHEN {IS_SCORABLE}
            THEN 1 / (1 + exp(-(intercept + {" + ".join(LOG_ODDS_TERMS.values())}))) END AS probability
        FROM (SELECT *, {model_id} AS model_id FROM {relation}) r
        LEFT JOIN model_versions USING (model_id)))"""


def ranked_auc(relation: str, group_cols: str) -> str:
    """Compute label counts and ROC AUC per group from ``label`` and ``score``, using mean ranks."""
    return f"""(
    SELECT {group_cols},
        {count_if("label = 1")} AS positives,
        {count_if("label = 0")} AS negatives,
        (sum(mean_rank * label) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mean_rank
        FROM {relation})
    GROUP BY {group_cols})"""


def edges(relation: str) -> str:
    """Compute the eleven decile edges of ``score`` for each ``run_id``."""
    return f"""(
    SELECT run_id, edge_no::INT AS edge_no, low + (high - low) * (tenths % 10) / 10 AS edge_value
    FROM (
        SELECT run_id, edge_no, edge_no * (len(scores) - 1) AS tenths,
            scores[tenths // 10 + 1] AS low, scores[(tenths + 9) // 10 + 1] AS high
        FROM (
            SELECT run_id, list(score ORDER BY score) AS scores, unnest(range(11)) AS edge_no
            FROM {relation} GROUP BY run_id)))"""


def with_deciles(relation: str) -> str:
    """Add ``decile`` to each row, excluding runs whose scores are all equal."""
    return f"""(
    WITH given AS MATERIALIZED {relation},
    cuts AS (
        SELECT run_id, list(DISTINCT edge_value) AS cuts, min(edge_value) AS lowest
        FROM {edges("given")} GROUP BY run_id HAVING lowest < max(edge_value))
    SELECT given.*,
        (10 - len(list_filter(cuts, lambda cut: cut > lowest AND cut < score)))::INT AS decile
    FROM given JOIN cuts USING (run_id))"""


DELIVERY_RECORDS = parse_json_records(
    "(SELECT *, try(decode(payload)) AS text FROM topic_messages)", "text"
)
MESSAGE_RECORDS = f"(SELECT DISTINCT ON (message_id) * FROM {DELIVERY_RECORDS})"
LINE_RECORDS = parse_json_records("batch_lines", "line_text")
SILVER_RECORDS = f"""(
    SELECT *, horas_trabalhadas_semana AS work_hours, {sleep_band(finite("horas_sono"))} AS sleep_band,
        genero AS gender, {finite("tempo_deslocamento")} AS commute_minutes,
        NULL::VARCHAR AS commute_word, {support_code("possui_apoio_saude_mental")} AS support
    FROM silver_employees)"""
