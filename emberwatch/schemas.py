"""Column names and schemas for the survey, its derived tables, and the scoring data."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(*fields: StructField, **types: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


class SurveyField(NamedTuple):
    """Mapping from a survey question's CSV header to its silver column name and type."""

    header: str
    name: str
    data_type: DataType


# Survey fields, in the column order of the silver table.
SURVEY_FIELDS = (
    SurveyField("EmployeeID", "id_funcionario", BIGINT),
    SurveyField("Age", "idade", BIGINT),
    SurveyField("Gender", "genero", STRING),
    SurveyField("Country", "pais", STRING),
    SurveyField("JobRole", "cargo", STRING),
    SurveyField("Department", "departamento", STRING),
    SurveyField("YearsAtCompany", "anos_na_empresa", BIGINT),
    SurveyField("WorkHoursPerWeek", "horas_trabalhadas_semana", BIGINT),
    SurveyField("RemoteWork", "trabalho_remoto", STRING),
    SurveyField("BurnoutLevel", "nivel_estresse_burnout", DOUBLE),
    SurveyField("JobSatisfaction", "satisfacao_trabalho", DOUBLE),
    SurveyField("StressLevel", "nivel_estresse", DOUBLE),
    SurveyField("ProductivityScore", "pontuacao_produtividade", DOUBLE),
    SurveyField("SleepHours", "horas_sono", DOUBLE),
    SurveyField("PhysicalActivityHrs", "horas_atividade_fisica", DOUBLE),
    SurveyField("CommuteTime", "tempo_deslocamento", DOUBLE),
    SurveyField("HasMentalHealthSupport", "possui_apoio_saude_mental", STRING),
    SurveyField("ManagerSupportScore", "pontuacao_suporte_gestor", DOUBLE),
    SurveyField("HasTherapyAccess", "possui_acesso_terapia", STRING),
    SurveyField("MentalHealthDaysOff", "dias_afastamento_saude_mental", BIGINT),
    SurveyField("SalaryRange", "faixa_salarial", STRING),
    SurveyField("WorkLifeBalanceScore", "pontuacao_equilibrio_vida_trabalho", DOUBLE),
    SurveyField("TeamSize", "tamanho_equipe", BIGINT),
    SurveyField("CareerGrowthScore", "pontuacao_crescimento_carreira", DOUBLE),
    SurveyField("BurnoutRisk", "risco_burnout", BIGINT),
)

EMPLOYEE_ID = "id_funcionario"
BURNOUT_RISK = "risco_burnout"
COMMENT_HEADER = "FreeText"
# Ingestion metadata on every bronze row: its arrival sequence number and load ID.
ARRIVAL_COLUMNS = ("row_seq", "load_id")

SILVER_NAMES = {field.header: field.name for field in SURVEY_FIELDS}
SURVEY_HEADERS = tuple(SILVER_NAMES)
NUMERIC_FIELDS = tuple(field for field in SURVEY_FIELDS if field.data_type != STRING)
NUMERIC_FEATURE_COLUMNS = tuple(
    f.name for f in NUMERIC_FIELDS if f.name not in (EMPLOYEE_ID, BURNOUT_RISK)
)
DOUBLE_COLUMNS = tuple(
    field.name for field in SURVEY_FIELDS if field.data_type == DOUBLE
)
STRING_COLUMNS = tuple(
    field.name for field in SURVEY_FIELDS if field.data_type == STRING
)

SILVER = build_schema(**{field.name: field.data_type for field in SURVEY_FIELDS})

GOLD = build_schema(
    id_funcionario=BIGINT,
    idade=BIGINT,
    genero=STRING,
    pais=STRING,
    cargo=STRING,
    departamento=STRING,
    anos_na_empresa=BIGINT,
    horas_trabalhadas_semana=BIGINT,
    trabalho_remoto=STRING,
    tempo_deslocamento=DOUBLE,
    possui_apoio_saude_mental=STRING,
    faixa_salarial=STRING,
    tamanho_equipe=BIGINT,
    risco_burnout=DOUBLE,
)

# The columns after predicted_at record lineage; each writer populates the ones that apply to it.
PREDICTIONS = build_schema(
    id_pred=STRING,
    id_funcionario=BIGINT,
    prediction=INT,
    probability=DOUBLE,
    raw_features=STRING,
    predicted_at=TIMESTAMP,
    model_id=BIGINT,
    message_id=BIGINT,
    raw_message=STRING,
    file_name=STRING,
    file_part=STRING,
    line_no=BIGINT,
)

# Schema of a prediction file. batch_id and line_no identify the input line that was scored.
PREDICTION_FILE = build_schema(
    batch_id=BIGINT,
    line_no=BIGINT,
    id_funcionario=BIGINT,
    raw_text=STRING,
    probability=DOUBLE,
    prediction=INT,
    raw_features=STRING,
    predicted_at=TIMESTAMP,
)

BUCKET_OBJECTS = build_schema(
    object_id=BIGINT, object_name=STRING, last_modified=TIMESTAMP, header_line=STRING
)
SURVEY_LINES = build_schema(object_id=BIGINT, line_no=BIGINT, line_text=STRING)
DELIVERIES = build_schema(
    message_id=BIGINT, employee_key=BIGINT, published_at=TIMESTAMP, payload=BinaryType()
)
INGEST_LOG = build_schema(
    message_id=BIGINT,
    payload_kind=STRING,
    raw_message=STRING,
    key_count=INT,
    json_line=STRING,
)
BATCH_LINES = build_schema(batch_id=BIGINT, line_no=BIGINT, line_text=STRING)
SCORER_CALLS = build_schema(
    call_id=BIGINT,
    called_at=TIMESTAMP,
    request_body=STRING,
    http_status=INT,
    response_body=STRING,
)
PREDICTION_ROWS = build_schema(
    file_name=STRING,
    line_no=BIGINT,
    id_funcionario=BIGINT,
    prediction=DOUBLE,
    probability=DOUBLE,
    raw_features=STRING,
    predicted_at=TIMESTAMP,
)
# A prediction file may be a directory of part files, with line numbers restarting in each part.
PREDICTION_LINES = build_schema(*PREDICTION_ROWS, file_part=STRING)
HOLDOUT_SCORES = build_schema(
    run_id=BIGINT, id_funcionario=BIGINT, true_burnout=INT, probability_score=DOUBLE
)
MODEL_VERSIONS = build_schema(
    model_id=BIGINT,
    model_name=STRING,
    created_at=TIMESTAMP,
    intercept=DOUBLE,
    hours_mean=DOUBLE,
    hours_scale=DOUBLE,
    hours_weight=DOUBLE,
)
MODEL_WEIGHTS = build_schema(
    model_id=BIGINT, feature_name=STRING, category=STRING, weight=DOUBLE
)
# model_id is null if the run published no model. current_auc is set only for challenger runs.
TRAINING_RUNS = build_schema(
    run_id=BIGINT,
    model_name=STRING,
    model_id=BIGINT,
    created_at=TIMESTAMP,
    test_share=DOUBLE,
    seed=BIGINT,
    source=STRING,
    train_rows=BIGINT,
    test_rows=BIGINT,
    roc_auc=DOUBLE,
    current_auc=DOUBLE,
    published=BOOLEAN,
)
