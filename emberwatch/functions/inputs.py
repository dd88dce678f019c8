"""The burnout model's five input features, with parsing shared by training and scoring.

A *record* is a row with the columns in ``RECORD_COLUMNS``, whether it came from a message, a
request or the silver table. It is *scorable* if its work hours and support code are non-null.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberwatch.functions.values import parse_number, to_binary_label
from emberwatch.schemas import EMPLOYEE_ID


class ModelInput(NamedTuple):
    """A model input's feature name (also its English key) and its Portuguese key."""

    feature: str
    silver_name: str


HOURS = ModelInput("WorkHoursPerWeek", "horas_trabalhadas_semana")
SLEEP = ModelInput("SleepHours", "horas_sono")
GENDER = ModelInput("Gender", "genero")
COMMUTE = ModelInput("CommuteTime", "tempo_deslocamento")
SUPPORT = ModelInput("HasMentalHealthSupport", "possui_apoio_saude_mental")
MODEL_INPUTS = (HOURS, SLEEP, GENDER, COMMUTE, SUPPORT)

INPUT_COLUMNS = (
    "work_hours",
    "sleep_band",
    "gender",
    "commute_minutes",
    "commute_word",
    "support",
)
RECORD_COLUMNS = (EMPLOYEE_ID, *INPUT_COLUMNS)

# Recognised yes/no values for the mental health support question.
SUPPORT_YES = ("Sim", "yes")
SUPPORT_NO = ("Não", "Nao", "no")


def sleep_band(hours: Column) -> Column:
    """Bin nightly sleep hours. Upper bounds are inclusive, so 6 hours maps to ``<6``."""
    return F.when(hours <= 6, "<6").when(hours <= 8, "6-8").when(hours > 8, ">8")


def support_code(text: Column) -> Column:
    """Encode a recognised yes/no or numeric 1/0 answer as 1 or 0; 0 if missing, null if invalid."""
    return (
        F.when(text.isNull() | text.isin(*SUPPORT_NO), 0)
        .when(text.isin(*SUPPORT_YES), 1)
        .otherwise(to_binary_label(parse_number(text)))
    )


def has_required_inputs() -> Column:
    """Return whether a record's required model inputs are non-null."""
    return F.col("work_hours").isNotNull() & F.col("support").isNotNull()


def commute_category(minutes: Column, text: Column) -> Column:
    """Return the commute as a string, normalising numbers. Adding zero turns -0.0 into 0.0."""
    return F.coalesce((minutes + 0.0).cast("string"), text)


def categories() -> dict[str, Column]:
    """Map each categorical feature name to a string expression for its category."""
    return {
        SLEEP.feature: F.col("sleep_band"),
        GENDER.feature: F.col("gender"),
        COMMUTE.feature: commute_category(
            F.col("commute_minutes"), F.col("commute_word")
        ),
        SUPPORT.feature: F.col("support").cast("string"),
    }


def report_category_columns() -> list[Column]:
    """Return report columns that move numeric commutes from ``category`` to ``commute_minutes``."""
    category = F.col("category")
    minutes = F.when(F.col("feature_name") == COMMUTE.feature, parse_number(category))
    return [
        F.when(minutes.isNull(), category).alias("category"),
        minutes.alias("commute_minutes"),
    ]


def features_json() -> Column:
    """Serialise a record's five inputs to a JSON object keyed by feature name, including nulls."""

    def build_json(commute_col: str) -> Column:
        columns = ("work_hours", "sleep_band", "gender", commute_col, "support")
        return _to_json_object(dict(zip(MODEL_INPUTS, columns, strict=True)))

    is_text = F.col("commute_word").isNotNull()
    return F.when(is_text, build_json("commute_word")).otherwise(
        build_json("commute_minutes")
    )


def _to_json_object(columns: Mapping[ModelInput, str]) -> Column:
    fields = [
        F.col(name).alias(model_input.feature) for model_input, name in columns.items()
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
