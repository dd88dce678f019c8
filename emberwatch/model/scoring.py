"""The burnout model and its scoring logic, implemented as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import HOURS, has_required_inputs
from emberwatch.functions.times import in_microseconds, to_epoch_micros
from emberwatch.functions.values import array_literal, search_sorted_right, sigmoid
from emberwatch.model.categories import CategoryValues, with_category_values
from emberwatch.operators.classification import predict_label


@dataclass(frozen=True)
class BurnoutModel:
    """A logistic regression model and its preprocessing parameters.

    The log odds are the sum of the intercept, the weighted standardised hours, and each
    categorical feature's weight for the record's category. Null and unknown categories
    contribute 0. ``model_id`` and ``created_at`` are assigned when the model is published.
    """

    intercept: float
    hours_mean: float
    hours_scale: float
    hours_weight: float
    weights: CategoryValues
    model_id: int | None = None
    created_at: datetime | None = None


def score(df: DataFrame, model: BurnoutModel) -> DataFrame:
    """Add ``model_id`` to all records, and ``probability`` and ``prediction`` to scorable ones."""
    return score_by_model_index(df, [model], F.lit(0))


def score_as_of(
    df: DataFrame, versions: Sequence[BurnoutModel], timestamp: Column
) -> DataFrame:
    """Score each record with the latest version as of ``timestamp``. Pass versions oldest first."""
    created_micros = [to_epoch_micros(version.created_at) for version in versions]
    timestamped_df = df.withColumn("_moment", in_microseconds(timestamp))
    index = search_sorted_right(created_micros, F.col("_moment")) - 1
    return score_by_model_index(timestamped_df, versions, index).drop("_moment")


def score_by_model_index(
    df: DataFrame, models: Sequence[BurnoutModel], index: Column
) -> DataFrame:
    """Score each record with the model at its ``index``. Outputs are null if no model matches."""
    weighted_df, terms = with_log_odds_terms(df, models, index)
    log_odds = sum(
        terms.values(), _selected_model_value([model.intercept for model in models])
    )
    return weighted_df.select(
        *df.columns,
        _selected_model_value([model.model_id for model in models], "bigint").alias(
            "model_id"
        ),
        F.when(has_required_inputs(), sigmoid(log_odds)).alias("probability"),
    ).withColumn("prediction", predict_label(F.col("probability")))


def with_log_odds_terms(
    df: DataFrame, models: Sequence[BurnoutModel], index: Column
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the DataFrame with weight columns added, and each feature's log-odds contribution."""
    weighted_df, weights = with_category_values(
        df, [model.weights for model in models], index
    )
    centred_hours = F.col("work_hours") - _selected_model_value(
        [model.hours_mean for model in models]
    )
    hours_scale = _selected_model_value([model.hours_scale or 1.0 for model in models])
    hours_term = (
        _selected_model_value([model.hours_weight for model in models])
        * centred_hours
        / hours_scale
    )
    category_terms = {
        feature: F.coalesce(weight, F.lit(0.0)) for feature, weight in weights.items()
    }
    return weighted_df, {HOURS.feature: hours_term, **category_terms}


def _selected_model_value(values: Sequence, element_type: str = "double") -> Column:
    return F.get(array_literal(values, element_type), "_choice")
