"""Exploratory model fitting and diagnostics, separate from the regular training pipeline."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.inputs import HOURS, INPUT_COLUMNS, report_category_columns
from emberwatch.functions.values import any_of, finite_or_null
from emberwatch.model.features import (
    ALL_ROWS_GROUP,
    LABEL,
    is_trainable,
    binary_label,
    require_trainable,
    build_training_table,
)
from emberwatch.model.fitting import Trainer
from emberwatch.model.scoring import score_by_model_index
from emberwatch.model.store import MODEL_NAME, ModelStore
from emberwatch.operators.columns import ScalerParams, fit_scalers, standardize
from emberwatch.operators.frames import create_local_df, sum_aggregates
from emberwatch.operators.logistic import fit_numeric
from emberwatch.operators.roc import LABEL_COUNTS, merge_counts, roc_auc
from emberwatch.operators.splits import DEFAULT_SEED, with_fold
from emberwatch.schemas import (
    BIGINT,
    DOUBLE,
    EMPLOYEE_ID,
    NUMERIC_FEATURE_COLUMNS,
    STRING,
    build_schema,
)
from emberwatch.session import checkpoint

DEFAULT_FOLDS = 5

_log = logging.getLogger(__name__)


class CrossValidationResult(NamedTuple):
    """Each usable employee's ``fold`` and out-of-fold ``probability``, plus the overall ROC AUC."""

    scores: DataFrame
    roc_auc: float


def fit_and_explain(
    employees: DataFrame, store: ModelStore, model_name: str = MODEL_NAME
) -> DataFrame:
    """Fit on all usable employees, publish, and return each term's row count and odds ratio."""
    trainer = Trainer.of(build_training_table(employees))
    require_trainable(*trainer.counts([ALL_ROWS_GROUP])[0])
    terms = trainer.fit_terms(F.lit(True))
    store.publish(*trainer.models(terms, [ALL_ROWS_GROUP]), model_name)
    return terms.select(
        "feature_name",
        *report_category_columns(),
        "row_count",
        F.exp("weight").alias("odds_ratio")
    )


def fit_numeric_features(
    employees: DataFrame, feature_cols: Sequence[str] = NUMERIC_FEATURE_COLUMNS
) -> DataFrame:
    """Fit a burnout model on numeric features, using labelled rows with no missing values.

    Returns each term's scaler parameters and its odds ratio per standard deviation (unitless).
    """
    label = binary_label(employees)
    values = [
        label,
        *(finite_or_null(F.col(name).cast("double")) for name in feature_cols),
    ]
    complete_df = employees.filter(~any_of(value.isNull() for value in values))
    train_df = checkpoint(complete_df.select(label.alias(LABEL), *feature_cols))
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    require_trainable(row_count, positive_count)
    scalers = fit_scalers(train_df, feature_cols)
    weights = fit_numeric(
        standardize(train_df, scalers), feature_cols, LABEL, row_count
    )

    terms = zip(
        [*scalers.items(), ("intercept", ScalerParams(None, None))],
        weights,
        strict=True,
    )
    rows = [
        (name, row_count, *params, math.exp(weight)) for (name, params), weight in terms
    ]
    schema = build_schema(
        term=STRING,
        row_count=BIGINT,
        mean_value=DOUBLE,
        deviation=DOUBLE,
        odds_ratio=DOUBLE,
    )
    return create_local_df(employees.sparkSession, rows, schema)


def compare_groups(employees: DataFrame, group_col: str) -> DataFrame:
    """Fit one model per value of ``group_col`` and compare the effect of working hours.

    Groups with too few rows or only one class get a null odds ratio and objective.
    """
    table = build_training_table(employees, group_col)
    # Prefix non-null values with "=" so that the empty string can represent null.
    group_key = F.coalesce(
        F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")
    )
    trainer = Trainer.of(
        table.with_rows(table.rows.withColumn("_group", group_key)), "_group"
    )
    terms = trainer.fit_terms(is_trainable(F.col("row_count"), F.col("cases")))
    hours_terms = terms.filter(F.col("feature_name") == HOURS.feature).drop("row_count")
    group_value = F.when(F.col("group") != "", F.substr("group", F.lit(2)))
    return trainer.groups.join(hours_terms, "group", "left").select(
        group_value.cast(employees.schema[group_col].dataType).alias(group_col),
        "row_count",
        "cases",
        F.exp("weight").alias("hours_odds_ratio"),
        "objective",
    )


def cross_validate(
    employees: DataFrame, num_folds: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation, fitting all fold models in the same data passes."""
    table = build_training_table(employees)
    folds_df = with_fold(table.rows, EMPLOYEE_ID, LABEL, num_folds, seed)
    cells = checkpoint(table.with_rows(folds_df).cells("fold"))

    fold_ids = [str(fold) for fold in range(1, num_folds + 1)]
    other_folds = F.explode(F.array_remove(F.lit(fold_ids), F.col("group")))
    train_cells = cells.withColumn("group", other_folds).groupBy(
        "group", *INPUT_COLUMNS
    )
    trainer = Trainer(train_cells.agg(*sum_aggregates(LABEL_COUNTS)), table.categorical)
    row_counts, positive_counts = zip(*trainer.counts(fold_ids), strict=True)
    require_trainable(
        sum(row_counts) // (num_folds - 1), sum(positive_counts) // (num_folds - 1)
    )
    models = trainer.fit(fold_ids)

    scored_cells = score_by_model_index(cells, models, F.col("group").cast("int") - 1)
    auc = roc_auc(merge_counts(scored_cells, [], "probability"), []).first().roc_auc
    _log.info("ROC AUC of the out-of-fold scores: %s", auc)
    scores = score_by_model_index(folds_df, models, F.col("fold") - 1)
    return CrossValidationResult(
        scores.select(EMPLOYEE_ID, LABEL, "fold", "probability"), auc
    )
