"""Reports on the survey answers, labels and predicted risk of the employees in silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.functions.inputs import (
    COMMUTE,
    GENDER,
    HOURS,
    INPUT_COLUMNS,
    SLEEP,
    SUPPORT,
    has_required_inputs,
)
from emberwatch.functions.values import any_of, percent, sigmoid
from emberwatch.model.features import is_trainable, binary_label, lacks
from emberwatch.model.scoring import (
    BurnoutModel,
    score,
    score_by_model_index,
    with_log_odds_terms,
)
from emberwatch.operators.columns import column_medians
from emberwatch.operators.frames import conditional_counts, create_local_df, named
from emberwatch.operators.keyed import top_n_per_key
from emberwatch.operators.quantiles import decile_bins
from emberwatch.operators.records import normalize_table_records
from emberwatch.operators.roc import label_counts, roc_auc, score_counts
from emberwatch.schemas import BIGINT, BOOLEAN, EMPLOYEE_ID, GOLD, STRING, build_schema

SEGMENT_COLUMNS = tuple(field.name for field in GOLD if field.dataType == STRING)
FACTOR_COLUMNS = {
    HOURS.feature: "hours_factor",
    SLEEP.feature: "sleep_factor",
    GENDER.feature: "gender_factor",
    COMMUTE.feature: "commute_factor",
    SUPPORT.feature: "support_factor",
}

_FACTOR_TIE_TOLERANCE = 1e-9


def training_readiness(employees: DataFrame) -> DataFrame:
    """Return one row with training exclusion counts by reason and whether enough rows remain."""
    (sleep_median,) = column_medians(employees, [SLEEP.silver_name]).values()
    label = binary_label(employees)
    exclusions = {
        "hours_missing": lacks(HOURS),
        "gender_missing": lacks(GENDER),
        "commute_missing": lacks(COMMUTE),
        "support_without_code": lacks(SUPPORT),
        "label_unusable": label.isNull(),
    }
    is_usable = F.lit(sleep_median is not None) & ~any_of(exclusions.values())
    usable_conditions = {
        "usable_rows": is_usable,
        "usable_cases": is_usable & (label == 1),
    }
    counts = normalize_table_records(employees).agg(
        F.count("*").alias("total_rows"),
        F.lit(sleep_median).cast("double").alias("sleep_median"),
        *conditional_counts(
            {"sleep_missing": lacks(SLEEP), **exclusions, **usable_conditions}
        ),
    )
    return counts.withColumn(
        "trainable", is_trainable(F.col("usable_rows"), F.col("usable_cases"))
    )


def burnout_by_segment(
    employees: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute labelled employee count, case count and burnout rate per value of each column."""
    labelled = employees.select(
        binary_label(employees).alias("label"), *columns
    ).dropna(subset="label")
    segments = (
        labelled.unpivot("label", list(columns), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("people"), F.sum("label").alias("cases"))
    )
    segment_size = F.col("people")
    total = labelled.agg(F.count("*")).scalar()
    return segments.withColumns(
        {
            "burnout_rate": percent(F.col("cases"), segment_size),
            "people_share": percent(segment_size, total),
        }
    )


def risk_deciles(employees: DataFrame, model: BurnoutModel) -> DataFrame:
    """Compare predicted and observed burnout by risk decile for scorable employees."""
    group_keys = ["model_id"]
    label = binary_label(employees).alias("label")
    scores = _score_employees(employees, model).select(
        *group_keys, label, F.col("probability").alias("score")
    )
    totals = [F.count("*").alias("row_count"), F.sum("score").alias("score_sum")]
    counts = score_counts(scores, group_keys, *totals)
    bins = decile_bins(
        counts, group_keys, "score", ["positives", "negatives", "score_sum"]
    )
    cases = F.col("positives")
    labelled = F.col("positives") + F.col("negatives")
    # These windows run over the ten aggregated bins, not the employee rows.
    cumulative_window = Window.partitionBy(*group_keys).orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.select(
        "decile",
        F.col("row_count").alias("people"),
        labelled.alias("labelled"),
        cases.alias("cases"),
        "min_score",
        "max_score",
        (F.col("score_sum") / F.col("row_count")).alias("mean_score"),
        percent(cases, labelled).alias("burnout_rate"),
        percent(
            F.sum(cases).over(cumulative_window), F.sum(cases).over(total_window)
        ).alias("cases_captured"),
    )


def top_risks(employees: DataFrame, model: BurnoutModel, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-risk employees per department, breaking ties by ascending id."""
    scored = _score_employees(employees, model).select(
        "departamento", EMPLOYEE_ID, "probability"
    )
    top = top_n_per_key(
        scored, ["departamento"], [F.desc("probability"), F.asc(EMPLOYEE_ID)], n
    )
    department_sizes = scored.groupBy(F.col("departamento").alias("counted")).count()
    return top.join(
        department_sizes, F.col("departamento").eqNullSafe(F.col("counted"))
    ).select(
        "departamento",
        F.col("rank").alias("risk_rank"),
        EMPLOYEE_ID,
        "probability",
        F.col("count").alias("department_size"),
    )


def explain_scores(employees: DataFrame, model: BurnoutModel) -> DataFrame:
    """Compute each feature's multiplicative effect on each scorable employee's odds.

    A factor is ``exp(term - mean)``, where ``term`` is the feature's log-odds contribution and
    ``mean`` is its average over all scorable employees. ``main_driver`` is the feature with the
    largest factor, with ties broken by ``FACTOR_COLUMNS`` order.
    """
    records, terms = with_log_odds_terms(
        normalize_table_records(employees).filter(has_required_inputs()),
        [model],
        F.lit(0),
    )
    means = records.agg(*map(F.avg, terms.values())).first()
    factors = {
        FACTOR_COLUMNS[feature]: F.exp(term - mean)
        for (feature, term), mean in zip(terms.items(), means, strict=True)
    }
    probability = sigmoid(sum(terms.values(), F.lit(model.intercept))).alias(
        "probability"
    )
    tie_threshold = F.greatest(*factors) - _FACTOR_TIE_TOLERANCE
    drivers = (
        F.when(F.col(name) >= tie_threshold, key)
        for key, name in FACTOR_COLUMNS.items()
    )
    explanations = records.select(EMPLOYEE_ID, probability, *named(factors))
    return explanations.withColumn("main_driver", F.coalesce(*drivers))


def backtest(employees: DataFrame, versions: Sequence[BurnoutModel]) -> DataFrame:
    """Evaluate each model version on labelled employees and compare predictions with the latest."""
    scored = _score_with_all_versions(employees, versions)
    positives = F.col("positives")
    negatives = F.col("negatives")
    is_flagged = F.col("prediction") == 1
    employee_count = positives + negatives
    measures = {
        "row_count": employee_count,
        "flagged": F.when(is_flagged, employee_count),
        "right": F.when(is_flagged, positives).otherwise(negatives),
        "changed_decisions": F.when(
            F.col("prediction") != F.col("current"), employee_count
        ),
    }
    totals = {"positives": positives, "negatives": negatives, **measures}
    counts = scored.groupBy("model_id", F.col("probability").alias("score")).agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items())
    )
    versions_df = create_local_df(
        employees.sparkSession,
        [(version.model_id, version is versions[-1]) for version in versions],
        build_schema(model_id=BIGINT, is_current=BOOLEAN),
    )
    metrics = versions_df.join(
        roc_auc(counts, ["model_id"], list(measures)), "model_id", "left"
    )
    return metrics.fillna(0, list(measures)).select(
        "model_id",
        "is_current",
        "row_count",
        "flagged",
        F.try_divide("right", "row_count").alias("accuracy"),
        "roc_auc",
        "changed_decisions",
    )


def _score_employees(employees: DataFrame, model: BurnoutModel) -> DataFrame:
    return score(
        normalize_table_records(employees).filter(has_required_inputs()), model
    )


def _score_with_all_versions(
    employees: DataFrame, versions: Sequence[BurnoutModel]
) -> DataFrame:
    """Pre-aggregate employees by feature values so each version scores only distinct inputs."""
    records = normalize_table_records(employees).withColumn(
        "label", binary_label(employees)
    )
    labelled = records.filter(has_required_inputs() & F.col("label").isNotNull())
    input_counts = labelled.groupBy(*INPUT_COLUMNS).agg(*label_counts())
    exploded = score(input_counts, versions[-1]).select(
        *input_counts.columns,
        F.col("prediction").alias("current"),
        F.explode(F.sequence(F.lit(0), F.lit(len(versions) - 1))).alias("version"),
    )
    return score_by_model_index(exploded, versions, F.col("version"))
