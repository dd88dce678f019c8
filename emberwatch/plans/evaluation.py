"""Evaluation metrics for past training runs, computed from their holdout scores."""

from pyspark.sql import DataFrame, SparkSession

from emberwatch.operators import classification, quantiles, roc
from emberwatch.reports import runs
from emberwatch.reports.runs import RUN_KEYS
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import CsvTable

THRESHOLD_PERCENTS = range(5, 100, 5)
CALIBRATION_BANDS = 10
EDGE_RANK_ERROR = 0.001
AUC_ERROR = 0.005


def roc_auc_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return runs.auc_by_run(_holdout(spark, folder))


def roc_auc_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each run and department."""
    silver = Lake(spark, folder).read("silver_employees")
    return runs.auc_by_segment(_holdout(spark, folder), silver, "departamento")


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each run's ROC AUC to within ``AUC_ERROR``, without sorting its scores."""
    return roc.approx_roc_auc(_read_valid_scores(spark, folder), RUN_KEYS, AUC_ERROR)


def roc_curve_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vertices of each run's ROC curve."""
    return roc.roc_curve(
        roc.score_counts(_read_valid_scores(spark, folder), RUN_KEYS), RUN_KEYS
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's precision, recall, F1 and accuracy at a threshold of 0.5."""
    return classification.classification_report(
        classification.with_label_counts(_read_valid_scores(spark, folder)), RUN_KEYS
    )


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's confusion matrix and metrics at thresholds from 5% to 95%."""
    scores = classification.with_label_counts(_read_valid_scores(spark, folder))
    return classification.threshold_sweep(scores, RUN_KEYS, THRESHOLD_PERCENTS)


def calibration_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each run's predicted and observed burnout rates in ten equal-width score bands."""
    scores = classification.with_label_counts(_read_valid_scores(spark, folder))
    return classification.calibration(scores, RUN_KEYS, CALIBRATION_BANDS)


def decile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's risk table by score decile to CSV and read it back."""
    table = classification.decile_table(
        roc.score_counts(_read_valid_scores(spark, folder), RUN_KEYS), RUN_KEYS
    )
    path = Lake.scratch(spark, "deciles").path("decile_table")
    return CsvTable.of(table.orderBy(*RUN_KEYS, "decile"), path).read()


def decile_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each holdout row a risk decile within its run."""
    return runs.assign_deciles(_holdout(spark, folder))


def decile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's exact decile edges."""
    counts = quantiles.value_counts(
        _read_valid_scores(spark, folder), RUN_KEYS, "score"
    )
    return quantiles.quantile_edges(counts, RUN_KEYS, "score", quantiles.DECILES)


def approx_decile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each run's decile edges to within a relative rank error of ``EDGE_RANK_ERROR``."""
    scores = _read_valid_scores(spark, folder)
    return quantiles.approx_quantile_edges(
        scores, RUN_KEYS, "score", quantiles.DECILES, EDGE_RANK_ERROR
    )


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).read("holdout_scores")


def _read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return runs.valid_scores(_holdout(spark, folder))
