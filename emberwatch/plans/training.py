"""Plans that train the burnout model on the silver table or the survey files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.jobs import modelling, training
from emberwatch.jobs.snapshot import export_snapshot
from emberwatch.jobs.training import (
    run_holdout_evaluation,
    train_and_publish,
    train_on_surveys,
)
from emberwatch.model.features import LABEL
from emberwatch.model.scoring import score
from emberwatch.model.store import ModelStore
from emberwatch.schemas import EMPLOYEE_ID
from emberwatch.sources.bucket import TableBackedBucket
from emberwatch.sources.lake import Lake


def train_and_publish_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training pipeline and return each eligible employee's split and score."""
    silver = Lake(spark, folder).table("silver_employees")
    run = train_and_publish(silver, Lake.scratch(spark, "training"))
    return run.study.scores.select(
        EMPLOYEE_ID, LABEL, "split", "probability", "prediction"
    )


def training_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Export a snapshot, train on it, and return the run's logged parameters and metrics."""
    silver = Lake(spark, folder).table("silver_employees")
    scratch = Lake.scratch(spark, "training")
    export_snapshot(silver, scratch.path("snapshot"))
    train_and_publish(silver, scratch, snapshot_folder=scratch.path("snapshot"))
    return scratch.read("training_runs").drop(
        "run_id", "model_id", "created_at", "current_auc"
    )


def challenge_current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run a champion/challenger comparison between the current model and a new candidate.

    Return each eligible employee's current score, the candidate's score for holdout rows,
    both AUCs, and whether the candidate was published.
    """
    lake = Lake(spark, folder)
    scratch = Lake.scratch(spark, "challenge")
    holdout = scratch.copy_from(lake, "holdout_scores")
    store = ModelStore(scratch, ModelStore(lake))
    current_model = store.latest()
    run = training.train_and_publish_if_better(lake.table("silver_employees"), store)
    candidate_scores = holdout.read().filter(F.col("run_id") == run.run_id)
    current_scores = score(
        run.study.scores.drop("model_id", "probability", "prediction"), current_model
    )
    return current_scores.join(candidate_scores, EMPLOYEE_ID, "left").select(
        EMPLOYEE_ID,
        LABEL,
        F.col("probability").alias("current_probability"),
        F.col("probability_score").alias("holdout_score"),
        F.lit(run.study.roc_auc).alias("candidate_auc"),
        F.lit(run.study.rival_auc).alias("current_auc"),
        F.lit(run.model_id is not None).alias("published"),
    )


def train_without_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Train directly on the survey files and return each eligible line's split and score."""
    run = train_on_surveys(
        TableBackedBucket(Lake(spark, folder)), Lake.scratch(spark, "training")
    )
    return run.study.scores.select(
        "object_id", "line_no", LABEL, "split", "probability"
    )


def risk_decile_study(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 70% of the employees and report burnout by risk decile on the holdout set."""
    return run_holdout_evaluation(
        _silver(spark, folder), Lake.scratch(spark, "study").folder
    ).deciles.read()


def fit_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model on all eligible employees and return each term's odds ratio."""
    store = ModelStore(Lake.scratch(spark, "model"))
    return modelling.fit_and_explain(_silver(spark, folder), store)


def fit_all_measures_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on all numeric features and return each feature's odds ratio."""
    return modelling.fit_numeric_features(_silver(spark, folder))


def fit_model_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per country and return the effect of working hours on burnout odds."""
    return modelling.compare_groups(_silver(spark, folder), "pais")


def cross_validated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold score for each eligible employee."""
    return modelling.cross_validate(_silver(spark, folder)).scores


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(spark, folder).read_as_stored("silver_employees")
