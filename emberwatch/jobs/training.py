"""Training pipelines: prepare, split, fit, evaluate on a holdout set, log the run and publish."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.errors import NotTrainableError
from emberwatch.functions.inputs import MODEL_INPUTS
from emberwatch.functions.times import to_epoch_micros, utc_now
from emberwatch.jobs.snapshot import load_training_source
from emberwatch.model.features import (
    LABEL,
    LABEL_NAMES,
    require_trainable,
    build_training_table,
)
from emberwatch.model.fitting import Trainer
from emberwatch.model.scoring import BurnoutModel, score
from emberwatch.model.store import MODEL_NAME, ModelStore
from emberwatch.model.synthetic import generate_synthetic_employees
from emberwatch.operators.classification import classification_report, decile_table
from emberwatch.operators.csv_lines import read_by_header
from emberwatch.operators.frames import create_local_df
from emberwatch.operators.roc import merge_counts, roc_auc, roc_curve
from emberwatch.operators.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION, with_split
from emberwatch.schemas import EMPLOYEE_ID, TRAINING_RUNS
from emberwatch.session import checkpoint, run_concurrently
from emberwatch.sources.bucket import Bucket
from emberwatch.sources.lake import Lake
from emberwatch.sources.table import CsvTable, Table

LABEL_HEADER = "BurnoutRisk"

_GROUP_KEY = ["group"]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HoldoutResult:
    """A model fitted on the training set, with its test set metrics.

    ``scores`` contains every usable row with its ``split``, ``probability`` and ``prediction``.
    ``rival_auc`` is the ROC AUC of the baseline model, if one was given, on the same test set.
    """

    model: BurnoutModel = field(repr=False)
    train_rows: int
    test_rows: int
    roc_auc: float | None
    rival_auc: float | None
    scores: DataFrame = field(repr=False)
    classification_report: Table = field(repr=False)
    roc_points: Table = field(repr=False)
    deciles: Table = field(repr=False)


@dataclass(frozen=True)
class TrainingRun:
    """A logged training run and the model version that it published, if any."""

    run_id: int
    model_id: int | None
    study: HoldoutResult


def train_and_publish(
    silver: Table,
    lake: Lake,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    snapshot_folder: str | None = None,
    allow_synthetic: bool = False,
) -> TrainingRun:
    """Train on the snapshot, falling back to silver, and publish the model to the lake.

    Logs the run and its source in ``training_runs``, appends the test rows to ``holdout_scores``
    and writes reports to ``runs/<run id>``. Fails if the data has no label or too few usable rows,
    unless ``allow_synthetic`` enables a fallback to synthetic data.
    """
    run = _RunContext(lake, model_name, test_share, seed)
    employees, source = load_training_source(snapshot_folder, silver)
    try:
        result = run_holdout_evaluation(employees, run.folder, test_share, seed)
    except NotTrainableError as exc:
        if not allow_synthetic:
            raise
        _log.warning("training on random employees: %s", exc)
        employees, source = (
            generate_synthetic_employees(lake.spark, seed=seed),
            "synthetic",
        )
        result = run_holdout_evaluation(employees, run.folder, test_share, seed)
    return run.finish(result, source)


def train_and_publish_if_better(
    silver: Table,
    store: ModelStore,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> TrainingRun:
    """Train a candidate and publish it only if its test ROC AUC exceeds the latest model's.

    The run is always logged in the store's lake, as in ``train_and_publish``, with both AUCs and
    the publish decision.
    """
    current_model = store.latest(model_name)
    run = _RunContext(store.lake, model_name, test_share, seed)
    result = run_holdout_evaluation(
        silver.read_as_stored(), run.folder, test_share, seed, rival=current_model
    )
    return run.finish(result, "silver", publish=result.roc_auc > result.rival_auc)


def train_on_surveys(
    bucket: Bucket,
    lake: Lake,
    label_header: str = LABEL_HEADER,
    model_name: str = MODEL_NAME,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> TrainingRun:
    """Like ``train_and_publish``, but train directly on the well-formed lines of all survey files.

    Lines are keyed by ``object_id`` and ``line_no``. Employee ids are ignored, so anonymous and
    repeated responses are included.
    """
    run = _RunContext(lake, model_name, test_share, seed)
    line_key = ["object_id", "line_no"]
    column_mapping = {spec.feature: spec.feature for spec in MODEL_INPUTS} | {
        label_header: LABEL_NAMES[0]
    }
    lines = read_by_header(*bucket.csv_objects(), column_mapping).filter("well_formed")
    responses = checkpoint(lines.select(*line_key, *column_mapping.values()))
    return run.finish(
        run_holdout_evaluation(responses, run.folder, test_share, seed, line_key),
        "surveys",
    )


def run_holdout_evaluation(
    employees: DataFrame,
    folder: str,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
    rival: BurnoutModel | None = None,
) -> HoldoutResult:
    """Make a stratified train/test split, fit on the training set and write test reports as CSV.

    Rows are split by ``keys`` if given, otherwise by employee id, falling back to row position.
    """
    table = build_training_table(employees, *keys)
    if keys or EMPLOYEE_ID in employees.columns:
        keyed_df = table.rows.withColumn(
            "_key", F.xxhash64(*keys) if keys else F.col(EMPLOYEE_ID)
        )
    else:
        keyed_df = checkpoint(
            table.rows.withColumn("_key", F.monotonically_increasing_id())
        )
    split_df = with_split(keyed_df, "_key", LABEL, test_share, seed).drop("_key")
    trainer = Trainer.of(table.with_rows(split_df), "split")
    (train_rows, train_positives), (test_rows, test_positives) = trainer.counts(
        ["train", "test"]
    )
    require_trainable(train_rows + test_rows, train_positives + test_positives)
    if rival and not (
        0 < train_positives < train_rows and 0 < test_positives < test_rows
    ):
        raise NotTrainableError(
            "a comparison needs both labels among the train and the test rows"
        )
    if not train_rows:
        raise ValueError(f"a test share of {test_share} leaves no rows to train on")
    (model,) = trainer.fit(["train"])

    test_cells = trainer.cells.filter(F.col("group") == "test")
    auc, reports = _evaluate(score(test_cells, model), folder)
    rival_auc = rival and _auc(
        merge_counts(score(test_cells, rival), _GROUP_KEY, "probability")
    )
    _log.info("ROC AUC of %d held-out rows: %s", test_rows, auc)
    return HoldoutResult(
        model, train_rows, test_rows, auc, rival_auc, score(split_df, model), *reports
    )


class _RunContext:
    """A run's settings and id. The id is epoch microseconds, bumped past existing ids if needed."""

    def __init__(
        self, lake: Lake, model_name: str, test_share: float, seed: int
    ) -> None:
        self._lake = lake
        self._model_name = model_name
        self._split = (test_share, seed)
        self._holdout = lake.table("holdout_scores")
        now = to_epoch_micros(utc_now())
        (max_run_id,) = (
            self._holdout.read()
            .filter(F.col("run_id") >= now)
            .agg(F.max("run_id"))
            .first()
        )
        self._id = now if max_run_id is None else max_run_id + 1
        self.folder = lake.path(f"runs/{self._id}")

    def finish(
        self, result: HoldoutResult, source: str, publish: bool = True
    ) -> TrainingRun:
        """Save the holdout scores, optionally publish the model, and log the run."""
        holdout_df = result.scores.filter(F.col("split") == "test").select(
            F.lit(self._id).alias("run_id"),
            EMPLOYEE_ID,
            F.col(LABEL).alias("true_burnout"),
            F.col("probability").alias("probability_score"),
        )
        self._holdout.append(holdout_df)
        model = result.model
        if publish:
            model = ModelStore(self._lake).publish(model, self._model_name)
        version = (self._model_name, model.model_id, model.created_at)
        outcome = (
            result.train_rows,
            result.test_rows,
            result.roc_auc,
            result.rival_auc,
            publish,
        )
        entry = (self._id, *version, *self._split, source, *outcome)
        run_log = self._lake.table("training_runs")
        run_log.append(create_local_df(run_log.spark, [entry], TRAINING_RUNS))
        return TrainingRun(self._id, model.model_id, replace(result, model=model))


def _evaluate(scored_cells: DataFrame, folder: str) -> tuple[float | None, list[Table]]:
    """Compute one group's ROC AUC and write its classification report, ROC points and deciles."""
    counts = checkpoint(merge_counts(scored_cells, _GROUP_KEY, "probability"))

    def write_report(name: str, report: DataFrame) -> Table:
        return CsvTable.of(report.drop(*_GROUP_KEY), f"{folder}/{name}")

    auc, *reports = run_concurrently(
        counts.sparkSession,
        lambda: _auc(counts),
        lambda: write_report(
            "classification_report", classification_report(counts, _GROUP_KEY)
        ),
        lambda: write_report("roc_points", roc_curve(counts, _GROUP_KEY)),
        lambda: write_report(
            "deciles", decile_table(counts, _GROUP_KEY).orderBy("decile")
        ),
    )
    return auc, reports


def _auc(counts: DataFrame) -> float | None:
    return roc_auc(counts, _GROUP_KEY).first().roc_auc
