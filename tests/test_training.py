import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwatch.errors import MissingInputError, NotTrainableError
from emberwatch.jobs import modelling
from emberwatch.jobs.scaling import fit_and_standardize, standardize_with_saved_scales
from emberwatch.jobs.training import train_and_publish_if_better, train_and_publish
from emberwatch.model import categories
from emberwatch.model.features import build_training_table
from emberwatch.model.fitting import Trainer
from emberwatch.model.scoring import BurnoutModel, score
from emberwatch.model.store import ModelStore
from emberwatch.model.synthetic import (
    CATEGORY_PROBABILITIES,
    WEEKLY_HOURS,
    generate_synthetic_employees,
)
from emberwatch.operators import logistic
from emberwatch.operators.frames import create_local_df
from emberwatch.plans import (
    evaluation,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    training,
)
from emberwatch.plans.common_sql import DELIVERY_RECORDS, IS_SCORABLE, score_records
from emberwatch.plans.preparation_sql import TRAINING_ROWS
from emberwatch.plans.surveys_sql import TRAINING_LINES
from emberwatch.schemas import BIGINT, DOUBLE, NUMERIC_FEATURE_COLUMNS, build_schema
from emberwatch.sources.lake import Lake
from tests.brute_force import DenseModel, pairwise_auc, fit_ridge_logistic
from tests.compare import assert_matches_sql, assert_same_rows, query_rows

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def usable(sample_folder) -> list[dict]:
    return query_rows(TRAINING_ROWS, sample_folder)


@pytest.fixture(scope="module")
def trained(spark, sample_folder) -> dict:
    return {
        row.id_funcionario: row
        for row in training.train_and_publish_model(spark, sample_folder).collect()
    }


def test_odds_ratios_match_reference_model(spark, sample_folder, usable):
    model = DenseModel(usable)
    features = {
        "sleep_band": "SleepHours",
        "gender": "Gender",
        "support": "HasMentalHealthSupport",
    }
    terms = [
        ("intercept", None, None, len(usable)),
        ("WorkHoursPerWeek", None, None, len(usable)),
    ]
    for name, value in model.categories:
        is_commute = name == "commute_minutes"
        term = (
            ("CommuteTime", None, value)
            if is_commute
            else (features[name], str(value), None)
        )
        terms.append((*term, sum(row[name] == value for row in usable)))
    expected = [
        (*term, math.exp(weight))
        for term, weight in zip(terms, model.weights, strict=True)
    ]
    assert_same_rows(
        training.fit_logistic_model(spark, sample_folder), expected, TOLERANCE
    )


def test_model_is_fitted_on_train_split_only(usable, trained):
    train_rows = [
        row for row in usable if trained[row["id_funcionario"]].split == "train"
    ]
    actual = [trained[row["id_funcionario"]].probability for row in usable]
    assert len(trained) - len(train_rows) == math.ceil(3 * len(usable) / 10)
    assert actual == pytest.approx(
        DenseModel(train_rows).probabilities(usable), rel=TOLERANCE
    )
    assert all(row.prediction == (row.probability >= 0.5) for row in trained.values())


def test_snapshot_run_log_matches_training_on_silver(spark, sample_folder, trained):
    test_rows = [row for row in trained.values() if row.split == "test"]
    auc = pairwise_auc(
        [row.burnout for row in test_rows], [row.probability for row in test_rows]
    )
    split_counts = (len(trained) - len(test_rows), len(test_rows))
    expected = ("burnout_model", 0.3, 42, "snapshot", *split_counts, auc, True)
    assert_same_rows(training.training_run_log(spark, sample_folder), [expected])


def test_risk_deciles_summarize_test_split(spark, sample_folder, trained):
    test_rows = [row for row in trained.values() if row.split == "test"]
    deciles = training.risk_decile_study(spark, sample_folder).collect()
    assert [decile_row.decile for decile_row in deciles] == list(range(1, 11))
    assert sum(decile_row.people for decile_row in deciles) == len(test_rows)
    for decile_row in deciles:
        labels = [
            row.burnout
            for row in test_rows
            if decile_row.min_score - 1e-9
            < row.probability
            < decile_row.max_score + 1e-9
        ]
        assert (decile_row.people, decile_row.cases) == (len(labels), sum(labels))
    assert deciles[0].burnout_rate > 2 * deciles[-1].burnout_rate


def test_cross_validation_returns_out_of_fold_scores(spark, awkward_folder):
    employees = query_rows(TRAINING_ROWS, awkward_folder)
    scores_df, auc = modelling.cross_validate(
        Lake(spark, awkward_folder).read("silver_employees")
    )
    scores_by_id = {row.id_funcionario: row for row in scores_df.collect()}
    assert len(scores_by_id) == len(employees)
    for fold in range(1, 6):
        holdout = [
            row for row in employees if scores_by_id[row["id_funcionario"]].fold == fold
        ]
        expected = DenseModel(
            [row for row in employees if row not in holdout]
        ).probabilities(holdout)
        actual = [scores_by_id[row["id_funcionario"]].probability for row in holdout]
        assert actual == pytest.approx(expected, rel=TOLERANCE)
    labels, probabilities = zip(
        *((row.burnout, row.probability) for row in scores_by_id.values()), strict=True
    )
    assert auc == pytest.approx(pairwise_auc(labels, probabilities))


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_per_country_models_match_reference(request, spark, data):
    folder = request.getfixturevalue(data)
    rows_by_country = defaultdict(list)
    expected = []
    for row in query_rows(
        f"FROM ({TRAINING_ROWS}) JOIN silver_employees USING (id_funcionario)", folder
    ):
        rows_by_country[row["pais"]].append(row)
    for country, rows in rows_by_country.items():
        positive_count = sum(row["burnout"] for row in rows)
        model = DenseModel(rows)
        is_trainable = len(rows) >= 10 and 0 < positive_count < len(rows)
        fit_stats = (
            (math.exp(model.weights[1]), model.objective)
            if is_trainable
            else (None, None)
        )
        expected.append((country, len(rows), positive_count, *fit_stats))
    assert_same_rows(training.fit_model_per_country(spark, folder), expected, TOLERANCE)


def test_numeric_feature_model_matches_reference(spark, sample_folder):
    finite_filter = " AND ".join(
        f"isfinite({name})" for name in NUMERIC_FEATURE_COLUMNS
    )
    rows = query_rows(
        f"FROM silver_employees WHERE risco_burnout IN (0, 1) AND {finite_filter}",
        sample_folder,
    )
    features = np.array(
        [[row[name] for name in NUMERIC_FEATURE_COLUMNS] for row in rows]
    )
    means = features.mean(axis=0)
    stddevs = features.std(axis=0)
    design_matrix = np.column_stack([(features - means) / stddevs, np.ones(len(rows))])
    weights, _ = fit_ridge_logistic(
        design_matrix, [row["risco_burnout"] for row in rows]
    )
    terms = [
        *zip(NUMERIC_FEATURE_COLUMNS, means.tolist(), stddevs.tolist(), strict=True),
        ("intercept", None, None),
    ]
    expected = [
        (name, len(rows), *scale, math.exp(w))
        for (name, *scale), w in zip(terms, weights, strict=True)
    ]
    assert_same_rows(
        training.fit_all_measures_model(spark, sample_folder), expected, TOLERANCE
    )


def test_fit_converges_with_high_cardinality_outliers_and_separable_labels(spark, lake):
    employees_df = spark.range(1500).selectExpr(
        "id as id_funcionario",
        "if(id = 0, 5000, id % 40 + 30) as WorkHoursPerWeek",
        "id % 11 as SleepHours",
        "'Outro' as Gender",
        "id % 601 / 4 as CommuteTime",
        "id % 2 as HasMentalHealthSupport",
        "int(id % 11 > 8) as Burnout",
    )
    table = build_training_table(employees_df)
    store = ModelStore(lake)
    store.publish(Trainer.of(table).fit_all())
    rows = [row.asDict() for row in score(table.rows, store.latest()).collect()]
    assert [row["probability"] for row in rows] == pytest.approx(
        DenseModel(rows).probabilities(rows), rel=TOLERANCE
    )


def test_fit_is_numerically_stable_with_trillion_row_counts(spark, sample_folder):
    table = build_training_table(Lake(spark, sample_folder).read("silver_employees"))
    scaled_counts = {
        name: (F.col(name) + 1) * 10**8 for name in ("positives", "negatives")
    }
    cells_df = table.cells().withColumns(scaled_counts)
    model = Trainer(cells_df, table.categorical).fit_all()
    # Each feature's one-hot columns are collinear with the intercept. Only the L2 penalty, a
    # trillion times weaker than the loss here, forces their weights to sum to the intercept.
    for weights in model.weights.values():
        assert sum(weights.values()) == pytest.approx(model.intercept, abs=1e-4)
    expected_positives = F.sum(
        F.col("probability") * (F.col("positives") + F.col("negatives"))
    )
    (ratio,) = (
        score(cells_df, model).agg(expected_positives / F.sum("positives")).first()
    )
    assert ratio == pytest.approx(1, rel=1e-9)


def test_per_country_models_match_reference_at_high_cardinality(spark):
    employees_df = spark.range(20_000).selectExpr(
        "string(id % 200) as pais",
        "30 + pmod(hash(id), 30) as WorkHoursPerWeek",
        "id % 11 as SleepHours",
        "'Outro' as Gender",
        "id % 6001 / 50 as CommuteTime",
        "id % 3 % 2 as HasMentalHealthSupport",
        "int(pmod(hash(id, 1), 90) < WorkHoursPerWeek) as Burnout",
    )
    rows_by_country = defaultdict(list)
    for row in build_training_table(employees_df, "pais").rows.collect():
        rows_by_country[row.pais].append(row.asDict())
    models = {country: DenseModel(rows) for country, rows in rows_by_country.items()}
    expected = [
        (name, math.exp(m.weights[1]), m.objective) for name, m in models.items()
    ]
    actual_df = modelling.compare_groups(employees_df, "pais").drop(
        "row_count", "cases"
    )
    assert_same_rows(actual_df, expected, TOLERANCE)


def test_groups_over_task_limit_match_single_task_fit(
    spark, sample_folder, monkeypatch
):
    expected = training.fit_model_per_country(spark, sample_folder).collect()
    monkeypatch.setattr(logistic, "CELLS_PER_TASK", 200)
    assert_same_rows(
        training.fit_model_per_country(spark, sample_folder), expected, TOLERANCE
    )


def test_weight_join_fallback_gives_same_results(
    spark, awkward_folder, lake, monkeypatch
):
    source_store = ModelStore(Lake(spark, awkward_folder))
    with monkeypatch.context() as patch:
        patch.setattr(categories, "VALUES_IN_MEMORY", 3)
        ModelStore(lake).publish(source_store.latest())
        for plan, sql in (
            (scoring.backtest_model_versions, scoring_sql.VERSION_BACKTEST),
            (preparation.encode_batch_features, preparation_sql.ENCODED_LINES),
        ):
            assert_matches_sql(plan(spark, awkward_folder), sql, awkward_folder)
    assert ModelStore(lake).latest() == source_store.latest()


def test_probabilities_are_invariant_to_hours_offset(spark):
    def fit_and_score(offset: int) -> list[float]:
        hours = f"id % 10 + {offset} as WorkHoursPerWeek"
        label = "int(id % 10 > id % 7) as Burnout"
        table = build_training_table(spark.range(70).selectExpr(hours, label))
        scores_df = score(table.rows, Trainer.of(table).fit_all())
        return [row.probability for row in scores_df.collect()]

    assert fit_and_score(10**9) == pytest.approx(fit_and_score(0), rel=TOLERANCE)


def test_training_uses_stored_silver_schema(spark, sample_folder, tmp_path, usable):
    def create_lake(name: str, employees_df) -> str:
        employees_df.write.parquet(str(tmp_path / name / "silver_employees.parquet"))
        return str(tmp_path / name)

    silver_df = Lake(spark, sample_folder).read("silver_employees")
    renamed_dir = create_lake(
        "renamed", silver_df.withColumnRenamed("genero", "Gender")
    )
    assert_matches_sql(
        preparation.training_features(spark, renamed_dir), TRAINING_ROWS, sample_folder
    )
    pruned_dir = create_lake("narrow", silver_df.drop("genero", "id_funcionario"))
    assert "gender" not in preparation.training_features(spark, pruned_dir).columns
    splits = Counter(
        row.split
        for row in training.train_and_publish_model(spark, pruned_dir).collect()
    )
    assert splits.total() > len(usable) and splits["test"] == math.ceil(
        3 * splits.total() / 10
    )
    with pytest.raises(NotTrainableError, match="no label"):
        preparation.training_features(
            spark, create_lake("unlabelled", silver_df.drop("risco_burnout"))
        )


def test_challenger_is_compared_on_holdout_set(spark, sample_folder, trained):
    rows = training.challenge_current_model(spark, sample_folder).collect()
    records_sql = f"(SELECT *, NULL::VARCHAR AS commute_word FROM ({TRAINING_ROWS}))"
    current_scores = query_rows(
        f"SELECT id_funcionario, probability FROM {score_records(records_sql)}",
        sample_folder,
    )
    actual = [(row.id_funcionario, row.current_probability) for row in rows]
    assert_same_rows(actual, [row.values() for row in current_scores])
    test_rows = [row for row in rows if row.holdout_score is not None]
    expected = {
        key: row.probability for key, row in trained.items() if row.split == "test"
    }
    assert {
        row.id_funcionario: row.holdout_score for row in test_rows
    } == pytest.approx(expected)
    aucs = [
        pairwise_auc(
            [row.burnout for row in test_rows], [row[name] for row in test_rows]
        )
        for name in ("holdout_score", "current_probability")
    ]
    assert_same_rows({row[-3:] for row in rows}, [(*aucs, aucs[0] > aucs[1])])


def test_challenger_is_published_only_if_auc_improves(spark, awkward_folder, lake):
    silver, store = Lake(spark, awkward_folder).table("silver_employees"), ModelStore(
        lake
    )
    with pytest.raises(MissingInputError):
        train_and_publish_if_better(silver, store)
    silver = lake.table("employees")
    silver.append(
        spark.range(60).selectExpr("id as WorkHoursPerWeek", "int(id > 30) as Burnout")
    )
    store.publish(BurnoutModel(0.0, 40.0, 1.0, -1.0, {}))
    improved_run, tied_run = (
        train_and_publish_if_better(silver, store) for _ in range(2)
    )
    assert (store.latest().model_id, tied_run.model_id) == (improved_run.model_id, None)
    runs_df = lake.read("training_runs").select(
        "run_id", "roc_auc", "current_auc", "published"
    )
    assert_same_rows(
        runs_df,
        [(improved_run.run_id, 1.0, 0.0, True), (tied_run.run_id, 1.0, 1.0, False)],
    )
    auc_df = evaluation.roc_auc_by_run(spark, lake.folder).select("run_id", "roc_auc")
    assert_same_rows(auc_df, [(improved_run.run_id, 1.0), (tied_run.run_id, 1.0)])


def test_trains_on_survey_lines_without_ids(spark, sample_folder, awkward_folder):
    row_count = len(query_rows(TRAINING_LINES, awkward_folder))
    with pytest.raises(NotTrainableError, match=f"there are {row_count} rows"):
        training.train_without_ids(spark, awkward_folder)
    rows_by_key = {
        row[:2]: row
        for row in training.train_without_ids(spark, sample_folder).collect()
    }
    lines = query_rows(
        f"SELECT *, commute AS commute_minutes FROM ({TRAINING_LINES})", sample_folder
    )
    rows = [rows_by_key.pop((line["object_id"], line["line_no"])) for line in lines]
    train_rows = [
        line for line, row in zip(lines, rows, strict=True) if row.split == "train"
    ]
    assert not rows_by_key and len(lines) - len(train_rows) == math.ceil(
        3 * len(lines) / 10
    )
    expected = DenseModel(train_rows).probabilities(lines)
    assert [row.probability for row in rows] == pytest.approx(expected, rel=TOLERANCE)


@pytest.mark.parametrize(
    ("hours", "band"),
    [
        ([5.0, 7.0], "<6"),
        ([5.0, 7.5], "6-8"),
        ([6.0, 9.0], "6-8"),
        ([1.0, 9.0, 9.5], ">8"),
        ([], None),
    ],
)
def test_missing_sleep_band_is_imputed_from_median(spark, hours, band):
    unlabelled_rows = [(1, value, None) for value in hours]
    schema = build_schema(
        id_funcionario=BIGINT, horas_sono=DOUBLE, risco_burnout=BIGINT
    )
    employees_df = create_local_df(spark, [*unlabelled_rows, (2, math.nan, 1)], schema)
    features_df = build_training_table(employees_df).features()
    assert features_df.columns == ["id_funcionario", "sleep_band", "burnout"]
    assert features_df.collect() == ([(2, band, 1)] if band else [])


@pytest.mark.parametrize("feature", ["genero", "horas_trabalhadas_semana"])
def test_model_uses_available_features(spark, feature):
    employees_df = spark.range(40).selectExpr(
        "id as id_funcionario", f"id % 2 as {feature}", "id % 2 as Burnout"
    )
    table = build_training_table(employees_df)
    assert all(
        row.prediction == row.burnout
        for row in score(table.rows, Trainer.of(table).fit_all()).collect()
    )


@pytest.mark.parametrize(
    ("size", "label", "complaint"),
    [
        (50, "1 as other", "no label"),
        (9, "id % 2 as Burnout", "9 rows"),
        (50, "1 as Burnout", "both labels"),
    ],
)
def test_untrainable_data_raises(spark, size, label, complaint):
    employees_df = spark.range(size).selectExpr(
        "id as id_funcionario", "id as WorkHoursPerWeek", label
    )
    with pytest.raises(NotTrainableError, match=complaint):
        Trainer.of(build_training_table(employees_df)).fit_all()
    with pytest.raises(NotTrainableError, match=complaint):
        modelling.fit_numeric_features(employees_df, ["WorkHoursPerWeek"])


def test_synthetic_fallback_is_opt_in_and_logs_run(lake):
    silver = lake.table("silver_employees")
    store = ModelStore(lake)
    with pytest.raises(NotTrainableError):
        train_and_publish(silver, lake)
    assert not store.holds()

    run = train_and_publish(silver, lake, test_share=0.25, seed=7, allow_synthetic=True)
    test_rows = run.study.scores.where("split = 'test'").collect()
    auc = pairwise_auc(
        [row.burnout for row in test_rows], [row.probability for row in test_rows]
    )
    model = store.latest()
    assert model == run.study.model
    assert lake.read("training_runs").collect() == [
        (
            run.run_id,
            "burnout_model",
            model.model_id,
            model.created_at,
            0.25,
            7,
            "synthetic",
            750,
            250,
            pytest.approx(auc),
            None,
            True,
        )
    ]
    (auc_row,) = evaluation.roc_auc_by_run(lake.spark, lake.folder).collect()
    assert (auc_row.run_id, auc_row.roc_auc) == (run.run_id, pytest.approx(auc))
    assert run.study.classification_report.read().count() == 5
    assert run.study.roc_points.read().agg(F.max("fpr"), F.min("tpr")).first() == (1, 0)


def test_synthetic_employees_match_configured_distributions(spark):
    employees = generate_synthetic_employees(spark, 20_000).toPandas()
    assert sorted(set(employees.WorkHoursPerWeek)) == list(WEEKLY_HOURS)
    for name, probabilities in CATEGORY_PROBABILITIES.items():
        actual = {
            value: count / len(employees)
            for value, count in Counter(employees[name]).items()
        }
        assert actual == pytest.approx(probabilities, abs=0.015)


def test_missing_model_is_looked_up_in_fallback_store(lake, store):
    assert [version.model_id for version in ModelStore(lake, store).versions()] == [
        5,
        2,
        3,
    ]
    assert ModelStore(lake, store).latest().model_id == 3
    with pytest.raises(MissingInputError, match="turnover"):
        ModelStore(lake, store).latest("turnover")


def test_saved_scales_apply_to_new_data(spark, lake):
    def make_features(start):
        return spark.range(start, start + 4, 2).selectExpr(
            "id", "0.1d as constant", "double(null) as gaps"
        )

    scales = lake.table("scales")
    standardized_df = fit_and_standardize(
        make_features(0), scales, make_features(0).columns
    )
    assert standardized_df.collect() == [(-1, 0, None), (1, 0, None)]
    assert standardize_with_saved_scales(make_features(10), scales).collect() == [
        (9, 0, None),
        (11, 0, None),
    ]


def test_stream_is_scored_with_retrained_model(spark, awkward_folder):
    messages = query_rows(
        f"FROM {DELIVERY_RECORDS} WHERE {IS_SCORABLE}", awkward_folder
    )
    probabilities = DenseModel(query_rows(TRAINING_ROWS, awkward_folder)).probabilities(
        messages
    )
    expected = [
        (
            message["message_id"],
            message["id_funcionario"],
            probability,
            int(probability >= 0.5),
        )
        for message, probability in zip(messages, probabilities, strict=True)
    ]
    assert_same_rows(
        streams.retrain_and_score_stream(spark, awkward_folder), expected, TOLERANCE
    )
