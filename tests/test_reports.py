"""Tests for reports, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from emberwatch.model.scoring import BurnoutModel
from emberwatch.operators import classification
from emberwatch.operators.frames import create_local_df
from emberwatch.reports import history, loads, messages, scorer, succession, workforce
from emberwatch.schemas import DELIVERIES, PREDICTION_ROWS, SCORER_CALLS, SILVER
from tests.compare import assert_same_rows

DAY = date(2025, 3, 3)
# The odds are 1:1 at 40 hours. Each additional hour triples them, as does gender "a".
MODEL = BurnoutModel(
    0.0, 40.0, 1.0, math.log(3), {"Gender": {"a": math.log(3)}}, model_id=1
)


def at_hour(hour: int) -> datetime:
    return datetime(2025, 3, 3, hour)


@pytest.fixture
def frame(spark):
    return lambda schema, *rows: create_local_df(
        spark, rows, StructType.fromDDL(schema)
    )


@pytest.fixture
def scores(frame):
    rows = [(1, 1, 0.9), (1, 1, 0.5), (1, 1, 0.2), (1, 0, 0.7), (1, 0, 0.1)]
    return classification.with_label_counts(
        frame("run int, label int, score double", *rows)
    )


@pytest.fixture
def employees(frame):
    return frame(
        "id_funcionario long, horas_trabalhadas_semana long, genero string, risco_burnout long",
        *[
            (1, 41, "a", 1),
            (2, 39, "a", 0),
            (3, 40, "b", 0),
            (4, 40, "b", 7),
            (5, None, "b", 0),
        ],
    ).to(SILVER)


@pytest.fixture
def predictions(spark):
    rows = [
        (
            "f",
            hour,
            1,
            float(probability >= 0.5),
            probability,
            '{"WorkHoursPerWeek": 41}',
            at_hour(hour),
        )
        for hour, probability in enumerate([0.2, 0.5, 0.9, math.nan, 0.4, 0.1, 0.6])
    ]
    return create_local_df(spark, rows, PREDICTION_ROWS)


@pytest.fixture
def deliveries(spark):
    valid_payload = b'{"WorkHoursPerWeek": 40, "Gender": "b"}'
    payloads = [
        (1, valid_payload),
        (1, valid_payload),
        (2, b"\xff"),
        (3, b"[]"),
        (4, b"{}"),
    ]
    return create_local_df(
        spark,
        [(msg_id, 7, at_hour(msg_id), payload) for msg_id, payload in payloads],
        DELIVERIES,
    )


def test_classification_report(scores):
    expected = [
        (1, "NoBurnout", 1 / 2, 1 / 2, 1 / 2, 2),
        (1, "Burnout", 2 / 3, 2 / 3, 2 / 3, 3),
        (1, "accuracy", None, None, 3 / 5, 5),
        (1, "macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
        (1, "weighted avg", 3 / 5, 3 / 5, 3 / 5, 5),
    ]
    assert_same_rows(classification.classification_report(scores, ["run"]), expected)


def test_threshold_sweep_and_calibration(scores):
    expected_sweep = [
        (1, 20, 3, 1, 0, 1, 3 / 4, 1.0, 6 / 7),
        (1, 80, 1, 0, 2, 2, 1.0, 1 / 3, 1 / 2),
    ]
    assert_same_rows(
        classification.threshold_sweep(scores, ["run"], [20, 80]), expected_sweep
    )
    expected_bins = [(1, 1, 2, 0.15, 1 / 2, 0.65 / 2), (1, 2, 3, 0.7, 2 / 3, 0.75 / 3)]
    assert_same_rows(classification.calibration(scores, ["run"], 2), expected_bins)


def test_workforce_reports(employees):
    expected_segments = [
        ("genero", "a", 2, 1, 50.0, 50.0),
        ("genero", "b", 2, 0, 0.0, 50.0),
    ]
    assert_same_rows(
        workforce.burnout_by_segment(employees, ["genero"]), expected_segments
    )
    expected_top_risks = [(None, 1, 1, 0.9, 4), (None, 2, 2, 0.5, 4)]
    assert_same_rows(workforce.top_risks(employees, MODEL, 2), expected_top_risks)
    assert_same_rows(
        workforce.backtest(employees, [MODEL]), [(1, True, 3, 3, 1 / 3, 1.0, 0)]
    )


def test_explain_scores_uses_workforce_baseline(employees):
    sqrt_3 = math.sqrt(3)
    expected = [
        (1, 0.9, 3.0, 1.0, sqrt_3, 1.0, 1.0, "WorkHoursPerWeek"),
        (2, 0.5, 1 / 3, 1.0, sqrt_3, 1.0, 1.0, "Gender"),
        *(
            (key, 0.5, 1.0, 1.0, 1 / sqrt_3, 1.0, 1.0, "WorkHoursPerWeek")
            for key in (3, 4)
        ),
    ]
    assert_same_rows(workforce.explain_scores(employees, MODEL), expected)


def test_history_reports(predictions, employees):
    expected_episodes = [
        (1, 1, at_hour(1), at_hour(2), 2, 0.9, at_hour(4)),
        (1, 2, at_hour(6), at_hour(6), 1, 0.6, None),
    ]
    assert_same_rows(history.risk_episodes(predictions), expected_episodes)
    assert_same_rows(
        history.latest_per_employee(predictions), [(1, at_hour(6), 0.6, 0.1, 6, 0.9)]
    )
    assert_same_rows(
        history.daily_agreement(predictions, employees), [(DAY, 1, 3, 0, 3, 0, None)]
    )
    expected_comparison = [("f", 6, 2.7 / 6, 0.75, 2.1 / 6, 3, 0)]
    assert_same_rows(
        succession.compare_with_history(predictions, MODEL), expected_comparison
    )


def test_message_reports(deliveries, employees):
    assert_same_rows(messages.daily_quality(deliveries), [(DAY, 5, 4, 1, 1, 1, 0, 1)])
    expected_unseen = [
        ("Gender", "b", None, 1, at_hour(1)),
        ("HasMentalHealthSupport", "0", None, 1, at_hour(1)),
    ]
    assert_same_rows(messages.unseen_categories(deliveries, MODEL), expected_unseen)
    drift_df = messages.weekly_drift(deliveries, employees).filter("distance > 0")
    assert_same_rows(
        drift_df, [(DAY, "WorkHoursPerWeek", 1, 0.5), (DAY, "Gender", 1, 0.5)]
    )


def test_scorer_reports(spark):
    request = '{"instances": [{"WorkHoursPerWeek": 41}, {"WorkHoursPerWeek": 39}]}'
    response = '{"predictions": [0], "probabilities": [0.25]}'
    rows = [
        (i, at_hour(i), request, status, response)
        for i, status in enumerate([200, 500, None, 404])
    ]
    calls_df = create_local_df(spark, rows, SCORER_CALLS)
    assert_same_rows(scorer.daily_health(calls_df), [(DAY, 4, 1, 2, 8, 1, 1 / 8)])
    expected_comparison = [(DAY, 1, 0.25, 0.75, 0.5, 1, 0)]
    assert_same_rows(
        succession.compare_with_remote_scorer(calls_df, MODEL), expected_comparison
    )


def test_load_reports(frame, employees):
    records = [(1, "30"), (9, "31"), (9, "32"), (8, "old")]
    rows = [
        (4 * load_id + i, load_id, *record)
        for load_id in (1, 2)
        for i, record in enumerate(records)
    ]
    bronze_df = frame("row_seq long, load_id long, employeeid long, age string", *rows)
    assert_same_rows(
        loads.find_duplicate_loads(bronze_df), [(1, 4, 4, None), (2, 4, 4, 1)]
    )
    expected_outcomes = [(1, 4, 1, 1, 1, 1), (2, 4, 1, 1, 2, 0)]
    assert_same_rows(loads.load_outcomes(bronze_df, employees), expected_outcomes)
    expected_rejected = [
        (4 * load_id + 3, "idade", load_id, "not_a_number", "old") for load_id in (1, 2)
    ]
    assert_same_rows(loads.rejected_values(bronze_df), expected_rejected)
    changes_df = loads.ignored_changes(bronze_df, employees).filter(
        "column_name in ('idade', 'genero')"
    )
    assert_same_rows(changes_df, [("idade", 1, 0, 0, 1, 0), ("genero", 1, 0, 0, 0, 1)])
