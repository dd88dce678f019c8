"""Tests for scoring batch files and requests, using synthetic check-ins and scorer responses."""

import io
import json
import urllib.error
import urllib.request
from datetime import timedelta
from itertools import batched, groupby
from pathlib import Path
from urllib.response import addinfourl

import pytest

from emberwatch.errors import MissingInputError
from emberwatch.functions.times import utc_now
from emberwatch.jobs import predict
from emberwatch.jobs.predictions import PredictionSaveResult, save_latest_file
from emberwatch.operators.frames import create_local_df
from emberwatch.plans.common_sql import IS_SCORABLE, LINE_RECORDS
from emberwatch.plans.scoring import scorer_request_slices
from emberwatch.schemas import BATCH_LINES, BIGINT, STRING, build_schema
from emberwatch.sources.endpoint import ScoringEndpoint, create_http_transport
from emberwatch.sources.prediction_files import PredictionFolder, read_prediction_file
from emberwatch.streaming.loads import load_new_prediction_files
from tests.compare import query_rows


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def targets(lake):
    return lake.table("predictions"), lake.table("set_aside_predictions")


def test_missing_input_fails_and_empty_input_writes_nothing(spark, lake, inbox, store):
    with pytest.raises(MissingInputError):
        predict.predict_batch_files(spark, str(inbox / "absent"), lake.folder, store)
    (inbox / "batch.jsonl").touch()
    assert predict.predict_batch_files(spark, str(inbox), lake.folder, store) is None
    assert not Path(lake.folder).exists()


def test_batch_predictions_are_loaded_exactly_once(spark, lake, inbox, store, targets):
    (inbox / "batch.jsonl").write_text(
        '{"id_funcionario": 4, "WorkHoursPerWeek": 60, "genero": "Não"}\n  hello \n'
    )
    output_dir = lake.path("out")
    paths = {
        predict.predict_batch_files(spark, str(inbox), output_dir, store)
        for _ in range(2)
    }
    files = PredictionFolder(spark, output_dir)
    assert save_latest_file(files, *targets) == PredictionSaveResult(2, 0)
    assert save_latest_file(files, *targets) == PredictionSaveResult(0, 0)
    assert load_new_prediction_files(files, lake.path("subscription"), *targets) == 2

    rows = targets[0].read().orderBy("line_no").collect()
    assert {row.file_name for row in rows} == {Path(path).name for path in paths}
    assert len({row.id_pred for row in rows}) == 4
    assert [row.id_funcionario for row in rows] == [4, 4, None, None]
    assert json.loads(rows[0].raw_features)["Gender"] == "Não"
    assert abs(utc_now() - rows[0].predicted_at) < timedelta(minutes=10)
    written_rows = read_prediction_file(spark, max(paths)).collect()
    assert [row.raw_text for row in written_rows] == [None, "hello"]


def test_save_latest_file_selects_by_name_and_allows_missing_columns(
    spark, inbox, targets
):
    files = PredictionFolder(spark, str(inbox))
    assert save_latest_file(files, *targets) == PredictionSaveResult()
    (inbox / "predictions_100.csv").write_text("prediction,raw_features\n1,{'a': 1}\n")
    assert save_latest_file(files, *targets) == PredictionSaveResult(0, 1)
    (inbox / "predictions_99.csv").write_text("prediction,probability\n1.0,0.75\n")
    assert save_latest_file(files, *targets) == PredictionSaveResult(1, 0)
    (inbox / "predictions_999.csv").touch()
    assert save_latest_file(files, *targets) == PredictionSaveResult()

    (saved,) = targets[0].read().collect()
    assert (saved.id_funcionario, saved.prediction, saved.probability) == (
        None,
        1,
        0.75,
    )
    assert json.loads(saved.raw_features) == {
        "prediction": "1.0",
        "probability": "0.75",
    }
    assert abs(utc_now() - saved.predicted_at) < timedelta(minutes=10)


def test_retry_completes_partially_committed_prediction_file(spark, inbox):
    files = PredictionFolder(spark, str(inbox))
    df = spark.range(6, numPartitions=3)
    path = files.write(df.toDF("line_no"), utc_now(), "first")
    (commit_marker,) = inbox.glob("predictions_*/_commit-first*")
    staging_dir = inbox / commit_marker.name.removeprefix("_commit-first")
    part_file = max(commit_marker.parent.glob("part-*"))
    staging_dir.mkdir()
    part_file.rename(staging_dir / part_file.name)
    assert files.write(df.toDF("line_no"), utc_now(), "first") == path
    assert read_prediction_file(spark, path).count() == 6


def test_each_request_gets_one_response_in_instance_order(spark, lake, store):
    instances = [{"WorkHoursPerWeek": 9000}, None, {"WorkHoursPerWeek": -9000}]
    bodies = map(
        json.dumps, [{"instances": instances}, {"instances": []}, {"rows": instances}]
    )
    requests_df = create_local_df(
        spark, enumerate(bodies), build_schema(call_id=BIGINT, request_body=STRING)
    )
    assert predict.serve_requests(requests_df, lake.table("responses"), store) == 3
    scored_response, empty_response, error_response = (
        json.loads(row.response_body)
        for row in sorted(lake.read("responses").collect())
    )
    assert scored_response == {
        "predictions": [1, None, 0],
        "probabilities": pytest.approx([1, None, 0], abs=1e-3),
    }
    assert empty_response == {"predictions": [], "probabilities": []}
    assert list(error_response) == ["error"]


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_request_slices_contain_scorable_lines_in_file_order(request, spark, data):
    def build_instance(line: dict) -> dict:
        return {
            "WorkHoursPerWeek": line["work_hours"],
            "SleepHours": line["sleep_band"],
            "Gender": line["gender"],
            "CommuteTime": line[
                "commute_minutes" if line["commute_word"] is None else "commute_word"
            ],
            "HasMentalHealthSupport": line["support"],
        }

    folder = request.getfixturevalue(data)
    expected = []
    lines = query_rows(
        f"FROM {LINE_RECORDS} WHERE {IS_SCORABLE} ORDER BY batch_id, line_no", folder
    )
    for batch_id, batch_lines in groupby(lines, lambda line: line["batch_id"]):
        for slice_no, chunk in enumerate(batched(batch_lines, 100), 1):
            body = {"instances": [build_instance(line) for line in chunk]}
            expected.append(
                (
                    batch_id,
                    slice_no,
                    len(chunk),
                    chunk[0]["line_no"],
                    chunk[-1]["line_no"],
                    body,
                )
            )
    slices = sorted(scorer_request_slices(spark, folder).collect())
    assert [(*row[:-1], json.loads(row.request_body)) for row in slices] == expected


def test_failed_or_incomplete_response_does_not_affect_other_requests(spark, lake):
    def fake_transport(body: str, timeout: float) -> tuple[int, str]:
        hours = [
            instance["WorkHoursPerWeek"] for instance in json.loads(body)["instances"]
        ]
        if hours[0] == 3 or timeout != 30:
            raise ValueError("any failure at all")
        if hours[0] == 5:
            return 200, json.dumps({"items": [{"prediction": 1, "probability": 0.5}]})
        response = {
            "predictions": [0] * 5,
            "probabilities": [value / 10 for value in hours],
        }
        return 500 if hours[0] == 7 else 200, json.dumps(response)

    raw_lines = [
        "unreadable",
        *(json.dumps({"WorkHoursPerWeek": hours}) for hours in range(1, 10)),
    ]
    lines_df = create_local_df(
        spark, [(1, i, text) for i, text in enumerate(raw_lines)], BATCH_LINES
    )
    endpoint = ScoringEndpoint(fake_transport, connections=1, calls_per_task=2)
    path = predict.predict_lines_remotely(
        lines_df, lake.path("out"), endpoint, lake.table("calls"), 2
    )
    assert len(lake.table("calls").commits()) == 3
    probabilities = [
        row.probability
        for row in read_prediction_file(spark, path).orderBy("line_no").collect()
    ]
    assert probabilities == [None, 0.1, 0.2, None, None, 0.5, None, None, None, 0.9]
    calls = sorted(lake.read("calls").collect())
    assert [call.http_status for call in calls] == [200, None, 200, 500, 200]


def test_http_transport_posts_json_and_reports_error_statuses(monkeypatch):
    def fake_urlopen(request: urllib.request.Request, timeout: float):
        assert (request.get_method(), timeout) == ("POST", 30)
        assert request.get_header("Content-type") == "application/json"
        if request.data == b"{}":
            raise urllib.error.HTTPError(
                request.full_url, 422, "refused", {}, io.BytesIO(b"no")
            )
        return addinfourl(io.BytesIO(request.data), {}, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = create_http_transport("http://scorer.invalid/predict")
    assert post('["Não"]', 30) == (200, '["Não"]')
    assert post("{}", 30) == (422, "no")
