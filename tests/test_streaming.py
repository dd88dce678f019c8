"""Tests for streaming jobs, covering multiple micro-batches and recovery from mid-batch failures."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emberwatch.model.scoring import BurnoutModel
from emberwatch.model.store import ModelStore
from emberwatch.operators.frames import create_local_df
from emberwatch.plans import layers_sql, streams_sql
from emberwatch.plans.common_sql import GOLD_COLUMNS
from emberwatch.reports.history import file_totals
from emberwatch.schemas import BIGINT, build_schema
from emberwatch.sources import table as tables
from emberwatch.sources.lake import Lake
from emberwatch.sources.prediction_files import (
    TableBackedPredictionFiles,
    PredictionFolder,
    read_prediction_file,
)
from emberwatch.sources.table import Table
from emberwatch.sources.topic import to_deliveries
from emberwatch.streaming import scoring
from emberwatch.streaming.drain import process_available_batches
from emberwatch.streaming.ingest import ingest_topic
from emberwatch.streaming.ledger import DeduplicationStore
from emberwatch.streaming.loads import (
    load_bronze_incrementally,
    load_new_prediction_files,
)
from emberwatch.streaming.monitors import DepartmentRisk, HourlyRisk, LatestRisk
from emberwatch.streaming.rollup import Rollup
from emberwatch.streaming.scoring import (
    score_new_batch_files,
    retrain_and_score,
    run_file_scoring_pipeline,
    score_topic,
)
from tests.brute_force import parse_json
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def source(spark, awkward_folder) -> Lake:
    return Lake(spark, awkward_folder)


@pytest.fixture
def topic(source, lake) -> Table:
    """Split the deliveries across two commits so redeliveries and late arrivals span batches."""
    table = lake.table("topic_messages")
    deliveries = source.read("topic_messages").collect()
    for batch in (deliveries[::2], deliveries[1::2]):
        table.append(create_local_df(lake.spark, batch, table.schema))
    return table


@pytest.fixture
def stop_and_resume(monkeypatch):
    def run(job, table_name: str, fail_on_write: int = 2) -> None:
        """Fail the job just before the given write to the table, then rerun it to completion."""
        original_append = Table.append
        write_counts = Counter()

        def failing_append(table: Table, *args) -> int:
            write_counts[Path(table.path).stem] += 1
            if (
                Path(table.path).stem == table_name
                and write_counts[table_name] == fail_on_write
            ):
                raise InterruptedError
            return original_append(table, *args)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            patch.setattr(Table, "append", failing_append)
            job()
        job()

    return run


def test_ingest_writes_every_delivery_exactly_once(lake, topic, stop_and_resume):
    output_dir = lake.path("batches")
    stop_and_resume(
        lambda: ingest_topic(topic, lake.path("subscription"), output_dir, lake, 1),
        "batches",
    )

    expected_log = []
    expected_lines = []
    expected_undecodable = []
    for delivery in topic.read().collect():
        try:
            text = delivery.payload.decode()
        except (AttributeError, UnicodeDecodeError):
            expected_undecodable.append(delivery)
            expected_log.append((delivery.message_id, "undecodable", None, None, None))
            continue
        _, value = parse_json(text)
        log_fields = (
            ("object", None, len(value))
            if isinstance(value, dict)
            else ("raw", text, None)
        )
        expected_lines.append(
            value if isinstance(value, dict) else {"_raw_message": text}
        )
        expected_log.append((delivery.message_id, *log_fields, expected_lines[-1]))

    actual_log = [
        (*row[:-1], row.json_line and json.loads(row.json_line))
        for row in lake.read("ingest_log").collect()
    ]
    output_bytes = b"".join(
        path.read_bytes() for path in Path(output_dir).rglob("part-*")
    )
    assert_same_rows(actual_log, expected_log)
    assert_same_rows(
        [[json.loads(line)] for line in output_bytes.splitlines()],
        [[line] for line in expected_lines],
    )
    assert_same_rows(lake.read("undecodable_messages"), expected_undecodable)


@pytest.mark.parametrize("stopped_at", ["predictions", "undecodable_messages"])
def test_scoring_appends_every_delivery_exactly_once(
    source, lake, topic, store, stop_and_resume, stopped_at
):
    stop_and_resume(
        lambda: score_topic(
            topic, lake.path("subscription"), store, lake, batch_size=1
        ),
        stopped_at,
    )
    predictions_df = lake.read("predictions")
    scores_df = predictions_df.select(
        "message_id", "id_funcionario", "model_id", "probability", "prediction"
    )
    assert_matches_sql(scores_df, streams_sql.DELIVERY_PREDICTIONS, source.folder)
    rows = predictions_df.collect()
    assert len({row.id_pred for row in rows}) == len(rows)
    assert "prose" in {row.raw_message for row in rows}
    assert len(rows) + lake.read("undecodable_messages").count() == topic.read().count()


def test_new_model_version_scores_only_new_messages_after_restart(spark, lake):
    topic = lake.table("topic_messages")
    store = ModelStore(lake)
    expected = []
    for message_id, intercept in enumerate([-1.0, 0.0]):
        model = store.publish(BurnoutModel(intercept, 40.0, 0.0, 1.0, {}))
        delivery = (message_id, None, model.created_at, b'{"WorkHoursPerWeek": 40}')
        topic.append(create_local_df(spark, [delivery], topic.schema))
        assert score_topic(topic, lake.path("subscription"), store, lake) == 1
        expected.append((message_id, model.model_id, int(intercept >= 0)))
    assert_same_rows(
        lake.read("predictions").select("message_id", "model_id", "prediction"),
        expected,
    )
    assert score_topic(topic, lake.path("another subscription"), store, lake) == 2


def test_each_batch_file_is_scored_exactly_once(
    spark, lake, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "scored"
    original_write = PredictionFolder.write

    def write_then_fail(*args) -> None:
        original_write(*args)
        raise InterruptedError

    def run_scoring() -> int:
        return score_new_batch_files(
            str(input_dir), lake.path("subscription"), str(output_dir), store
        )

    input_dir.mkdir()
    (input_dir / "first.jsonl").write_text(
        '{"id_funcionario": 1}\n{"id_funcionario": 2}\n'
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PredictionFolder, "write", write_then_fail)
        run_scoring()
    (input_dir / "second.jsonl").write_text('{"id_funcionario": 3}\n')
    run_scoring()
    assert run_scoring() == 0
    output_dfs = [
        read_prediction_file(spark, str(path))
        for path in sorted(output_dir.glob("predictions*"))
    ]
    assert [[row.id_funcionario for row in df.collect()] for df in output_dfs] == [
        [1, 2],
        [3],
    ]


def test_resuming_does_not_retrain(source, lake, topic, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    args = (source.table("silver_employees"), topic, lake.path("subscription"), lake)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(scoring, "score_topic", raise_interrupted)
        retrain_and_score(*args)
    assert retrain_and_score(*args) > 0
    assert retrain_and_score(*args) == 0
    assert len(ModelStore(lake).versions()) == 1


@pytest.mark.parametrize("view", ["hourly_risk", "latest_risk", "department_risk"])
def test_monitors_count_every_message_exactly_once(
    source, lake, topic, store, stop_and_resume, view
):
    monitor, sql = {
        "hourly_risk": (HourlyRisk(lake), streams_sql.HOURLY_RISK),
        "latest_risk": (LatestRisk(lake), streams_sql.LATEST_RISK),
        "department_risk": (
            DepartmentRisk(lake, source.table("silver_employees")),
            streams_sql.DEPARTMENT_RISK,
        ),
    }[view]
    stop_and_resume(lambda: monitor.update(topic, store.latest(), batch_size=1), view)
    assert_matches_sql(monitor.read(), sql, source.folder)


def test_deduplication_store_reads_only_buckets_overlapping_batch(
    spark, lake, monkeypatch
):
    id_schema = build_schema(message_id=BIGINT)
    dedup_store = DeduplicationStore(
        lake.table("recent", id_schema), lake.table("buckets", id_schema), 2
    )
    original_read_commits = Table.read_commits
    scanned_commits = []

    def spy_read_commits(table: Table, *commits: str):
        scanned_commits.extend(commits)
        return original_read_commits(table, *commits)

    def deduplicate_ids(commit: str, *ids: int) -> list[int]:
        batch_df = create_local_df(
            spark, [(message_id,) for message_id in ids], id_schema
        )
        return sorted(
            message_id
            for (message_id,) in dedup_store.first_deliveries(
                batch_df, batch_df, commit
            ).collect()
        )

    assert deduplicate_ids("early", -2, 1, 1) == [-2, 1]
    assert deduplicate_ids("nothing") == []
    assert deduplicate_ids("middle", 10, 12) == [10, 12]
    assert deduplicate_ids("later", 30, 31) == [30, 31]
    monkeypatch.setattr(Table, "read_commits", spy_read_commits)
    assert (
        deduplicate_ids("last", 11, 12, 50)
        == deduplicate_ids("last", 11, 12, 50)
        == [11, 50]
    )
    assert [commit for commit in scanned_commits if commit != "last"] == ["later_10_12"]
    assert deduplicate_ids("again", -2, 0, 11, 31, 50) == [0]


def test_rollup_compaction_preserves_sums(spark, lake):
    table = lake.table("sums", build_schema(id=BIGINT, total=BIGINT))
    rollup = Rollup(table, ["id"], {"total": F.sum("total")}, max_unfolded=2)
    for batch_id in (1, 2, 3, 1, 3, 4):
        rollup.add(
            spark.range(batch_id).withColumn("total", F.lit(1)), f"batch-{batch_id}"
        )
        assert len(table.commits()) <= 2
    assert_same_rows(rollup.read(), [(0, 4), (1, 3), (2, 2), (3, 1)])


def test_incremental_bronze_load_updates_silver_and_gold(source, lake, stop_and_resume):
    raw_df = source.read("bronze_employees")
    bronze = lake.table("bronze_employees")
    silver = lake.copy_from(source, "silver_employees")
    gold = lake.table("gold_employees")

    def run_incremental_load() -> None:
        load_bronze_incrementally(
            bronze, lake.path("subscription"), silver, gold, lake.table("rejected"), 1
        )

    for predicate in ("row_seq < 100", "row_seq between 100 and 199", "row_seq >= 200"):
        bronze.append(raw_df.filter(predicate).repartition(3))
    stop_and_resume(run_incremental_load, "gold_employees")
    assert len(gold.commits()) == 3
    assert_matches_sql(silver.read(), layers_sql.SILVER_AFTER_LOAD, source.folder)
    assert_matches_sql(
        gold.read(),
        f"SELECT {GOLD_COLUMNS} FROM {layers_sql.NEW_EMPLOYEES}",
        source.folder,
    )


def test_duplicate_prediction_file_is_not_reloaded(source, lake, stop_and_resume):
    landing_table = lake.copy_from(source, "prediction_rows")
    landing_table.append(landing_table.read())
    targets = lake.table("predictions"), lake.table("set_aside_predictions")
    files = TableBackedPredictionFiles(landing_table)
    checkpoint_dir = lake.path("subscription")
    stop_and_resume(
        lambda: load_new_prediction_files(files, checkpoint_dir, *targets, 1),
        "predictions",
        1,
    )
    totals_df = file_totals(*(table.read() for table in targets))
    assert_matches_sql(totals_df, streams_sql.PREDICTION_FILE_TOTALS, source.folder)


def test_prediction_file_spanning_batches_is_fully_loaded(spark, lake, stop_and_resume):
    df = spark.range(50, numPartitions=5).selectExpr(
        "if(id % 10 = 3, '{', '{}') as raw_features"
    )
    files = PredictionFolder(spark, lake.path("scored"))
    checkpoint_dir = lake.path("subscription")
    files.write(df, datetime(2025, 3, 1), "only")
    targets = lake.table("predictions"), lake.table("set_aside_predictions")
    stop_and_resume(
        lambda: load_new_prediction_files(files, checkpoint_dir, *targets, 2),
        "predictions",
    )
    assert (
        load_new_prediction_files(files, lake.path("another subscription"), *targets, 3)
        == 0
    )
    assert [table.read().count() for table in targets] == [45, 5]


def test_file_scoring_pipeline_scores_each_message_exactly_once(spark, lake, store):
    topic = lake.table("topic_messages")
    for start in (0, 5):
        payload_expr = "binary(to_json(struct(id as id_funcionario))) as payload"
        topic.append(
            spark.range(start, start + 5).selectExpr("id as message_id", payload_expr)
        )
        assert run_file_scoring_pipeline(topic, store, lake) == 5
    assert_same_rows(
        lake.read("predictions").select("id_funcionario"), [(i,) for i in range(10)]
    )


def test_commit_with_many_files_is_split_into_micro_batches(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 2)
    table = Table.of(spark.range(50, numPartitions=5), lake.path("numbers"))
    batch_sizes = {}
    stream = table.stream()
    checkpoint_dir = lake.path("subscription")
    process_available_batches(
        stream,
        checkpoint_dir,
        lambda df, commit: batch_sizes.setdefault(commit, df.count()),
    )
    assert list(batch_sizes.values()) == [20, 20, 10]


def test_kafka_records_convert_to_deliveries_with_unique_increasing_ids(spark):
    kafka_df = spark.range(4).selectExpr(
        "id div 2 as offset",
        "int(id % 2) as partition",
        "binary('12') as key",
        "binary('{}') as value",
        "timestamp_seconds(60) as timestamp",
    )
    deliveries = to_deliveries(kafka_df).collect()
    assert [row.message_id for row in deliveries] == sorted(
        {row.message_id for row in deliveries}
    )
    assert deliveries[0][1:] == (12, datetime(1970, 1, 1, 0, 1), b"{}")
