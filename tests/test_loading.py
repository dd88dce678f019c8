"""Batch load tests using synthetic CSV files on disk, some intentionally malformed."""

import os
from pathlib import Path

import pytest

from emberwatch.errors import MissingInputError, SchemaMismatchError
from emberwatch.jobs import medallion
from emberwatch.jobs.bronze import (
    BronzeLoadResult,
    append_objects,
    load_named_object,
    load_newest_object,
)
from emberwatch.jobs.silver import (
    SilverLoadResult,
    load_silver,
    load_silver_strict,
    upsert_silver,
)
from emberwatch.operators.conform import CastFailure, cast_whole_columns
from emberwatch.operators.frames import create_local_df
from emberwatch.schemas import BIGINT, DOUBLE, STRING, build_schema
from emberwatch.sources.bucket import FileSystemBucket
from tests.compare import assert_same_rows

SURVEY_CSV = """EmployeeID,Age,Gender,Consent,SubmittedOn
1,30,"Outro, n/a",true,2025-03-01
2,41.5,,FALSE,2025-03-02
3,cut
1,50,Feminino,true,2025-03-03
,28,Outro,true,2025-03-04
"""


@pytest.fixture
def bucket(spark, tmp_path: Path):
    def create_bucket(files: dict[str, str]) -> FileSystemBucket:
        """Create a bucket containing the given files with increasing modification times."""
        for mtime_offset, (name, content) in enumerate(files.items()):
            path = tmp_path / "the bucket" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content)
            os.utime(path, (1_740_000_000 + mtime_offset,) * 2)
        return FileSystemBucket(spark, str(tmp_path / "the bucket"))

    return create_bucket


@pytest.fixture
def bronze(spark, lake):
    rows = [
        (1, 1, 10, "30"),
        (2, 1, 11, "old"),
        (3, 2, 11, "41"),
        (4, 2, 10, None),
        (5, 3, 12, "9.9"),
    ]
    table = lake.table("bronze_employees")
    table.append(
        create_local_df(
            spark,
            rows,
            build_schema(row_seq=BIGINT, load_id=BIGINT, employeeid=BIGINT, age=STRING),
        )
    )
    return table


def get_ages_by_employee(table):
    return dict(table.read().select("id_funcionario", "idade").collect())


def test_named_object_load_infers_schema_and_appends_on_rerun(bucket, lake):
    source = bucket({"a [1].csv": SURVEY_CSV})
    raw = lake.table("raw")
    malformed = lake.table("malformed")
    for _ in range(2):
        result = load_named_object(source, "a [1].csv", raw, malformed)
        assert result == BronzeLoadResult(
            "a [1].csv", inserted_rows=4, malformed_lines=1
        )
    raw_df = raw.read().orderBy("row_seq")
    assert [dtype for _, dtype in raw_df.dtypes[2:]] == [
        "bigint",
        "double",
        "string",
        "boolean",
        "string",
    ]
    assert [row[1:3] for row in raw_df.collect()] == [
        (load_id, employee_id) for load_id in (1, 2) for employee_id in (1, 2, 1, None)
    ]
    assert malformed.read().first() == ("a [1].csv", 4, "3,cut")


def test_loads_latest_csv_under_prefix(bucket, lake):
    names = ["in/old.csv", "in/deep/NEW.CSV", "in/newer.csv.bak", "out/newest.csv"]
    source = bucket(dict.fromkeys(names, "Age\n1\n"))
    tables = (
        lake.table("raw"),
        lake.table("malformed"),
    )
    assert load_newest_object(source, "in/", *tables).object_name == "in/deep/NEW.CSV"
    with pytest.raises(MissingInputError, match="no CSV object"):
        load_newest_object(source, "elsewhere/", *tables)
    with pytest.raises(MissingInputError, match="old.csv"):
        load_named_object(source, "old.csv", *tables)


def test_append_to_existing_table_is_atomic_per_file(bucket, lake, bronze):
    source = bucket(
        {
            "z_first.csv": "Age,EmployeeID\n20,20\n21,\n",
            "second.csv": "Age\n22\n",
            "empty.csv": "Age\n",
            "malformed.csv": "Age\n23\n23,23\n",
            "unknown_column.csv": "Age,Shoe\n24,44\n",
            "bad_value.csv": "EmployeeID\n25\n25.5\n",
        }
    )
    for name in ("unknown_column.csv", "bad_value.csv"):
        with pytest.raises(SchemaMismatchError):
            load_named_object(source, name, bronze, lake.table("malformed"))
    statuses = dict(
        append_objects(source, bronze).select("object_name", "status").collect()
    )
    assert statuses.pop("z_first.csv") == statuses.pop("second.csv") == "appended"
    assert all(name == f"{status}.csv" for name, status in statuses.items())
    assert_same_rows(
        bronze.read().filter("row_seq > 5"),
        [(6, 4, 20, "20"), (7, 4, None, "21"), (8, 5, None, "22")],
    )


def test_silver_load_keeps_first_valid_row_per_key_and_is_idempotent(lake, bronze):
    silver = lake.table("silver")
    rejected = lake.table("rejected")
    assert load_silver(bronze, silver, rejected) == SilverLoadResult(5, 1, 3)
    assert load_silver(bronze, silver, rejected) == SilverLoadResult(5, 0, 0)
    assert get_ages_by_employee(silver) == {10: 30, 11: 41, 12: 9}
    assert rejected.read().collect() == [(2, 1, 11, "old")]


def test_strict_load_writes_no_rows_from_rejected_batch(lake, bronze):
    silver = lake.table("silver_employees")
    expected = [
        (1, "refused", 2, 1, 0, 0),
        (2, "committed", 2, 0, 2, 2),
        (3, "committed", 1, 0, 1, 3),
    ]
    assert_same_rows(load_silver_strict(bronze, silver), expected)
    assert {
        row.inserted_rows for row in load_silver_strict(bronze, silver).collect()
    } == {0}
    assert get_ages_by_employee(silver) == {10: None, 11: 41, 12: 9}


def test_single_cast_failure_leaves_column_unchanged(spark):
    df = create_local_df(
        spark,
        [(1, "4", "4"), (2, "4.5", "4.5")],
        build_schema(no=BIGINT, a=STRING, b=STRING),
    )
    converted_df, failures = cast_whole_columns(
        df, build_schema(a=BIGINT, b=DOUBLE).fields, "no"
    )
    assert converted_df.collect() == [(1, "4", 4.0), (2, "4.5", 4.5)]
    assert failures == {"a": CastFailure(1, 2)}


def test_medallion_pipeline_can_be_rerun_after_interruption(bucket, lake, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    source = bucket({"survey.csv": SURVEY_CSV})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(medallion, "load_gold", raise_interrupted)
        medallion.run_medallion(source, lake, "survey.csv")
    result = medallion.run_medallion(source, lake, "survey.csv")
    assert result == medallion.MedallionResult(
        BronzeLoadResult("survey.csv", 4, 1), SilverLoadResult(4, 1, 0), 2
    )
    assert get_ages_by_employee(lake.table("gold_employees")) == {1: 30, 2: 41}


def test_backfill_loads_oldest_file_first_and_is_idempotent(bucket, lake):
    source = bucket(
        {
            "z.csv": "Age,EmployeeID\n60,2\n",
            "a.csv": SURVEY_CSV,
            "notes.txt": "EmployeeID\n9\n",
        }
    )
    tables = [
        lake.table(name) for name in ("silver_employees", "gold_employees", "refused")
    ]
    assert medallion.backfill(source, *tables) == medallion.BackfillResult(2, 2, 2)
    assert medallion.backfill(source, *tables) == medallion.BackfillResult(0, 0, 0)
    assert get_ages_by_employee(tables[1]) == {1: 30, 2: 60}
    reasons = dict(tables[2].read().select("line_no", "reason").collect())
    assert reasons == {4: "malformed", 6: "rejected"}


def test_hidden_and_empty_files_are_treated_as_regular_objects(bucket, lake):
    names = ["old.csv", "_incoming/new.csv", ".odd #1 50%.csv", "_new.csv"]
    files = {
        name: f"EmployeeID,Age\n{employee_id},30\n"
        for employee_id, name in enumerate(names)
    }
    source = bucket({"empty.csv": "", **files})
    raw = lake.table("bronze_employees")
    assert medallion.run_medallion(source, lake, prefix="").bronze == BronzeLoadResult(
        "_new.csv", 1, 0
    )
    assert source.newest("_incoming/").name == "_incoming/new.csv"
    assert (
        load_named_object(
            source, "empty.csv", raw, lake.table("malformed")
        ).inserted_rows
        == 0
    )
    statuses = dict(
        append_objects(source, raw).select("object_name", "status").collect()
    )
    assert statuses == {"empty.csv": "empty", **dict.fromkeys(names, "appended")}
    tables = [lake.table(name) for name in ("silver", "gold", "refused")]
    assert medallion.backfill(source, *tables) == medallion.BackfillResult(0, 4, 4)


def test_latest_survey_load_into_externally_written_silver_is_idempotent(
    spark, bucket, lake
):
    silver = lake.table("silver_employees")
    gold = lake.table("gold_employees")
    spark.sql("select 2L as id_funcionario, 60L as idade").write.parquet(silver.path)
    source = bucket({"old.csv": "EmployeeID\n9\n", "a.csv": SURVEY_CSV})
    expected_bronze = BronzeLoadResult("a.csv", 4, 1)
    results = [
        medallion.load_newest_survey(source, "", lake, silver, gold) for _ in range(2)
    ]
    assert results[0] == medallion.SurveyLoadResult(1, expected_bronze, 1, 1, 2)
    assert results[1] == medallion.SurveyLoadResult(0, expected_bronze, 0, 0, 0)
    assert get_ages_by_employee(silver) == get_ages_by_employee(gold) == {1: 30, 2: 60}
