import shutil
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from emberwatch.errors import MissingInputError, SchemaMismatchError
from emberwatch.jobs import snapshot as snapshots
from emberwatch.jobs.snapshot import (
    export_snapshot,
    read_snapshot,
    load_training_source,
)
from emberwatch.operators.frames import create_local_df
from emberwatch.schemas import BIGINT, STRING, build_schema
from emberwatch.sources.lake import Lake
from emberwatch.sources.line_files import read_lines
from emberwatch.sources.table import CsvTable, Table
from emberwatch.streaming.drain import process_available_batches
from tests.compare import assert_same_rows


@pytest.fixture
def people(lake):
    return lake.table("people [new]", build_schema(id=BIGINT, name=STRING))


def employees(spark, *employee_ids):
    return spark.range(1).select(
        F.explode(F.lit(list(employee_ids))).alias("id_funcionario")
    )


def test_append_matches_columns_by_name(spark, people):
    assert people.is_empty()
    assert people.append(spark.sql("select 'Ana' as name, 1 as id")) == 1
    assert people.append(spark.range(2, 3)) == 1
    assert_same_rows(people.read(), [(1, "Ana"), (2, None)])
    with pytest.raises(SchemaMismatchError, match="age"):
        people.append(spark.sql("select 3 as id, 40 as age"))


def test_reading_missing_table_raises(lake):
    with pytest.raises(MissingInputError):
        lake.table("nothing").read()
    with pytest.raises(MissingInputError):
        lake.read("silver_employees")


def test_named_append_is_idempotent_after_compaction(spark, people):
    assert people.append(spark.range(3), "monday") == 3
    people.replace(people.read())
    assert people.append(spark.range(3), "monday") == 0
    assert people.read().count() == 3


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, people, tmp_path, write):
    people.append(spark.range(1))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('lost')) as id"
    )
    with pytest.raises(PySparkException, match="lost"):
        getattr(people, write)(failing_df)
    assert_same_rows(people.read(), [(0, None)])


def test_replace_preserves_snapshot_isolation(spark, people):
    people.append(spark.range(2))
    original_df = people.read()
    people.replace(spark.range(5))
    assert (original_df.count(), people.read().count()) == (2, 5)


def test_insert_absent_skips_existing_keys_and_rejects_null_keys(spark, people):
    people.append(spark.sql("select 1 as id, 'Ana' as name"))
    source_df = spark.range(3)
    assert people.insert_absent(source_df, ["id"], key_range=source_df) == 2
    with pytest.raises(PySparkException, match="null id"):
        people.insert_absent(spark.range(9).selectExpr("nullif(id, 8) as id"), ["id"])
    assert_same_rows(people.read(), [(0, None), (1, "Ana"), (2, None)])


def test_externally_written_table_is_read_only(spark, awkward_folder):
    silver = Lake(spark, awkward_folder).table("silver_employees")
    with pytest.raises(PermissionError):
        silver.replace(silver.read())


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, lake):
    def consume_stream() -> int:
        return process_available_batches(
            table.stream(), lake.path("subscription"), lambda df, _: df.count()
        )

    table = lake.table("numbers")
    version_dir = Path(lake.path("numbers.parquet/v000001"))
    table.append(spark.range(2), "monday")
    shutil.copytree(version_dir / "monday", version_dir / "tuesday")
    assert (table.read().count(), consume_stream(), table.has_commit("tuesday")) == (
        2,
        2,
        False,
    )
    assert table.append(spark.range(5), "tuesday") == 5
    assert (table.read().count(), consume_stream()) == (7, 5)


@pytest.mark.parametrize("layout", ["file", "folder", "partitions"])
def test_adopt_preserves_rows_and_allows_writes(spark, tmp_path, layout):
    path = tmp_path / "people"
    arrow_table = pa.table({"id": pa.array([1, 2], "int32"), "name": ["a", "b"]})
    if layout == "file":
        pq.write_table(arrow_table, path)
    else:
        pq.write_to_dataset(
            arrow_table, path, ["name"] if layout == "partitions" else None
        )
    table = Table(spark, str(path), build_schema(id=BIGINT, name=STRING))
    assert [table.adopt(["id"]) for _ in range(2)] == [2, 0]
    assert table.insert_absent(spark.range(2, 4), ["id"]) == 1
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (3, None)])
    assert table.replace(table.read()) == table.read().count() == 3


@pytest.mark.parametrize(
    "column", ["string(id) as id", "id % 2 as id", "nullif(id, 1) as id", "1"]
)
def test_adopt_rejects_invalid_schema_or_keys(spark, people, column):
    spark.range(3).selectExpr(column).write.parquet(people.path)
    with pytest.raises(SchemaMismatchError):
        people.adopt(["id"])
    assert people.commits() == []


def test_export_overwrites_snapshot_unless_source_is_empty(spark, lake):
    silver = lake.table("silver_employees")
    folder = lake.path("snapshot")
    silver.append(employees(spark, 1, 2))
    first, second = (export_snapshot(silver, folder) for _ in range(2))
    assert first == second and second.saved_rows == 2
    assert export_snapshot(lake.table("absent"), folder).saved_rows == 0
    assert spark.read.csv(second.path, header=True).count() == 2
    assert spark.read.csv(folder, header=True, recursiveFileLookup=True).count() == 2
    assert sorted(
        row.id_funcionario for row in read_snapshot(spark, folder).collect()
    ) == [1, 2]


# The snapshots are synthetic, and the last two are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (None, [1]),
        ("id_funcionario,idade\n8,30\n", [8]),
        ("id_funcionario,idade\n8,30,cut\n", [1]),
        ("", [1]),
    ],
)
def test_training_source_prefers_snapshot_and_falls_back_to_silver(
    spark, lake, tmp_path: Path, content, expected
):
    silver = lake.table("silver_employees")
    snapshot_path = tmp_path / "snapshot.csv"
    silver.append(employees(spark, 1))
    if content is not None:
        snapshot_path.write_text(content)
    source = load_training_source(str(snapshot_path), silver)
    assert [row.id_funcionario for row in source.employees.collect()] == expected
    assert source.name == ("silver" if expected == [1] else "snapshot")


def test_training_source_propagates_cluster_errors(spark, lake, monkeypatch):
    def raise_disk_full(_):
        raise PySparkException("No space left on device")

    silver = lake.table("silver_employees")
    silver.append(employees(spark, 1))
    export_snapshot(silver, lake.path("snapshot"))
    monkeypatch.setattr(snapshots, "checkpoint", raise_disk_full)
    with pytest.raises(PySparkException, match="No space"):
        load_training_source(lake.path("snapshot"), silver)


def test_csv_round_trip_preserves_special_characters(spark, lake):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "#", "a", "\ufeff"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(characters, repeat=length)
    ]
    rows = [(row_id, text, text) for row_id, text in enumerate([None, *texts])]
    df = create_local_df(
        spark, rows, build_schema(id=BIGINT, inner=STRING, last=STRING)
    )
    assert_same_rows(CsvTable.of(df, lake.path("texts")).read(), rows)


def test_csv_read_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(b'id,name\r\n1,Ana\r\n2,""\r\n3,\r\n')
    df = CsvTable(spark, str(tmp_path / "export.csv")).read()
    assert df.select("id", "name").collect() == [("1", "Ana"), ("2", ""), ("3", None)]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, line_count in {"long file.txt": 3000, "short.txt": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{i}\r\n" for i in range(1, line_count + 1))
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3003
    assert all(line.line_no == int(line.line_text) for line in lines)
