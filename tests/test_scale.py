"""Tests for large-data and skew optimizations, limited to what query plans and small runs show."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from emberwatch.errors import TooLargeError
from emberwatch.operators import joins
from emberwatch.operators.frames import (
    collect_bounded,
    repartition_small_scan,
    repartition_filtered_scan,
)
from emberwatch.operators.joins import (
    MAX_INLINE_ENTRIES,
    lookup_join,
    prefilter_by_keys,
    with_mapped_column,
)
from emberwatch.operators.keyed import first_per_key
from emberwatch.plans.catalog import PLANS
from emberwatch.schemas import INT
from emberwatch.session import checkpoint, get_shared_dir, new_work_dir
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def skewed(spark):
    key = F.expr("case id % 3 when 0 then 5 when 1 then null else id % 900 end")
    return spark.range(6000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, skewed, plan_of, how
):
    lookup_df = spark.range(600).selectExpr("id as key", "string(id) as name")
    broadcast_df = lookup_join(skewed, lookup_df, ["key"], how)
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, 1000)
    assert "BroadcastExchange" in plan_of(broadcast_df)
    assert "BroadcastExchange" not in plan_of(salted_df)
    for joined_df in (broadcast_df, salted_df):
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("like_large_data")
def test_lookup_join_distributes_hot_and_null_keys_across_partitions(spark, skewed):
    joined_df = lookup_join(
        skewed, spark.range(600).toDF("key"), ["key"], "left", broadcast_bytes=0
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    for hot_key in (5, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            >= 4
        )


def test_prefilter_by_keys_avoids_shuffle_and_skips_large_key_sets(
    spark, skewed, plan_of, monkeypatch
):
    df = spark.range(2000).toDF("key")
    keys_df = skewed.filter("id < 9").select("key")
    assert_same_rows(prefilter_by_keys(df, keys_df), [(2,), (5,), (8,)])
    assert "hashpartitioning" not in plan_of(prefilter_by_keys(df, keys_df))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert prefilter_by_keys(df, keys_df) is df


@pytest.mark.parametrize("size", [0, MAX_INLINE_ENTRIES, MAX_INLINE_ENTRIES + 1])
def test_with_mapped_column_handles_any_mapping_size(spark, size):
    mapping = {str(key): -key for key in range(size)}
    mapped_df = with_mapped_column(
        spark.range(600), "value", F.col("id").cast("string"), mapping, INT
    )
    assert_same_rows(mapped_df, [(key, mapping.get(str(key))) for key in range(600)])


def test_first_per_key_applies_group_limit_before_shuffle(skewed, plan_of):
    assert "row_number(), 1, Partial" in plan_of(first_per_key(skewed, ["key"], ["id"]))


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_scan_filtered_to_one_partition_is_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    filtered_df = spark.range(1000 * parallelism, numPartitions=parallelism).filter(
        "id < 1000"
    )
    partition_ids_df = (
        repartition_filtered_scan(filtered_df, "id")
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids_df.count() == parallelism


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")


def test_checkpoints_and_work_dirs_use_shared_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "trial").startswith(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize(
    "name", ["normalize_messages", "unseen_categories", "replay_with_model_of_the_day"]
)
def test_each_message_is_parsed_once_in_the_jvm(spark, sample_folder, plan_of, name):
    plan = plan_of(PLANS[name](spark, sample_folder))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_folder, plan_of):
    plan = plan_of(PLANS["classification_report"](spark, sample_folder))
    assert "In(true_burnout, [0,1])" in plan
    assert (
        "ReadSchema: struct<run_id:bigint,true_burnout:int,probability_score:double>"
        in plan
    )
