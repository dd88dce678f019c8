import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberwatch.operators.splits import with_fold, with_split
from emberwatch.plans.preparation import stratified_split
from tests.compare import query_rows


def create_labelled_df(spark, size, num_partitions=4):
    return spark.range(size, numPartitions=num_partitions).withColumn(
        "label", F.expr("int(id % 7 = 0)")
    )


def held_out(df, **split_kwargs):
    return {
        row.id
        for row in with_split(df, "id", "label", **split_kwargs)
        .filter("split = 'test'")
        .collect()
    }


@pytest.mark.parametrize("size", [1, 10, 2_500_003])
def test_split_has_exact_sizes(spark, size):
    split_df = with_split(create_labelled_df(spark, size), "id", "label")
    counts = Counter(
        {
            (label, split): n
            for label, split, n in split_df.groupBy("label", "split").count().collect()
        }
    )
    expected_test_size = math.ceil(3 * size / 10)
    assert counts.total() == size
    assert counts[0, "test"] + counts[1, "test"] == expected_test_size
    assert abs(counts[1, "test"] - expected_test_size * math.ceil(size / 7) / size) < 1


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, 2000)
    test_ids = held_out(df)
    assert held_out(df.repartition(3).sortWithinPartitions(F.desc("id"))) == test_ids
    assert len(held_out(df, seed=43) & test_ids) == pytest.approx(
        0.3 * len(test_ids), rel=0.25
    )
    assert sum(key < 1000 for key in test_ids) == pytest.approx(
        len(test_ids) / 2, rel=0.15
    )


def test_folds_differ_by_at_most_one_row_per_label(spark):
    folds_df = with_fold(create_labelled_df(spark, 1003), "id", "label", 5)
    counts = folds_df.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        fold_sizes = {
            fold: size for row_label, fold, size in counts if row_label == label
        }
        assert sorted(fold_sizes) == [1, 2, 3, 4, 5]
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_split_rejects_invalid_test_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_split(create_labelled_df(spark, 10), "id", "label", test_share=1.0)


def test_every_labelled_employee_is_in_exactly_one_split(spark, sample_folder):
    expected = query_rows(
        "FROM silver_employees WHERE risco_burnout IN (0, 1)", sample_folder
    )
    split_rows = stratified_split(spark, sample_folder).collect()
    assert sorted(row[:2] for row in split_rows) == sorted(
        (employee["id_funcionario"], employee["risco_burnout"]) for employee in expected
    )
    assert sum(row.split == "test" for row in split_rows) == math.ceil(
        3 * len(split_rows) / 10
    )
