"""Tests for chunked ranking and cumulative operators, with each group split into several chunks."""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emberwatch.operators import columns, quantiles, roc
from emberwatch.operators.classification import decile_table
from emberwatch.operators.frames import create_local_df
from emberwatch.operators.running import CHUNK_COLUMN, running_totals
from emberwatch.plans import evaluation, evaluation_sql, messages, messages_sql
from emberwatch.schemas import DOUBLE, INT, STRING, build_schema
from tests.brute_force import pairwise_auc
from tests.compare import assert_same_rows, query_rows

RNG = np.random.default_rng(3)
SCORES = {
    "distinct": RNG.random(1204),
    "tied": RNG.integers(0, 7, 304) / 8,
    "mostly lowest": np.maximum(RNG.random(204), 0.625),
    "mostly highest": np.minimum(RNG.random(204), 0.375),
    "narrow": 0.5 + RNG.random(404) * 1e-9,
    "pair": np.array([0.0, 1.0]),
    "constant": np.full(20, 0.25),
    None: np.array([0.75]),
}
LABELS = {run: RNG.binomial(1, scores) for run, scores in SCORES.items()}
RUN_KEYS = ["run"]

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture
def rows(spark):
    records = [
        (run, *pair)
        for run in SCORES
        for pair in zip(LABELS[run], SCORES[run], strict=True)
    ]
    return create_local_df(
        spark, records, build_schema(run=STRING, label=INT, score=DOUBLE)
    )


def test_running_totals_carry_across_chunk_boundaries(spark):
    df = spark.range(200).select("id", (F.col("id") * F.col("id") % 7).alias("amount"))
    totals = running_totals(df, [], ["id"], ["amount"]).orderBy("id").collect()
    amounts = [row.amount for row in totals]
    assert len({row[CHUNK_COLUMN] for row in totals}) > 1
    assert [row.amount_before for row in totals] == [0, *accumulate(amounts[:-1])]
    assert [row.amount_previous for row in totals] == [None, *amounts[:-1]]
    assert {row.amount_total for row in totals} == {sum(amounts)}


def test_running_totals_partition_large_group_evenly(spark):
    df = spark.range(8000).withColumn("amount", F.lit(1))
    partition_sizes = (
        running_totals(df, [], ["id"], ["amount"]).rdd.glom().map(len).collect()
    )
    assert max(partition_sizes) < 1.5 * 8000 / int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_quantile_edges_match_numpy_interpolation(rows):
    edges_df = quantiles.quantile_edges(
        quantiles.value_counts(rows, RUN_KEYS, "score"), RUN_KEYS, "score", 10
    )
    expected = [
        (run, i, float(np.quantile(SCORES[run], i / 10)))
        for run in SCORES
        for i in range(11)
    ]
    assert_same_rows(edges_df.select("run", "edge_no", "edge_value"), expected)


def test_deciles_match_pandas_qcut_with_duplicate_edges_dropped(rows):
    expected = []
    for run, scores in SCORES.items():
        bins = pd.qcut(scores, 10, labels=False, duplicates="drop")
        for bin_index, group in pd.DataFrame(
            {"label": LABELS[run], "score": scores}
        ).groupby(bins):
            expected.append(
                (run, 10 - int(bin_index), len(group), int(group.label.sum()))
            )
    deciles_df = decile_table(roc.score_counts(rows, RUN_KEYS), RUN_KEYS)
    assert_same_rows(deciles_df.select("run", "decile", "people", "cases"), expected)


def test_tied_scores_can_skip_highest_risk_deciles(spark):
    scores = [(1, float(score)) for score in [1] * 8 + [2] * 6 + [3, 4, 5, 6, 7, 8]]
    deciles_df = quantiles.with_decile(
        create_local_df(spark, scores, build_schema(run=INT, score=DOUBLE)),
        "run",
        "score",
    )
    assert {row.decile for row in deciles_df.collect()} == {5, 6, 7, 9, 10}


def test_roc_auc_matches_pairwise_reference(rows):
    auc_df = roc.roc_auc(roc.score_counts(rows, RUN_KEYS), RUN_KEYS).select(
        "run", "roc_auc"
    )
    assert_same_rows(
        auc_df, [(run, pairwise_auc(LABELS[run], SCORES[run])) for run in SCORES]
    )


def test_roc_curve_has_expected_endpoints_and_area(rows):
    points = (
        roc.roc_curve(roc.score_counts(rows, RUN_KEYS), RUN_KEYS)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(points.run) == {run for run in SCORES if len(set(LABELS[run])) == 2}
    for run, curve in points.groupby("run"):
        assert list(curve.point_no) == list(range(len(curve)))
        assert curve[["fpr", "tpr"]].iloc[[0, -1]].to_numpy().tolist() == [
            [0, 0],
            [1, 1],
        ]
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            pairwise_auc(LABELS[run], SCORES[run])
        )


def test_median_imputation_fills_missing_values_and_leaves_empty_column_null(spark):
    records = [(1.0, None), (4.0, np.nan), (np.inf, None), (2.0, None), (10.0, None)]
    df = create_local_df(spark, records, build_schema(some=DOUBLE, none=DOUBLE))
    imputed_df = columns.impute_missing(df, columns.column_medians(df, df.columns))
    assert_same_rows(
        imputed_df,
        [(value, None, int(value == 3)) for value in (1.0, 4.0, 3.0, 2.0, 10.0)],
    )


def test_approx_quantile_edges_are_within_rank_error(spark):
    row_count, rank_error = 300_000, Fraction(1, 1000)
    ranks_df = spark.range(row_count, numPartitions=5).select(
        (F.col("id") * 7919 % row_count).alias("rank")
    )
    edges = quantiles.approx_quantile_edges(
        ranks_df, [], "rank", 10, float(rank_error)
    ).collect()
    assert [edge.edge_no for edge in edges] == list(range(1, 10))
    assert all(
        abs(edge.edge_value - edge.edge_no * row_count / 10) <= rank_error * row_count
        for edge in edges
    )


def test_approx_decile_edges_are_within_rank_error_per_run(spark, sample_folder):
    valid_scores_sql = "FROM holdout_scores WHERE true_burnout IN (0, 1) AND isfinite(probability_score)"
    scores_by_run = (
        pd.DataFrame(query_rows(valid_scores_sql, sample_folder))
        .groupby("run_id")
        .probability_score
    )
    edges = evaluation.approx_decile_edges(spark, sample_folder).collect()
    assert len(edges) == 9 * scores_by_run.ngroups
    for run_id, edge_no, edge_value, row_count in edges:
        scores = scores_by_run.get_group(run_id)
        tolerance = evaluation.EDGE_RANK_ERROR * row_count + 1
        assert row_count == len(scores)
        assert (scores < edge_value).sum() <= edge_no * row_count / 10 + tolerance
        assert (scores <= edge_value).sum() >= edge_no * row_count / 10 - tolerance


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_approx_roc_auc_is_within_error_bound(request, spark, data):
    folder = request.getfixturevalue(data)
    expected = {
        run["run_id"]: (
            run["positives"],
            run["negatives"],
            pytest.approx(run["roc_auc"], abs=evaluation.AUC_ERROR),
        )
        for run in query_rows(evaluation_sql.AUC_BY_RUN, folder)
        if run["positives"] + run["negatives"]
    }
    estimates = evaluation.approx_roc_auc(spark, folder).collect()
    assert {row[0]: row[1:] for row in estimates} == expected


def test_approx_daily_reach_is_within_five_percent(spark, sample_folder):
    expected = {
        day: (
            deliveries,
            pytest.approx(daily_reach, 0.05, 2),
            pytest.approx(weekly_reach, 0.05, 2),
        )
        for day, deliveries, daily_reach, weekly_reach in map(
            dict.values, query_rows(messages_sql.EXACT_DAILY_REACH, sample_folder)
        )
    }
    estimates = messages.approx_daily_reach(spark, sample_folder).collect()
    assert {row[0]: row[1:] for row in estimates} == expected
