import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberwatch.llm.nearest import ColumnBlock, quantize, top_inner_products
from emberwatch.llm.queries import nearest_embeddings
from emberwatch.llm.queries_sql import NEAREST_EMBEDDINGS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in dict(queries).items():
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        ranked = sorted(
            (-sum(map(int.__mul__, query, v)), vec_id) for vec_id, v in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def test_sample_embeddings_match_sql(spark, sample_folder):
    assert_matches_sql(
        nearest_embeddings(spark, sample_folder), NEAREST_EMBEDDINGS, sample_folder
    )


@pytest.mark.parametrize("largest", [2, 3 * 10**8])
def test_blockwise_search_matches_brute_force_with_ties_and_edge_cases(spark, largest):
    vectors = np.random.default_rng(0).integers(-largest, largest, (300, 50)).tolist()
    rows = list(
        enumerate(vectors + [vectors[0]] * 150 + [[0] * 50, [], [5], [1] * 3000], -20)
    )
    rows.append(rows[20])
    invalid_rows = [(None, [1]), (900, None), (901, [1, None]), (902, [2**40])]
    queries = rows[::20] + rows[-5:]
    actual = top_inner_products(
        table(spark, queries + invalid_rows, VECTORS_SCHEMA),
        table(spark, rows + invalid_rows, VECTORS_SCHEMA),
        k=7,
        block_values=60_000,
    )
    assert_same_rows(actual, brute_force_knn(queries, rows, 7))


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2]), (2, [3])]])
def test_fewer_rows_than_k(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_inner_products(vectors, vectors), brute_force_knn(rows, rows, 10)
    )


def test_bound_pruning_keeps_only_top_k_rows():
    vectors = np.random.default_rng(1).integers(-99, 99, (2000, 64))
    ids, scores = ColumnBlock(np.arange(2000), vectors).survivors(vectors[0], 0, 5)
    top_ids = np.sort(np.argsort(vectors[1:] @ vectors[0])[-5:] + 1)
    assert list(ids) == list(top_ids) and list(scores) == list(
        vectors[top_ids] @ vectors[0]
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    vectors = table(spark, enumerate(inputs), "no int, vector array<float>").orderBy(
        "no"
    )
    actual = [
        row[0] for row in vectors.select(quantize(F.col("vector"), 1024)).collect()
    ]
    assert actual == [[512, -1], [], None, None, None, None, [2**63 - 1]]
