"""Exact top-k inner-product search by columnar branch and bound (BOND, de Vries et al., 2002).

Queries and candidates are partitioned into blocks, and each pair of blocks is searched in one
task, with the candidates in columnar layout. A query's scores are accumulated a few dimensions at
a time, and candidates that can no longer reach the top k are pruned after each step.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.session import ship_package

BLOCK_VALUES = 2**20
DIMENSIONS_PER_STEP = 16

_MIN_BLOCK_ROWS = 1024


def quantize(vector: Column, scale: int) -> Column:
    """Map each x to floor(scale * x). Return null for a null vector or any null or non-finite x."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int = 10,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs have a ``vec_id`` and an integer ``vector``. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and self-matches are excluded by
    id. Shorter vectors are zero-padded. Null ids, null vectors and vectors containing nulls are
    ignored, as are vectors whose squared norm exceeds 63 bits, since their scores could overflow.
    Queries are deduplicated by id; candidates are not. Each block holds about ``block_values``
    elements, which bounds task memory.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates_df.sparkSession
    ship_package(spark)
    queries_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    candidates_df = _filter_valid_vectors(candidates_df)
    num_query_blocks = _block_count(queries_df, block_values, 1)
    num_candidate_blocks = _block_count(
        candidates_df, block_values, spark.sparkContext.defaultParallelism
    )
    query_blocks_df = queries_df.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        _assign_block_id(num_query_blocks).alias("query_block"),
        _explode_block_ids(num_candidate_blocks).alias("row_block"),
    )
    candidate_blocks_df = candidates_df.select(
        "*",
        _explode_block_ids(num_query_blocks).alias("query_block"),
        _assign_block_id(num_candidate_blocks).alias("row_block"),
    )
    block_keys = ["query_block", "row_block"]
    cogrouped = query_blocks_df.groupBy(*block_keys).cogroup(
        candidate_blocks_df.groupBy(*block_keys)
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    block_top_k_df = cogrouped.applyInArrow(
        lambda left, right: _search_block_top_k(left, right, k), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class ColumnBlock:
    """Vectors in columnar layout, with the norm of their remaining dimensions after each step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self._columns = np.ascontiguousarray(vectors[order].T)
        starts = range(0, len(self._columns), DIMENSIONS_PER_STEP)
        self._steps = [slice(start, start + DIMENSIONS_PER_STEP) for start in starts]
        self._lengths_left = self._remaining_lengths(self._columns)
        self._longest = self._lengths_left[0].max()

    def survivors(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted ids and exact scores of the candidates that remain after pruning."""
        query_norms = self._remaining_lengths(query)
        tolerance = 1e-9 * query_norms[0] * self._longest
        candidates = np.flatnonzero(self.ids != query_id)
        scores = np.zeros(len(candidates), query.dtype)
        kth_best = -math.inf
        for step, dims in enumerate(self._steps, 1):
            if 4 * len(candidates) > len(self.ids):
                scores += (query[dims] @ self._columns[dims])[candidates]
            else:
                scores += query[dims] @ self._columns[dims, candidates]
            if len(candidates) > k:
                top_k = candidates[np.argpartition(scores, -k)[-k:]]
                kth_best = max(kth_best, (query @ self._columns[:, top_k]).min())
                # By Cauchy-Schwarz, the remaining dimensions add at most the product of their norms.
                upper_bounds = (
                    scores + query_norms[step] * self._lengths_left[step][candidates]
                )
                keep_mask = upper_bounds + tolerance >= kth_best
                candidates = candidates[keep_mask]
                scores = scores[keep_mask]
        return self.ids[candidates], scores.astype(np.int64)

    def _remaining_lengths(self, columns: np.ndarray) -> np.ndarray:
        squared_norms = [
            np.square(columns[dims], dtype=float).sum(axis=0) for dims in self._steps
        ]
        return np.sqrt(
            np.cumsum([0 * squared_norms[0], *squared_norms[::-1]], axis=0)[::-1]
        )


def _search_block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(candidates):
        vectors = _to_matrix(
            pa.chunked_array(queries["query"].chunks + candidates["vector"].chunks)
        )
        block = ColumnBlock(candidates["vec_id"].to_numpy(), vectors[len(queries) :])
        for query_id, query in zip(
            queries["query_id"].to_numpy(), vectors, strict=False
        ):
            ids, scores = block.survivors(query, query_id, k)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using doubles for speed when the results stay exact."""
    list_array = vectors.combine_chunks()
    sizes = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        list_array.flatten().to_numpy()
    )
    doubles = matrix.astype(float)
    return doubles if np.square(doubles).sum(axis=1).max() < 2**52 else matrix


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return typed_df.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63))


def _block_count(df: DataFrame, block_values: int, parallelism: int) -> int:
    row_count, max_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    min_blocks_for_memory = math.ceil(row_count * (max_dims or 1) / block_values)
    return max(min_blocks_for_memory, min(parallelism, row_count // _MIN_BLOCK_ROWS), 1)


def _assign_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
