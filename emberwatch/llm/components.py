"""Distributed connected components for graphs too large for a single process."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import broadcast_or_salted_join
from emberwatch.llm.tasks import Columns, map_batches
from emberwatch.session import checkpoint

LINKS_SCHEMA = "node bigint, root bigint"


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two bigint columns. In each iteration, a node's parent is its smallest
    lower-numbered neighbour. Edges to a parent are shortcut to the grandparent, and other edges are
    moved to their endpoints' parents (Liu and Tarjan, 2019). The edge count never increases, and
    the number of iterations is logarithmic in the path length.
    """
    edges = _contract_edges(input_edges.toDF("node", "root"))
    totals = None
    # Endpoint ids never increase, so unchanged sums mean that the edges have converged.
    while totals != (totals := _summarize_edges(edges)):
        parents = checkpoint(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined_df = broadcast_or_salted_join(edges, parents, ["node"])
        joined_df = broadcast_or_salted_join(
            joined_df, parents.toDF("root", "above_root"), ["root"], "left"
        )
        node = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        root = F.coalesce("above_root", "root")
        edges = _contract_edges(
            joined_df.select(node.alias("node"), root.alias("root"))
        )
    return edges


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and contract the components within each batch into stars."""

    def contract_batch(src: pa.Array, dst: pa.Array) -> Columns:
        return compute_star_edges(src.to_numpy(), dst.to_numpy())

    canonical_edges = edges.select(
        F.greatest("node", "root"), F.least("node", "root")
    ).distinct()
    return checkpoint(map_batches(canonical_edges, contract_batch, LINKS_SCHEMA))


def _summarize_edges(edges: DataFrame) -> tuple:
    sums = [
        F.sum(F.col(endpoint).cast("decimal(20, 0)")) for endpoint in ("node", "root")
    ]
    return tuple(edges.agg(F.count("*"), *sums).first())
