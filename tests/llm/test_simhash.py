import random
import re
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from emberwatch.llm.components import find_component_roots
from emberwatch.llm.queries import near_duplicates
from emberwatch.llm.simhash import (
    group_fingerprints,
    deduplicate_documents,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_texts,
    table,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def brute_force_clusters(fingerprints: list[tuple[int | None, int]]) -> list[tuple]:
    clusters: list[list[tuple]] = []
    for row in fingerprints:
        matches = [
            c
            for c in clusters
            if any((row[1] ^ other).bit_count() <= 3 for _, other in c)
        ]
        clusters = [cluster for cluster in clusters if cluster not in matches] + [
            sum(matches, [row])
        ]
    return [
        (
            *row,
            min((doc_id for doc_id, _ in cluster if doc_id is not None), default=None),
        )
        for cluster in clusters
        for row in cluster
    ]


def test_sample_documents_match_brute_force(spark, sample_folder):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in load_sample_texts(sample_folder)
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(fingerprints)
    ]
    assert_same_rows(near_duplicates(spark, sample_folder), expected)


def test_edge_case_documents_match_brute_force(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "One more. " + prose(1, 15_000)),
        (2, "b " * 70_000),
    ]
    assignments = brute_force_clusters(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(
        find_near_duplicate_groups(docs_df),
        [(i, to_signed_int64(f), c) for i, f, c in assignments],
    )
    deduplicated_df = deduplicate_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(cluster_id,) for *_, cluster_id in assignments},
    )
    assert deduplicate_documents(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("bucket_size", [64, 1024])
def test_skewed_buckets_preserve_cluster_connectivity(spark, bucket_size):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variants = [
        base_fingerprint ^ sum(1 << b for b in rng.sample(range(64), 3))
        for _ in range(700)
    ]
    chain = [(1 << 3 * step) - 1 for step in range(22)]
    fingerprints = list(
        enumerate(rng.sample(variants + chain + [variants[0]] * 300, 1022))
    )
    df = table(
        spark,
        [(i, to_signed_int64(f)) for i, f in fingerprints],
        "doc_id bigint, fingerprint bigint",
    )
    expected = [
        (doc_id, to_signed_int64(fingerprint), cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force_clusters(fingerprints)
    ]
    assert_same_rows(group_fingerprints(df, bucket_size=bucket_size), expected)


def test_connected_components_of_chain_and_star_graphs(spark, no_broadcasts):
    chain = random.Random(0).sample(range(24), 24)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    roots_df = find_component_roots(
        table(spark, edges, "a bigint, b bigint").select("a", "b")
    )
    expected = [(node, 0) for node in range(1, 24)] + [
        (n, 100) for n in [*range(101, 300), 500]
    ]
    assert_same_rows(roots_df, expected)
