import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm.disk_queue import DiskQueue, create_memmap_array
from emberwatch.llm.induced_sort import PADDING, sorted_suffixes
from emberwatch.llm.queries import repeat_removal_stats
from emberwatch.llm.repeats import remove_repeats
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_texts,
)

RUNS = st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 25))


def brute_force(rows: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[start : start + min_length])
            for start in range(len(text) - min_length + 1)
        ]

    hash_counts = Counter(
        window_hash for _, text in encoded_docs for window_hash in hash_windows(text)
    )
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append((doc_id, len(text), spans.tolist(), deduplicated))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    actual = remove_repeats(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, [list(span) for span in r.removed], r.kept)
        for r in actual
    ]
    assert_same_rows(actual, brute_force(rows, min_length))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(RUNS, max_size=5),
    st.sampled_from([1, 3, 16, 1000]),
    st.sampled_from([1, 7, 999]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, block_size, max_prefix):
    text = [
        symbol for pattern, repeat_count in runs for symbol in pattern * repeat_count
    ] + [0]
    blocks = sorted_suffixes(
        np.array(text + [0] * PADDING, np.uint16), max_prefix, block_size
    )
    suffix_array, lcp_array = map(np.concatenate, zip(*blocks, strict=True))
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert list(suffix_array) == expected_order
    common_prefixes = [
        os.path.commonprefix([text[a:], text[b:]]) for a, b in pairwise(expected_order)
    ]
    assert list(lcp_array) == [0] + [
        min(len(prefix), max_prefix) for prefix in common_prefixes
    ]


def test_suffix_sort_peak_memory_is_well_below_suffix_array_size():
    size = 400_000
    symbols = create_memmap_array(size + 1 + PADDING, np.uint16)
    symbols[:size] = np.tile(np.random.default_rng(0).integers(1, 9, size // 2), 2)
    tracemalloc.start()
    repeat_count = sum(
        (lcp_array == 50).sum() for _, lcp_array in sorted_suffixes(symbols, 50, 2048)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert repeat_count == size // 2 - 49
    assert peak_bytes < 12 * size / 3


def test_disk_queue_merges_sorted_runs_in_bounded_blocks():
    queue, merged = DiskQueue(1000, np.int32), []
    for run in np.sort(np.random.default_rng(0).permutation(1000).reshape(10, -1)):
        queue.push(run, -run)
    while queue:
        (priorities, payload), upper_bound = queue.peek(64)
        assert len(priorities) <= 64 and list(payload) == list(-priorities)
        merged += list(priorities)
        queue.discard_below(upper_bound)
    assert merged == list(range(1000))


def test_edge_cases_and_repeats_at_length_threshold(spark):
    at_limit, below_limit, split_text = (
        "".join(random.Random(n).choices("abc", k=n)) for n in (400, 399, 600)
    )
    texts = [
        f"1{at_limit}2",
        f"3{at_limit}4",
        f"1{below_limit}2",
        f"3{below_limit}4",
        f"é{below_limit}é",
        f"©{below_limit}è",
    ]
    texts += [
        split_text[:300],
        split_text[300:],
        split_text,
        prose(7) + "|" + prose(7),
        "ab" * 201,
        "z" * 400,
    ]
    texts += [prose(1, 15_000)[5000:60_000] + prose(8)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)) + make_edge_case_documents(), 400
    )
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("crowded", [True, False])
def test_splitting_skewed_groups_preserves_repeats(spark, request, crowded):
    if not crowded:
        request.getfixturevalue("no_broadcasts")
    passages = [prose(0, 12), prose(1, 4), ""]
    rows = [
        (i, prose(i + 2, 9) + passages[i % 3] + prose(i + 500, 9)) for i in range(150)
    ]
    rows += [(i, prose(1000)) for i in range(200, 300)]
    assert_matches_brute_force(spark, rows, 36, group_pieces=4 if crowded else 4096)


def test_sample_documents_match_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(
            load_sample_texts(sample_folder), 400
        )
    ]
    assert_same_rows(repeat_removal_stats(spark, sample_folder), expected)
