import base64
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from emberwatch.llm.rolling import kgram_hashes, window_minima
from emberwatch.llm.winnowing import (
    WinnowingConfig,
    compare_texts,
    compute_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.texts import create_documents_df, make_edge_case_documents, prose, table


def to_code_points(text: str | None) -> np.ndarray:
    return np.array([ord(character) for character in text or ""], np.uint32)


def brute_force_fingerprints(
    text: str | None, config: WinnowingConfig = WinnowingConfig()
) -> list[tuple[int, int]]:
    if not text:
        return []
    hashes = kgram_hashes(to_code_points(text), min(config.gram, len(text)))
    windows = sliding_window_view(hashes, min(config.window, len(hashes)))
    rightmost_argmin = (
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )
    return [
        (int(hashes.view(np.int64)[pos]), int(pos))
        for pos in np.unique(rightmost_argmin)
    ]


def test_rolling_hash_matches_per_kgram_hash():
    symbols = to_code_points(prose(0, 30))
    expected = [kgram_hashes(kgram, 7)[0] for kgram in sliding_window_view(symbols, 7)]
    assert list(kgram_hashes(symbols, 7)) == expected


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=8, max_size=8),
    st.lists(st.text("abc"), min_size=4, max_size=4),
)
def test_match_at_guarantee_threshold_shares_a_fingerprint(passage, affixes):
    def get_passage_fingerprints(prefix: str, suffix: str) -> set[tuple[int, int]]:
        hashes, positions, _ = window_minima(
            to_code_points(prefix + passage + suffix), 3, 6
        )
        fingerprints = zip(hashes, positions - len(prefix), strict=True)
        return {
            (value, pos) for value, pos in fingerprints if 0 <= pos <= len(passage) - 3
        }

    assert get_passage_fingerprints(*affixes[:2]) & get_passage_fingerprints(
        *affixes[2:]
    )


def test_fingerprints_match_brute_force_with_rightmost_tie_break(spark):
    rows = compute_fingerprints(
        create_documents_df(spark, make_edge_case_documents())
    ).collect()
    actual = [(row.doc_id, [tuple(entry) for entry in row.prints]) for row in rows]
    assert_same_rows(
        actual,
        [
            (doc_id, brute_force_fingerprints(text))
            for doc_id, text in make_edge_case_documents()
        ],
    )
    assert list(window_minima(to_code_points("aaaaaa"), 2, 3).positions) == [2, 3, 4]
    assert compute_fingerprints(create_documents_df(spark, [])).isEmpty()


def test_similarity_scores_and_serialized_fingerprints(spark):
    text, other_text = prose(0, 400), prose(1)
    pairs = [
        (text, text),
        (text, text[:1500] + other_text),
        (text, other_text),
        (None, ""),
        ("a", None),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    df = table(spark, rows, "doc_id int, text string, b string")
    actual = compare_texts(df, ["b"], printed=["text"]).orderBy("doc_id").collect()
    original_counts, edited_counts = (
        Counter(value for value, _ in brute_force_fingerprints(doc)) for doc in pairs[1]
    )
    jaccard = (original_counts & edited_counts).total() / (
        original_counts | edited_counts
    ).total()
    assert [row.b_likeness for row in actual] == pytest.approx([1, jaccard, 0, 1, 0])
    entries = np.frombuffer(base64.b64decode(actual[0].text_fingerprint), "<u4, u1")
    decoded = zip(entries["f0"], entries["f1"].cumsum(), strict=True)
    assert list(decoded) == [
        (value % 2**32, pos) for value, pos in brute_force_fingerprints(text)
    ]
