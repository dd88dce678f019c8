import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from emberwatch.llm.quality import (
    PENALTY,
    classify_quality,
    fit_ranker,
    preferences_from_labels,
    score_quality,
)
from emberwatch.llm.quality_features import extract_text_features
from emberwatch.llm.queries import quality_scores, training_labels
from tests.llm.texts import create_documents_df, make_edge_case_documents, prose, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_quality_sample(doc_id: int) -> str:
    """Generate synthetic text, deliberately corrupting every fourth document."""
    text = prose(doc_id, 40 + doc_id)
    return text if doc_id % 4 else text.upper().replace(" ", "!! ")


def test_classifies_held_out_documents_accurately(spark, sample_folder):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_folder).collect()}
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    training_rows = training_labels(spark, sample_folder).collect()
    assert not any(scores[row.doc_id].held_out for row in training_rows)
    labels = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean([scores[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )


def test_weights_minimize_pairwise_loss_and_rejection_quantile_is_exact(spark):
    pairs = [
        (doc_id + offset, doc_id) for doc_id in range(0, 40, 4) for offset in (1, 2, 3)
    ]
    docs = create_documents_df(
        spark, [(doc_id, make_quality_sample(doc_id)) for doc_id in range(40)]
    )
    invalid_pairs = [(None, 1), (1, 999)]
    ranker = fit_ranker(
        docs, table(spark, pairs + invalid_pairs, "winner_id bigint, loser_id bigint")
    )
    features = np.array(
        [
            extract_text_features(make_quality_sample(doc_id).encode())
            for doc_id in range(40)
        ],
        float,
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    misrank_probs = 1 / (1 + np.exp(differences @ ranker.weights))
    assert misrank_probs @ differences / len(pairs) == pytest.approx(
        PENALTY * ranker.weights, abs=1e-6
    )

    scored = score_quality(docs, ranker, reject_share=0.6).orderBy("strength").collect()
    assert [row.accepted for row in scored] == [False] * 24 + [True] * 16


def test_preference_pairs_are_capped_and_prefer_positive_labels(spark):
    labels = table(spark, [(i, int(i % 4 > 0)) for i in range(500)], LABELS_SCHEMA)
    pairs = preferences_from_labels(labels, max_labelled=50, opponents=3).collect()
    assert len(pairs) == 150
    assert all(winner % 4 and not loser % 4 for winner, loser in pairs)


def test_scores_edge_case_documents(spark):
    rows = [
        (doc_id, make_quality_sample(doc_id)) for doc_id in range(60)
    ] + make_edge_case_documents()
    labels = [(i, int(i % 4 > 0)) for i in range(30)] + [
        (None, 1),
        (40, None),
        (41, 7),
        (1, 1),
    ]
    scored = classify_quality(
        create_documents_df(spark, rows), table(spark, labels, LABELS_SCHEMA)
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    by_id = {row.doc_id: row for row in scored}
    assert [by_id[i].accepted for i in range(60)] == [i % 4 > 0 for i in range(60)]
    assert (
        by_id[1000].score == by_id[1001].score
        and by_id[1008].score == by_id[1009].score
    )


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_accepts_all_documents_when_no_preference_pairs_exist(spark, rows):
    scored = classify_quality(
        create_documents_df(spark, rows),
        table(spark, [(1, 1)][: len(rows)], LABELS_SCHEMA),
    )
    assert [(row.score, row.accepted) for row in scored.collect()] == [
        (0.5, True)
    ] * len(rows)
