import random

import pandas as pd
import pytest

from emberwatch.llm.mixing import (
    MARGINS,
    MixtureConfig,
    mix_documents,
    profile_documents,
    sample_documents,
)
from emberwatch.session import checkpoint
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_documents, prose, table

PROFILES_SCHEMA = (
    "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
)
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, lang string"
TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 0.6, "fr": 0.4, "absent": 5},
    "topic": {"art": 1, "law": 1},
}


def make_skewed_profiles(count: int) -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        source = rng.choices(["web", "books", "news", "spam"], [6, 2, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices(["art", "law"], [2 if lang == "fr" else 1, 1])[0]
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return rows


def test_sample_matches_all_target_margins(spark):
    config = MixtureConfig(TARGETS, token_share=0.3, tolerance=1e-6)
    mixed = mix_documents(
        table(spark, make_skewed_profiles(20_000), PROFILES_SCHEMA), config
    ).toPandas()
    token_budget = 0.3 * mixed.n_tokens.sum()
    expected = {
        "web": 0.5,
        "books": 0.25,
        "news": 0.25,
        "spam": 0,
        "en": 0.6,
        "fr": 0.4,
    }
    expected |= {"art": 0.5, "law": 0.5}
    for column, tolerance in (("probability", 1e-5), ("sampled", 0.025)):
        doc_shares = mixed.n_tokens * mixed[column] / token_budget
        margin_shares = pd.concat(
            doc_shares.groupby(mixed[margin]).sum() for margin in MARGINS
        )
        assert margin_shares.to_dict() == pytest.approx(expected, abs=tolerance)


def test_raking_without_broadcast_matches_pandas_reference(spark, no_broadcasts):
    profiles = table(spark, make_skewed_profiles(500), PROFILES_SCHEMA)
    mixed = mix_documents(
        profiles, MixtureConfig(exponent=0.2, max_sweeps=1)
    ).toPandas()
    weights = pd.Series(0.5, mixed.index)
    for margin in MARGINS:
        target = mixed.groupby(margin).n_tokens.sum() ** 0.2
        current = (mixed.n_tokens * weights.clip(upper=1)).groupby(mixed[margin]).sum()
        weights *= mixed[margin].map(
            target / target.sum() * 0.5 * mixed.n_tokens.sum() / current
        )
    assert list(mixed.probability) == pytest.approx(list(weights.clip(upper=1)))


def test_source_below_token_target_is_fully_sampled(spark):
    rows = [(i, "rare" if i < 5 else "common", "en", "art", 10) for i in range(100)]
    config = MixtureConfig({"source": {"rare": 1, "common": 1}})
    mixed = mix_documents(table(spark, rows, PROFILES_SCHEMA), config).toPandas()
    assert mixed[mixed.source == "rare"].sampled.all()
    assert mixed.probability.sum() == pytest.approx(50, abs=0.5)


def test_mixing_handles_edge_case_documents(spark):
    rows = [
        (*row, None, "en" if row[1] else None) for row in make_edge_case_documents()
    ]
    mixed = mix_documents(
        profile_documents(table(spark, rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert len(mixed) == len(rows) == len(set(mixed)) + 1
    assert all(row.source == "unknown" and 0 < row.probability <= 1 for row in mixed)
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, *_ in rows
    }
    assert {row.doc_id: row.n_tokens for row in mixed} == word_counts
    assert mix_documents(
        profile_documents(table(spark, [], DOCUMENTS_SCHEMA))
    ).isEmpty()


@pytest.mark.usefixtures("like_large_data")
def test_sample_documents_matches_mix_documents_without_shuffle(spark, capsys):
    texts = [*make_edge_case_documents(), *((i, prose(i, 20)) for i in range(60))]
    rows = [(*row, [None, "web", "web"][i % 3], "en") for i, row in enumerate(texts)]
    docs = checkpoint(table(spark, rows, DOCUMENTS_SCHEMA))
    config = MixtureConfig(max_sweeps=2)
    mixed = mix_documents(profile_documents(docs), config, seed=7)
    sampled_ids = {row.doc_id for row in mixed.where("sampled").collect()}
    sample = sample_documents(docs, config, seed=7)
    assert 0 < len(sampled_ids) < len(rows) and sample.dtypes == docs.dtypes
    assert_same_rows(
        sample, [row for row in docs.collect() if row.doc_id in sampled_ids]
    )
    sample.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_rejects_invalid_config():
    for targets, share in (({}, 0), ({"host": {}}, 1), ({"lang": {"en": -1}}, 1)):
        with pytest.raises(ValueError):
            MixtureConfig(targets, token_share=share)
