import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from emberwatch.llm import tokenizing
from emberwatch.llm.queries import document_token_counts
from emberwatch.llm.token_counts import count_tokens
from emberwatch.llm.tokenizing import Tokenizer
from emberwatch.sources.table import Table
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_texts,
)

TOKENIZER = Tokenizer.named()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(TOKENIZER.path)

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    " ",
    "\u0085",
    "　",
    ".",
    ",",
    "'",
    "'s",
    "'ll",
]
EDGE_CASE_STRINGS += ["a", "Z", "the", "é", "×", "1", "!", "<|endoftext|>", "\x1c"]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")).map(
    "".join
)


def reference_token_count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_memoized_word_encoding_matches_full_text_encoding(texts):
    expected = [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert TOKENIZER.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    for text in map(prose, range(9)):
        expected = REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids
        assert TOKENIZER.encode(pa.array([text])).to_pylist() == [expected]


def test_non_default_tokenizers_match_reference_libraries():
    texts = ["Hello,  wörld.\n", ""]
    hf_tokenizer = Tokenizer.named("word_bpe_49k.json")
    sp_tokenizer = Tokenizer.named("piece_bpe_32k.model")
    encodings = tokenizers.Tokenizer.from_file(hf_tokenizer.path).encode_batch(
        texts, False, False
    )
    assert hf_tokenizer.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in encodings
    ]
    expected = sentencepiece.SentencePieceProcessor(
        model_file=sp_tokenizer.path
    ).encode(texts)
    assert sp_tokenizer.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("large", [False, True])
def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path, request, large):
    if large:
        request.getfixturevalue("no_broadcasts")
    cache_path, cached_texts = str(tmp_path / "cache"), set()
    for rows in (
        make_edge_case_documents(),
        [*make_edge_case_documents()[:5], (1, "new"), (1, "other"), (2, "new")],
    ):
        expected = [
            (
                doc_id,
                len((text or "").encode()),
                reference_token_count(text),
                (text or "") in cached_texts,
            )
            for doc_id, text in rows
        ]
        assert_same_rows(
            count_tokens(create_documents_df(spark, rows), TOKENIZER, cache_path),
            expected,
        )
        cached_texts |= {text or "" for _, text in rows}
        assert Table(spark, cache_path).read().count() == len(cached_texts)


def test_token_counts_are_cached_per_tokenizer(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "some words")])
    cache = Table(spark, str(tmp_path / "cache"))
    assert count_tokens(docs_df.limit(0), TOKENIZER, cache.path).isEmpty()
    count_tokens(docs_df, TOKENIZER, cache.path)
    cache.replace(cache.read().replace(2, 99, "n_tokens"))
    assert count_tokens(docs_df, TOKENIZER, cache.path).first().n_tokens == 99
    assert len(cache.commits()) == 1
    sp_result = count_tokens(
        docs_df, Tokenizer.named("piece_bpe_32k.model"), cache.path
    ).first()
    assert (sp_result.n_tokens, sp_result.cache_hit) == (2, False)


def test_sample_token_counts_match_reference_tokenizer(spark, sample_folder):
    expected = [
        (doc_id, len(text.encode()), count := reference_token_count(text), count > 1024)
        for doc_id, text in load_sample_texts(sample_folder)
    ]
    assert_same_rows(document_token_counts(spark, sample_folder), expected)
