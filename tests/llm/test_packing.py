import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
import tokenizers

from emberwatch.llm.hilbert import hilbert_keys
from emberwatch.llm.packing import assemble_sequences, pack_documents
from emberwatch.llm.queries import packed_pieces
from emberwatch.llm.tokenizing import Tokenizer
from tests.compare import assert_same_rows
from tests.llm.texts import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    load_sample_texts,
)

TOKENIZER = Tokenizer.named()
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_file(TOKENIZER.path)


def encode_document(text: str | None) -> bytes:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0],
        "<u4",
    ).tobytes()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    pieces = pack_documents(
        create_documents_df(spark, make_edge_case_documents()),
        TOKENIZER,
        sequence_length=100,
    )
    sequences = (
        assemble_sequences(pieces, 100, pad_id=7).orderBy("sequence_id").collect()
    )
    assert all(sequence.n_tokens == 100 for sequence in sequences[:-1])
    last = sequences[-1]
    assert list(np.frombuffer(last.ids, "<u4")[last.n_tokens :]) == [7] * (
        100 - last.n_tokens
    )
    actual = defaultdict(bytes)
    expected = defaultdict(bytes)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        token_bytes = sequences[piece.sequence_id].ids
        actual[piece.doc_id] += token_bytes[4 * piece.offset :][: 4 * piece.length]
    for doc_id, text in make_edge_case_documents():
        expected[doc_id] += encode_document(text)
    assert actual == expected
    assert pack_documents(create_documents_df(spark, []), TOKENIZER).isEmpty()


def test_packing_clusters_similar_documents_regardless_of_partitioning(spark):
    topics = ["red green blue ", "one two three ", "cat dog bird ", "north south east "]
    rows = [(i, topics[i % 4] * 300 + prose(i, 3)) for i in range(120)]
    pieces = pack_documents(create_documents_df(spark, rows), TOKENIZER)
    first_pieces = pieces.filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(first_pieces)) < 15
    repacked = pack_documents(
        create_documents_df(spark, rows[::-1]).coalesce(1), TOKENIZER
    )
    assert_same_rows(repacked, pieces.collect())


def test_sample_documents_are_packed_without_gaps(spark, sample_folder):
    encoded_docs = {
        doc_id: encode_document(text)
        for doc_id, text in load_sample_texts(sample_folder)
    }
    position = 0
    packed_token_counts = defaultdict(int)
    for piece in (
        packed_pieces(spark, sample_folder).orderBy("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert (
            piece.start == packed_token_counts[piece.doc_id]
            and piece.offset + piece.length <= 1024
        )
        token_bytes = encoded_docs[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start :][: 4 * piece.length]
        )
        assert 4 * piece.doc_tokens == len(token_bytes)
        position += piece.length
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(encoded) // 4 for doc_id, encoded in encoded_docs.items()
    }
