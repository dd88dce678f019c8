"""Packing of documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed, and the resulting vector is projected to a few
dimensions. Documents are range-sorted by the Hilbert key of that point, concatenated, and split
into fixed-length sequences. Only the last sequence can be partially filled.
"""

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.functions.values import array_literal
from emberwatch.llm.corpus import evaluate_once, stored, text_or_empty
from emberwatch.llm.hilbert import hilbert_keys
from emberwatch.llm.ranges import Ranges
from emberwatch.llm.tasks import Columns, derive_columns
from emberwatch.llm.tokenizing import Tokenizer
from emberwatch.operators.frames import named

SEQUENCE_LENGTH = 1024
ID_BYTES = 4

_BUCKET_BITS = 10
_DIMENSIONS = 4
_CELL_BITS = 9
# Coordinates are standard normal, so their magnitude rarely exceeds this bound.
_EXTENT = 4.0
# The low bits of the sort key hash the id, spreading duplicates across ranges to avoid skew.
_TIE_BITS = 62 - _DIMENSIONS * _CELL_BITS


def pack_documents(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Pack documents, each terminated by ``eos_id``, and return one row per document piece.

    Output columns: ``doc_id``; ``doc_tokens``; the piece's ``start`` in the document and its
    ``length``; its ``sequence_id`` (0-based, in Hilbert order) and ``offset`` in that sequence; and
    its token ``ids`` as little-endian uint32. A null or empty text yields only the EOS token. Ties
    on the Hilbert key are broken by a hash of ``doc_id``, and duplicate rows are each packed. The
    result is independent of the input partitioning.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded_df = stored(_with_hilbert_position(docs_df, tokenizer, eos_id), "tokens")
    ranges = Ranges.of(encoded_df, "place")
    bucketed_df = encoded_df.withColumn("range_no", ranges.number("place"))
    tokens_per_range = dict(bucketed_df.groupBy("range_no").sum("doc_tokens").collect())
    range_offsets = accumulate(
        (tokens_per_range.get(i, 0) for i in range(len(ranges))), initial=0
    )

    range_window = Window.partitionBy("range_no").orderBy("place", "doc_id", "ids")
    running_total = F.sum("doc_tokens").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_end = (
        F.get(array_literal(range_offsets, "bigint"), F.col("range_no")) + running_total
    )
    offsets_df = bucketed_df.repartitionById(len(ranges), "range_no").withColumn(
        "doc_end", doc_end
    )
    pieces = evaluate_once("ids", lambda ids: _pieces(ids, sequence_length))
    return offsets_df.select("doc_id", "doc_tokens", F.inline(pieces))


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    unpadded_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    ids = F.concat(
        unpadded_ids, F.unhex(F.repeat(pad_hex, pad_length.cast("int")))
    ).alias("ids")
    return sequences_df.select(
        "sequence_id", "n_tokens", F.col("pieces.offset").alias("offsets"), ids
    )


def _with_hilbert_position(
    docs_df: DataFrame, tokenizer: Tokenizer, eos_id: int
) -> DataFrame:
    """Return each document's token ``ids``, ``doc_tokens`` count and Hilbert sort key, ``place``."""
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_batch(texts: pa.Array) -> Columns:
        tokenized_docs = tokenizer.encode(texts).to_numpy(zero_copy_only=False)
        points = np.array([_project_token_ids(ids) for ids in tokenized_docs])
        cells = ((points / _EXTENT + 1) * 2 ** (_CELL_BITS - 1)).clip(
            0, 2**_CELL_BITS - 1
        )
        serialized_ids = [
            ids.astype("<u4", copy=False).tobytes() + eos_bytes
            for ids in tokenized_docs
        ]
        return [serialized_ids, hilbert_keys(cells, _CELL_BITS)]

    text = F.make_valid_utf8(text_or_empty())
    encoded_df = derive_columns(
        docs_df, ["doc_id"], [text], encode_batch, "ids binary, curve_key bigint"
    )
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _TIE_BITS)
    sort_key = (F.shiftleft("curve_key", _TIE_BITS) + tiebreaker).alias("place")
    doc_tokens = _integer_divide(F.length("ids"), ID_BYTES).alias("doc_tokens")
    return encoded_df.select("doc_id", sort_key, doc_tokens, "ids")


def _project_token_ids(ids: np.ndarray) -> np.ndarray:
    """Apply a Gaussian random projection to the unit vector of square-root hash bucket frequencies."""
    buckets = (ids * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS)
    frequencies = np.bincount(buckets, minlength=2**_BUCKET_BITS) / max(len(ids), 1)
    return (_projection_matrix() * np.sqrt(frequencies)).sum(axis=1)


@cache
def _projection_matrix() -> np.ndarray:
    return np.random.RandomState(0).standard_normal((_DIMENSIONS, 2**_BUCKET_BITS))


def _pieces(ids: Column, sequence_length: int) -> Column:
    """Split a document at sequence boundaries, using its offset in the global token stream."""
    doc_end = F.col("doc_end")
    doc_start = doc_end - F.col("doc_tokens")

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        global_start = F.greatest(doc_start, sequence_start)
        start = global_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - global_start
        piece_ids = ids.substr(
            (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        )
        position_fields = {
            "sequence_id": sequence_id,
            "offset": global_start - sequence_start,
        }
        return F.struct(
            *named(
                {"start": start, "length": length, **position_fields, "ids": piece_ids}
            )
        )

    first_seq = _integer_divide(doc_start, sequence_length)
    last_seq = _integer_divide(doc_end - 1, sequence_length)
    return F.transform(F.sequence(first_seq, last_seq), build_piece)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
