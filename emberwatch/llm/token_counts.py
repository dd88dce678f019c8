"""Cached token counting, so that no text is encoded twice by the same tokenizer."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from emberwatch.llm.corpus import (
    broadcast_or_salted_join,
    content_digest,
    fits_broadcast,
    text_or_empty,
)
from emberwatch.llm.tasks import Columns, derive_columns
from emberwatch.llm.tokenizing import Tokenizer
from emberwatch.session import checkpoint
from emberwatch.sources.table import Table

CACHE_SCHEMA = StructType(
    [
        StructField("tokenizer_digest", StringType()),
        StructField("content_digest", BinaryType()),
        StructField("n_tokens", LongType()),
    ]
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``cache_hit`` for each row.

    Counts are looked up by content digest and tokenizer version digest in the table at
    ``cache_path``, which is created on the first call. Each distinct uncached text is encoded once,
    and the new counts are appended atomically.

    Texts are normalised only in ways that cannot change a count: null becomes the empty string
    (zero tokens), and invalid UTF-8 becomes U+FFFD. Duplicate rows are preserved.
    """
    cache = Table(docs.sparkSession, cache_path, CACHE_SCHEMA)
    version = tokenizer.version_digest()

    def read_cached_counts() -> DataFrame:
        return (
            cache.read()
            .filter(F.col("tokenizer_digest") == version)
            .drop("tokenizer_digest")
        )

    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    digests = checkpoint(docs.select("doc_id", _text_digest(), n_bytes))
    unique_digests = digests.groupBy("content_digest").agg(
        F.min("doc_id").alias("first_id")
    )
    unique_digests = checkpoint(
        unique_digests.join(read_cached_counts(), "content_digest", "left")
    )
    lookups = checkpoint(
        broadcast_or_salted_join(digests, unique_digests, ["content_digest"])
    )
    is_hit = F.col("n_tokens").isNotNull()
    if not unique_digests.filter(~is_hit).isEmpty():
        counts = _tokenize_and_count(_get_cache_misses(docs, lookups), tokenizer)
        cache.append(counts.withColumn("tokenizer_digest", F.lit(version)))

    counts = checkpoint(
        read_cached_counts().join(unique_digests, "content_digest", "left_semi")
    )
    lookups = lookups.select(
        "doc_id", "content_digest", "n_bytes", is_hit.alias("cache_hit")
    )
    with_counts = broadcast_or_salted_join(lookups, counts, ["content_digest"])
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "cache_hit")


def _get_cache_misses(docs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the document with the minimum ID for each uncached content digest.

    A warm cache leaves few documents to encode, and a cold cache few to skip. If either key set is
    small enough, it is broadcast to avoid shuffling the texts.
    """
    key = F.struct("doc_id", "content_digest").alias("key")
    needs_encoding = F.col("n_tokens").isNull() & F.col("doc_id").eqNullSafe(
        F.col("first_id")
    )
    to_encode = lookups.filter(needs_encoding).select(key)
    to_skip = lookups.filter(~needs_encoding).select(key)
    texts = docs.select("doc_id", _text_digest(), "text").select(
        key, "content_digest", "text"
    )
    if fits_broadcast(to_skip):
        return texts.join(F.broadcast(to_skip), "key", "left_anti")
    return texts.join(
        F.broadcast(to_encode) if fits_broadcast(to_encode) else to_encode,
        "key",
        "left_semi",
    )


def _tokenize_and_count(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_batch_tokens(batch: pa.Array) -> Columns:
        return [tokenizer.encode(batch).value_lengths()]

    return derive_columns(
        texts,
        ["content_digest"],
        [_normalised_text()],
        count_batch_tokens,
        "n_tokens bigint",
    ).distinct()


def _normalised_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _text_digest() -> Column:
    return content_digest(_normalised_text()).alias("content_digest")
