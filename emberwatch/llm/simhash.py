"""Near-duplicate detection by SimHash (Charikar, 2002) and pigeonhole blocks (Manku et al., 2007).

When split into blocks of bits, fingerprints within Hamming distance d differ in at most d blocks.
Distinct fingerprints are therefore bucketed by matching blocks, and candidate pairs are verified
within each bucket. Oversized buckets are split recursively in the same way, on the bits that vary
within them, which bounds the bucket size without missing any pair.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.functions.values import array_literal
from emberwatch.llm.components import (
    LINKS_SCHEMA,
    find_component_roots,
    compute_star_edges,
)
from emberwatch.llm.corpus import broadcast_or_salted_join, text_or_empty
from emberwatch.llm.tasks import Columns, derive_columns, map_batches
from emberwatch.llm.words import iter_lowercase_word_batches
from emberwatch.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1024

_BITS = 64
_SEED = 42
# A three-block key has about 32 bits, so unrelated fingerprints rarely collide.
_BLOCKS_PER_KEY = 3
_LINKS_PER_STEP = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all
    of its IDs are null. Null, empty and blank texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved.
    """
    return group_fingerprints(compute_simhashes(docs, shingle_words), max_distance)


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` count as one document, and only one of them is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    join_key = F.struct("doc_id").alias("key")
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
        "leads"
    )
    id_stats = groups.groupBy(join_key).agg(
        is_canonical, F.count("*").alias("row_count")
    )
    # Most documents are canonical and have one row, so they need no lookup entry or deduplication.
    duplicate_ids = checkpoint(
        id_stats.filter(~F.col("leads") | (F.col("row_count") > 1)).drop("row_count")
    )
    flagged = broadcast_or_salted_join(
        docs.select(join_key, F.struct("*").alias("row")),
        duplicate_ids,
        ["key"],
        "left",
    )
    deduplicated = flagged.filter(F.col("leads").isNull())
    if not duplicate_ids.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` (bigint) for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or all words if there are fewer. A bit is 1 if it is set in the XXH64 of more
    than half of the shingles, counting duplicates, so a tie gives 0.
    """

    def hash_batch(texts: pa.Array) -> Columns:
        return [
            np.concatenate(
                [_simhash(text, shingle_words) for text in texts.to_pylist()]
            )
        ]

    return derive_columns(
        docs,
        ["doc_id"],
        [text_or_empty().cast("binary")],
        hash_batch,
        "fingerprint bigint",
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster fingerprints by connecting those within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``. Buckets with more than ``bucket_size``
    distinct fingerprints are split further, which only affects performance, never the result.
    """
    if not 0 <= max_distance < bucket_size.bit_length() - 1:
        raise ValueError(
            "max_distance must be 0 or more, and 2 ** (max_distance + 1) fit a bucket"
        )
    fingerprints = checkpoint(fingerprints.select("doc_id", "fingerprint"))
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        _find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, bucket_size
        )
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = checkpoint(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = checkpoint(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = checkpoint(
        broadcast_or_salted_join(with_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return broadcast_or_salted_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _simhash(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    words = []
    for word_batch in iter_lowercase_word_batches(text):
        words += word_batch
        hashes = _shingle_hashes(words, shingle_words)
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint16)
        )
        num_shingles = num_shingles + len(hashes)
        words = words[len(hashes) :]
    if words and not num_shingles:
        return _shingle_hashes(words, len(words)).view(np.int64)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64)


def _shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(length)), strict=False)
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges connecting all near duplicates, with fewer edges than members per bucket."""
    masks = array_literal(_key_masks(max_distance), "bigint")
    members = _split_buckets(fingerprints.withColumn("bucket", F.lit(0)), masks)
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    finalized = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        submasks = _split_bits_round_robin(F.col("varying"), max_distance + 1).alias(
            "masks"
        )
        oversized = checkpoint(
            bucket_stats.filter(F.col("size") > bucket_size).select("bucket", submasks)
        )
        if oversized.isEmpty():
            break
        flagged = broadcast_or_salted_join(members, oversized, ["bucket"], "left")
        finalized.append(
            flagged.filter(F.col("masks").isNull()).select(*members.columns)
        )
        members = checkpoint(_split_buckets(flagged, F.col("masks")))

    by_bucket = reduce(DataFrame.union, finalized, members).groupBy("bucket")
    buckets = by_bucket.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    candidates = buckets.filter(F.size("members") > 1)
    edges = map_batches(
        candidates,
        lambda batch: _verify_candidate_pairs(batch, max_distance),
        LINKS_SCHEMA,
    )
    # A retried task may emit different edges. Checkpoint to avoid mixing output across attempts.
    return checkpoint(edges)


def _key_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of blocks."""
    num_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(i, _BITS, num_blocks)) for i in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, _BLOCKS_PER_KEY)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across ``num_masks`` masks."""
    bit_values = array_literal(
        [1 << bit for bit in range(_BITS - 1)] + [-(1 << 63)], "bigint"
    )
    set_bits = F.filter(bit_values, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _split_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each bucket member to one sub-bucket per mask, keyed by its masked bits."""
    exploded = members.select("bucket", "fingerprint", F.explode(masks).alias("mask"))
    block = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded.select(
        F.xxhash64("bucket", "mask", block).alias("bucket"), "fingerprint"
    )


def _verify_candidate_pairs(buckets: pa.ListArray, max_distance: int) -> Columns:
    hashes = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(hashes))
    edges = [np.empty((2, 0), np.int64)]
    num_unmerged = 0
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        distances = np.bitwise_count(
            (hashes[indices] ^ hashes[indices + offset]).view(np.uint64)
        )
        matches = indices[distances <= max_distance]
        edges.append(hashes[np.stack([matches, matches + offset])])
        if (num_unmerged := num_unmerged + len(matches)) > _LINKS_PER_STEP:
            edges = [np.stack(compute_star_edges(*np.concatenate(edges, axis=1)))]
            num_unmerged = 0
    return compute_star_edges(*np.concatenate(edges, axis=1))
