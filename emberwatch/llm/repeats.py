"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a byte string of the minimum length that counts as a repeat. Its *anchor* (minimizer)
is its k-gram with the smallest hash, so identical windows have the same anchor. Texts are split
into *pieces*, each a run of consecutive windows, and all windows with the same anchor go to the
same shard. A window whose anchor is unique in the corpus cannot repeat and is skipped. Each
shard's suffixes are sorted on disk, and adjacent suffixes with a common prefix of at least one
window mark the repeats. Hashes are only used for partitioning, so the result is exact.

Identical pieces are deduplicated and shuffled once with their count. If a very common passage
still leaves a group with too many pieces, that skewed group is split again with longer anchors,
and finally with the whole window as the anchor.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import (
    broadcast_or_salted_join,
    content_digest,
    evaluate_once,
    get_shuffle_partitions,
    stored,
    text_or_empty,
)
from emberwatch.llm.disk_queue import create_memmap_array, create_spill_file
from emberwatch.llm.induced_sort import PADDING, sorted_suffixes
from emberwatch.llm.rolling import MAX_WINDOW, is_run_start, window_minima
from emberwatch.llm.tasks import Columns, list_array, map_batches, map_partitions
from emberwatch.operators.frames import named
from emberwatch.session import checkpoint

MIN_BYTES = 400
GROUP_PIECES = 256
SHARD_BYTES = 2**20

# If at most this many texts share an anchor, its windows are grouped by their minimum text ID hash.
# Near duplicates are then co-located as long pieces instead of many short, overlapping ones.
_SMALL_TEXT_COUNT = 64
# Shard encoding: 0 is the end-of-text sentinel, 1 ends a piece, and byte values are offset by 2.
_END_OF_PIECE = 1
_FIRST_BYTE = 2
_WINDOWS_SCHEMA = "text_id binary, windows array<struct<first: bigint, last: bigint>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` bytes that
    also occurs elsewhere, in the same text or another. All occurrences are removed, and matches
    never cross text boundaries. Spans are maximal, have a zero-based ``start`` and an exclusive
    ``end``, and may split a multi-byte character. Null text is treated as empty, and texts shorter
    than ``min_bytes`` are unchanged. Duplicate rows are preserved and count as copies.
    ``group_pieces`` only affects how the work is partitioned, never the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")
    text = text_or_empty().cast("binary")
    rows = docs.select(
        "doc_id", content_digest(text).alias("text_id"), text.alias("text")
    )
    texts = rows.select("text_id", "text", F.lit(1).cast("bigint").alias("copies"))
    anchor_lengths = [max(min_bytes // 4, 1), min_bytes - min_bytes // 12, min_bytes]
    eligible_texts = texts.filter(F.length("text") >= min_bytes)
    repeated = _find_repeated_windows(
        eligible_texts, min_bytes, anchor_lengths, group_pieces
    )

    runs = _merge_ranges(
        F.col("windows"), lambda a, b: b["first"] <= a["last"] + min_bytes
    )
    spans = F.transform(
        runs, lambda r: _named_struct(start=r["first"], end=r["last"] + min_bytes)
    )
    removals = checkpoint(repeated.select("text_id", spans.alias("removed")))
    removed = F.col("removed")
    deduplicated_text = evaluate_once(
        "text", lambda full_text: _remove_spans(full_text, removed)
    )
    return broadcast_or_salted_join(rows, removals, ["text_id"], "left").select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        F.coalesce(removed, F.array()).alias("removed"),
        F.when(removed.isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int], group_pieces: int
) -> DataFrame:
    """Return sorted start-offset ranges of repeated ``windows`` per ``text_id`` with repeats."""
    pieces = stored(_find_shared_pieces(texts, window, anchor_lengths[0]), "pieces")
    distinct = pieces.groupBy("group", F.col("piece_id").alias("text_id"), "text")
    distinct = distinct.agg(F.sum("copies").alias("copies"))
    group_sizes = pieces.select("group", "piece_id").distinct().groupBy("group").count()
    skewed = checkpoint(group_sizes.filter(F.col("count") > group_pieces))
    if len(anchor_lengths) == 1 or skewed.isEmpty():
        repeats = _sort_shards(distinct, window)
    else:
        flagged = stored(
            broadcast_or_salted_join(distinct, skewed, ["group"], "left"),
            "distinct-pieces",
        )
        skewed_pieces = flagged.filter(F.col("count").isNotNull()).select(
            *texts.columns
        )
        repeats = _sort_shards(flagged.filter(F.col("count").isNull()), window).union(
            _find_repeated_windows(
                skewed_pieces, window, anchor_lengths[1:], group_pieces
            )
        )

    offsets = pieces.select("text_id", "piece_id", "offset")
    joined = broadcast_or_salted_join(
        offsets, checkpoint(repeats.toDF("piece_id", "windows")), ["piece_id"]
    )
    ranges = joined.select("text_id", "offset", F.inline("windows"))
    shifted = _named_struct(
        **{name: F.col(name) + F.col("offset") for name in ("first", "last")}
    )
    return ranges.groupBy("text_id").agg(
        F.sort_array(F.collect_set(shifted)).alias("windows")
    )


def _find_shared_pieces(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return the runs of windows whose anchors occur more than once, each with its ``group``."""
    schema = "text_id binary, anchor bigint, first int, last int, repeats boolean"
    anchors = map_batches(
        texts, lambda *batch: _compute_anchors(*batch, window, anchor_length), schema
    )
    anchors = stored(anchors, "anchors")
    # With whole-window anchors, a group only holds substrings of the text it is keyed by, no matter
    # how often they occur.
    group_by_text = (F.count("*") <= _SMALL_TEXT_COUNT) | F.lit(anchor_length == window)
    text_group = F.when(group_by_text, F.min(F.xxhash64("text_id")))
    anchor_groups = anchors.groupBy("anchor").agg(
        F.coalesce(text_group, "anchor").alias("group"),
        ((F.count("*") > 1) | F.bool_or("repeats")).alias("is_shared"),
    )
    shared = broadcast_or_salted_join(
        anchors,
        checkpoint(anchor_groups.filter("is_shared").drop("is_shared")),
        ["anchor"],
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", "last", "group"))).alias(
        "runs"
    )

    def can_merge(run: Column, next_run: Column) -> Column:
        return (next_run["first"] == run["last"] + 1) & (
            next_run["group"] == run["group"]
        )

    def extract_pieces(text: Column) -> Column:
        def build_piece(run: Column) -> Column:
            piece_text = text.substr(
                run["first"] + 1, run["last"] - run["first"] + window
            )
            return _named_struct(
                group=run["group"], offset=run["first"], text=piece_text
            )

        return F.transform("runs", build_piece)

    text_runs = shared.groupBy("text_id").agg(sorted_runs)
    text_runs = checkpoint(
        text_runs.withColumn("runs", _merge_ranges(F.col("runs"), can_merge))
    )
    exploded_pieces = F.inline(evaluate_once("text", extract_pieces))
    pieces = broadcast_or_salted_join(texts, text_runs, ["text_id"]).select(
        "text_id", "copies", exploded_pieces
    )
    return pieces.withColumn("piece_id", content_digest(F.col("text")))


def _compute_anchors(
    text_ids: pa.Array,
    texts: pa.Array,
    copies: pa.Array,
    window: int,
    anchor_length: int,
) -> Columns:
    """Return one row per run of windows with the same anchor.

    ``repeats`` is true if the anchor recurs within the run or the text has multiple copies.
    """
    runs = []
    for row, (text, count) in enumerate(
        zip(texts.to_pylist(), copies.to_pylist(), strict=True)
    ):
        symbols = np.frombuffer(text, np.uint8)
        hashes, _, first_windows = window_minima(
            symbols, anchor_length, window - anchor_length + 1
        )
        is_start = is_run_start(hashes)
        starts = first_windows[is_start]
        ends = np.append(starts[1:] - 1, len(text) - window)
        repeats = ~np.append(is_start[1:], True)[is_start] | (count > 1)
        runs.append(
            (np.full(len(starts), row), hashes[is_start], starts, ends, repeats)
        )
    row_indices, *columns = map(np.concatenate, zip(*runs, strict=True))
    return [text_ids.take(row_indices), *columns]


def _sort_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Find repeated windows in distinct pieces, never splitting a group across shards."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        shard = _Shard()
        for _, members in groupby(rows, itemgetter("group")):
            if shard.size >= SHARD_BYTES:
                yield shard.repeated_windows(window)
                shard = _Shard()
            has_singleton = False
            for piece in members:
                # Single-copy pieces sort first. A group with none is all repeats: skip comparing.
                has_singleton |= piece["copies"] == 1
                shard.add(
                    piece["text_id"], piece["text"], piece["copies"], has_singleton
                )
        yield shard.repeated_windows(window)

    partitioned = pieces.select("group", "text_id", "text", "copies")
    partitioned = partitioned.repartition(get_shuffle_partitions(pieces), "group")
    return map_partitions(
        partitioned.sortWithinPartitions("group", "copies"),
        process_partition,
        _WINDOWS_SCHEMA,
    )


class _Shard:
    """Pieces concatenated in a spill file for suffix sorting."""

    def __init__(self) -> None:
        self.size = 0
        self._file = create_spill_file()
        self._pieces: list[tuple[bytes, int, int, int]] = []

    def add(
        self, text_id: bytes, text: bytes, copies: int, needs_comparison: bool
    ) -> None:
        self._pieces.append((text_id, self.size, len(text), copies))
        if needs_comparison:
            symbols = np.frombuffer(text, np.uint8) + np.uint16(_FIRST_BYTE)
            self._file.write(np.append(symbols, np.uint16(_END_OF_PIECE)))
            self.size += len(text) + 1

    def repeated_windows(self, window: int) -> Columns:
        """Close the shard and return the IDs and window ranges of pieces that contain repeats."""
        with self._file as file:
            file.write(np.zeros(1 + PADDING, np.uint16))
            file.flush()
            symbols = np.asarray(np.memmap(file, np.uint16, "r"))
        is_repeated = create_memmap_array(self.size, bool)
        prev_position = 0
        for positions, lcp_lengths in sorted_suffixes(symbols, window):
            matches = np.flatnonzero(lcp_lengths >= window)
            is_repeated[positions[matches]] = True
            is_repeated[np.append(prev_position, positions)[matches]] = True
            prev_position = positions[-1]

        ids, boundaries = [], []
        for text_id, start, length, copies in self._pieces:
            count = length - window + 1
            repeated = (
                np.ones(count, bool)
                if copies > 1
                else is_repeated[start : start + count]
            )
            if repeated.any():
                ids.append(text_id)
                boundaries.append(
                    np.flatnonzero(np.diff(repeated, prepend=False, append=False))
                )
        flat = np.concatenate([np.empty(0, np.int64), *boundaries])
        ranges = pa.StructArray.from_arrays(
            [flat[0::2], flat[1::2] - 1], ["first", "last"]
        )
        return [ids, list_array([len(bounds) // 2 for bounds in boundaries], ranges)]


def _merge_ranges(
    ranges: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge adjacent ranges that satisfy ``can_merge``. Ranges must be sorted and disjoint."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~F.coalesce(can_merge(left, right), F.lit(False))

    starts = F.filter(
        ranges, lambda current, i: is_boundary(F.get(ranges, i - 1), current)
    )
    ends = F.filter(
        ranges, lambda current, i: is_boundary(current, F.get(ranges, i + 1))
    )
    return F.zip_with(
        starts, ends, lambda first, last: first.withField("last", last["last"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of the text with the given spans removed."""
    starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
    ends = F.array_append(spans["start"].cast("array<int>"), F.length("text"))
    parts = F.zip_with(
        starts, ends, lambda start, end: text.substr(start + 1, end - start)
    )
    # Spark can only join string arrays in a single pass. The round-trip cast preserves all bytes.
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def _named_struct(**fields: Column) -> Column:
    return F.struct(*named(fields))
