"""Detection and masking of personal data (PII) using only the DataFrame API.

Email addresses, IP addresses, card numbers and phone numbers are detected by pattern. They act as
seeds for discovering identifiers in other formats from their context words. Discovered values
have the kind ``identifier``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.functions.values import array_literal
from emberwatch.llm.bootstrapping import BootstrapConfig, discover_identifiers
from emberwatch.llm.corpus import broadcast_or_salted_join, evaluate_once, text_or_empty
from emberwatch.llm.mentions import CANDIDATE, KINDS, find_mentions
from emberwatch.operators.frames import with_column_once
from emberwatch.session import checkpoint

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def find_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, as structs of ``kind``, ``start`` and ``end``.

    Offsets are 0-based code points with an exclusive end. Spans are sorted by start, then by kind
    in ``KINDS`` order, and spans of different kinds may overlap. Null, empty and PII-free texts
    have no spans. Duplicate rows are preserved.
    """
    kind_rank = F.array_position(array_literal(KINDS, "string"), F.col("kind")).alias(
        "rank"
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", kind_rank, "kind", "end"))
    )
    spans = F.transform(
        sorted_spans, lambda s: F.struct(s["kind"], s["start"], s["end"])
    )
    spans_df = (
        _detect_spans(docs_df, config)
        .groupBy("text_key")
        .agg(spans.cast(_SPANS_TYPE).alias("spans"))
    )
    joined_df = broadcast_or_salted_join(
        docs_df.select("doc_id", _text_key()),
        checkpoint(spans_df),
        ["text_key"],
        "left",
    )
    return joined_df.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans")
    )


def mask_personal_data(
    docs_df: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one mask that takes the kind of the earliest span, with ties
    going to the longest. Null and PII-free texts are unchanged.
    """
    span_window = Window.partitionBy("text_key").orderBy("start", F.desc("end"), "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = _detect_spans(docs_df, config).withColumn(
        "clear_from", F.coalesce(prev_max_end, F.lit(0))
    )
    mask = F.when(
        F.col("start") >= F.col("clear_from"), F.struct("clear_from", "start", "kind")
    )
    masks_df = spans_df.groupBy("text_key").agg(
        F.sort_array(F.collect_list(mask)).alias("masks"), F.max("end").alias("tail")
    )
    keyed_df = docs_df.select(_text_key(), F.struct("*").alias("row"))
    keyed_df = broadcast_or_salted_join(
        keyed_df, checkpoint(masks_df), ["text_key"], "left"
    )
    text = F.col("row.text")
    masked_text = evaluate_once(
        F.encode(F.make_valid_utf8(text), "UTF-32"), _mask_spans
    )
    masked_row = F.col("row").withField(
        "text", F.when(F.col("masks").isNull(), text).otherwise(masked_text)
    )
    return with_column_once(keyed_df, "masked", masked_row).select("masked.*")


def _mask_spans(wide_text: Column) -> Column:
    """Apply masks to UTF-32 text, whose fixed width allows slicing without scanning from the start."""

    def slice_text(start: Column, end: Column) -> Column:
        utf32_bytes = wide_text.substr(
            (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), utf32_bytes), "UTF-32")

    def render_segment(mask: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(mask["kind"]), F.lit("]"))
        return F.concat(slice_text(mask["clear_from"], mask["start"]), label)

    tail = slice_text(F.col("tail"), F.length("row.text"))
    return F.concat(F.array_join(F.transform("masks", render_segment), ""), tail)


def _detect_spans(docs_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    texts_df = docs_df.select(
        _text_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    mentions_df = checkpoint(find_mentions(texts_df))
    scored_df = broadcast_or_salted_join(
        mentions_df,
        discover_identifiers(texts_df, mentions_df, config),
        ["value"],
        "left",
    )
    is_personal = (F.col("kind") != CANDIDATE) | F.col("reliability").isNotNull()
    return scored_df.filter(is_personal).select("text_key", "kind", "start", "end")


def _text_key() -> Column:
    """Build a join key that distinguishes texts even when ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("text_key")
