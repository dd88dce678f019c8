"""Predefined corpus queries, each taking a SparkSession and a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm.corpus import read_corpus
from emberwatch.llm.main_text import extract_main_text
from emberwatch.llm.mentions import SEED_KINDS
from emberwatch.llm.mixing import mix_documents, profile_documents
from emberwatch.llm.nearest import quantize, top_inner_products
from emberwatch.llm.packing import SEQUENCE_LENGTH, pack_documents
from emberwatch.llm.personal_data import find_personal_data
from emberwatch.llm.quality import classify_quality
from emberwatch.llm.repeats import remove_repeats
from emberwatch.llm.simhash import find_near_duplicate_groups
from emberwatch.llm.token_counts import count_tokens
from emberwatch.llm.tokenizing import Tokenizer
from emberwatch.session import new_work_dir
from emberwatch.sources.lake import Lake

VECTOR_SCALE = 1024
QUERY_STRIDE = 100


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages", "page_id"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    scored_df = classify_quality(
        _read_documents(spark, data_dir), training_labels(spark, data_dir)
    )
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and flag for a 50% token sample with smoothed margins."""
    return mix_documents(profile_documents(_read_documents(spark, data_dir)))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product."""
    vector = quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors_df = Lake(spark, data_dir).read("embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document with a fresh cache, flagging those over the sequence length."""
    cache_dir = new_work_dir(spark, "token-counts")
    counts_df = count_tokens(
        _read_documents(spark, data_dir), Tokenizer.named(), cache_dir
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its checksum."""
    return with_checksums(
        pack_documents(_read_documents(spark, data_dir), Tokenizer.named())
    ).drop("ids")


def repeat_removal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. The rest are held out for evaluation."""
    return Lake(spark, data_dir).read("labels").filter(~_is_held_out())


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", "doc_id")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
