"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. Every
stage except the last returns documents with the same columns as its input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwatch.llm.corpus import stored, exclude_documents
from emberwatch.llm.mixing import sample_documents
from emberwatch.llm.packing import pack_documents
from emberwatch.llm.personal_data import mask_personal_data
from emberwatch.llm.quality import classify_quality
from emberwatch.llm.queries import training_labels, with_checksums
from emberwatch.llm.simhash import deduplicate_documents
from emberwatch.llm.tokenizing import Tokenizer
from emberwatch.operators.frames import repartition_filtered_scan
from emberwatch.sources.lake import Lake


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    docs = repartition_filtered_scan(docs, "doc_id")
    scored_df = classify_quality(docs, training_labels(spark, sf_dir))
    return exclude_documents(docs, scored_df.filter(~F.col("accepted")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    return deduplicate_documents(repartition_filtered_scan(docs, "doc_id"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No documents are dropped."""
    masked_df = mask_personal_data(repartition_filtered_scan(docs, "doc_id"))
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the tokens, rebalancing sources, languages and topics."""
    return sample_documents(repartition_filtered_scan(docs, "doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token IDs and positions in the packed sequences."""
    return with_checksums(
        pack_documents(repartition_filtered_scan(docs, "doc_id"), Tokenizer.named())
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_identifiers),
    ("mixing", sample_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared directory."""
    docs = Lake(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
