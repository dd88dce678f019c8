"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberwatch.operators.frames import create_local_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "score",
    "strength",
    "fingerprint",
    "n_tokens",
    "start",
    "ids",
    "_salt",
]


def prose(seed: int, words: int = 200) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "el",
        "fu",
        "go",
        "hi",
        "ñu",
        "or",
        "pa",
        "ri",
        "sto",
    ]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering edge cases.

    Includes null, empty, whitespace-only, short, non-BMP Unicode and very long texts,
    as well as duplicate texts, a duplicate row and a null ID.
    """
    texts = [None, "", " \t\n", "x", "Two WORDS", "﻿😀 é 中文\0" * 30, prose(1, 15_000)]
    texts += ["a" * 70_000, prose(2), prose(2), prose(3)]
    rows = list(enumerate(texts, 1000))
    return [*rows, rows[-1], (None, prose(4))]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    df = create_local_df(spark, rows, StructType.fromDDL(schema))
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def load_sample_texts(folder: str) -> list[tuple[int, str]]:
    documents = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [tuple(row.values()) for row in documents.to_pylist()]
