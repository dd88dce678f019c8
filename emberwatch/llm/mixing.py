"""Corpus sampling to match target token shares by source, language and topic.

Token counts are aggregated per cell, a combination of source, language and topic. Iterative
proportional fitting (raking) scales the cell weights to each margin in turn until they converge.
Each document is then sampled with its cell's probability. Uses only the DataFrame API.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from emberwatch.llm.corpus import (
    broadcast_or_salted_join,
    fits_broadcast,
    text_or_empty,
)
from emberwatch.operators.frames import with_column_once
from emberwatch.operators.joins import with_mapped_column
from emberwatch.session import checkpoint

MARGINS = ("source", "lang", "topic")
UNKNOWN = "unknown"
TOPICS = 8

_TOPIC_WORD_BYTES = 6
_ITERATIONS_PER_CHECK = 5
# Without a cap, the weights of cells that cannot meet their target would grow unbounded.
_MAX_WEIGHT = 1e100


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and convergence settings for sampling.

    ``targets`` maps a margin to the relative weights of its values; omitted values get zero weight.
    A margin without targets is smoothed: each value is weighted by its token count raised to
    ``exponent``. ``token_share`` is the fraction of all tokens to sample. Raking stops when every
    probability changes by less than ``tolerance``, or after ``max_sweeps`` passes over the margins.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    exponent: float = 0.7
    token_share: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 60

    def __post_init__(self) -> None:
        weights = [
            weight for margin in self.targets.values() for weight in margin.values()
        ]
        if not self.targets.keys() <= set(MARGINS) or min(weights, default=0) < 0:
            raise ValueError(
                f"targets must be weights of 0 or more for some of {MARGINS}"
            )
        if not 0 < self.token_share <= 1:
            raise ValueError("token_share must be above 0 and at most 1")


def profile_documents(docs_df: DataFrame, num_topics: int = TOPICS) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang`` and the text-derived ``topic`` and ``n_tokens``.

    Intended for corpora without topic labels or token counts. Tokens are whitespace-delimited
    words. The topic is a MinHash bucket of the longer words, so documents with more of them in
    common are more likely to share a topic. It is null if the text has no such words.
    """
    return _build_profiles(docs_df, num_topics)


def mix_documents(
    profiles_df: DataFrame, config: MixtureConfig = MixtureConfig(), seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, margins, ``n_tokens``, ``probability`` and ``sampled`` flag.

    Sampling is without replacement, so a value with too few tokens for its target is fully
    included. A null source, language or topic defaults to ``unknown`` and a null token count to 0.
    Empty documents are sampled at their cell's rate. Sampling hashes the seed and ``doc_id``, so
    it is deterministic across retries. Duplicate rows are all counted and get the same result.
    """
    filled_df = checkpoint(
        _fill_missing_values(profiles_df.select("doc_id", *MARGINS, "n_tokens"))
    )
    return _with_sample_flag(filled_df, rake(_aggregate_cells(filled_df), config), seed)


def sample_documents(
    docs_df: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    seed: int = 0,
    num_topics: int = TOPICS,
) -> DataFrame:
    """Profile the documents and return the rows ``mix_documents`` would sample, with all columns.

    Texts are profiled twice, once for raking and once for sampling. Unlike joining the sample
    flags back by id, this never shuffles the text, regardless of corpus size.
    """
    cells_df = rake(
        _aggregate_cells(_fill_missing_values(_build_profiles(docs_df, num_topics))),
        config,
    )
    profiles_df = _fill_missing_values(
        _build_profiles(docs_df, num_topics, F.struct("*").alias("row"))
    )
    return (
        _with_sample_flag(profiles_df, cells_df, seed).filter("sampled").select("row.*")
    )


def rake(cells_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a calibrated sampling ``probability`` to cells with margin columns and ``n_tokens``."""
    cells_df = checkpoint(cells_df)
    is_small = fits_broadcast(cells_df)
    cells_df = _with_token_targets(cells_df, config).withColumn(
        "weight", F.lit(config.token_share)
    )
    probability = F.least("weight", F.lit(1.0))
    for iteration in range(0, config.max_sweeps, _ITERATIONS_PER_CHECK):
        # Coalesce a small table to one partition so that the iterations need no shuffle.
        cells_df = cells_df.coalesce(1) if is_small else cells_df
        for _ in range(min(_ITERATIONS_PER_CHECK, config.max_sweeps - iteration)):
            cells_df = cells_df.withColumn("before", probability)
            for margin in MARGINS:
                cells_df = _scale_to_target(
                    cells_df, margin, F.col("n_tokens") * probability, is_small
                )
        cells_df = checkpoint(cells_df)
        if cells_df.filter(
            F.abs(probability - F.col("before")) >= config.tolerance
        ).isEmpty():
            break
    return cells_df.select(*MARGINS, "n_tokens", probability.alias("probability"))


def _build_profiles(
    docs_df: DataFrame, num_topics: int, *passthrough_cols: Column
) -> DataFrame:
    input_df = docs_df.select(*passthrough_cols, "doc_id", "source", "lang", "text")
    tokenized_df = with_column_once(
        input_df, "words", F.regexp_extract_all(text_or_empty(), F.lit(r"\S+"), 0)
    )

    def hash_topic_word(word: Column) -> Column:
        return F.when(F.octet_length(word) >= _TOPIC_WORD_BYTES, F.xxhash64(word))

    bucket = F.pmod(
        F.array_min(F.transform("words", hash_topic_word)), F.lit(num_topics)
    )
    profile_cols = {
        "topic": F.concat(F.lit("topic"), bucket),
        "n_tokens": F.size("words"),
    }
    return tokenized_df.withColumns(profile_cols).drop("text", "words")


def _fill_missing_values(profiles_df: DataFrame) -> DataFrame:
    margin_cols = {
        m: F.coalesce(F.col(m).cast("string"), F.lit(UNKNOWN)) for m in MARGINS
    }
    token_count = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    return profiles_df.withColumns({**margin_cols, "n_tokens": token_count})


def _aggregate_cells(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens"))


def _with_sample_flag(
    profiles_df: DataFrame, cells_df: DataFrame, seed: int
) -> DataFrame:
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
    joined_df = broadcast_or_salted_join(
        profiles_df, cells_df.select(*MARGINS, "probability"), MARGINS
    )
    is_sampled = (uniform_hash < F.col("probability")).alias("sampled")
    return joined_df.select(*profiles_df.columns, "probability", is_sampled)


def _with_token_targets(cells_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``<margin>_goal``, the target token count for the cell's value of each margin."""
    result_df = cells_df
    for margin in MARGINS:
        totals_df = cells_df.groupBy(margin).agg(F.sum("n_tokens").alias("tokens"))
        if margin in config.targets:
            target_weights = {
                value: float(weight) for value, weight in config.targets[margin].items()
            }
            totals_df = with_mapped_column(
                totals_df, "wanted", F.col(margin), target_weights, DoubleType()
            )
        else:
            totals_df = totals_df.withColumn("wanted", F.pow("tokens", config.exponent))
        weight = F.coalesce(F.when(F.col("tokens") > 0, F.col("wanted")), F.lit(0.0))
        totals_df = checkpoint(totals_df.withColumn("wanted", weight))
        total_tokens, total_weight = totals_df.agg(
            F.sum("tokens"), F.sum("wanted")
        ).first()
        scale = (
            config.token_share * total_tokens / total_weight if total_weight else 0.0
        )
        targets_df = totals_df.select(
            margin, (F.col("wanted") * scale).alias(f"{margin}_goal")
        )
        result_df = broadcast_or_salted_join(result_df, targets_df, [margin])
    return checkpoint(result_df)


def _scale_to_target(
    cells_df: DataFrame, margin: str, expected_tokens: Column, is_small: bool
) -> DataFrame:
    """Run one raking step: scale the cell weights of each margin value to its token target."""
    if is_small:
        cells_df = cells_df.withColumn(
            "reached", F.sum(expected_tokens).over(Window.partitionBy(margin))
        )
    else:
        cells_df = checkpoint(cells_df)
        totals_df = cells_df.groupBy(margin).agg(
            F.sum(expected_tokens).alias("reached")
        )
        cells_df = broadcast_or_salted_join(cells_df, checkpoint(totals_df), [margin])
    factor = F.coalesce(F.try_divide(f"{margin}_goal", "reached"), F.lit(1.0))
    weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
    return cells_df.withColumn("weight", weight).drop("reached")
