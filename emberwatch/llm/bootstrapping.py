"""Discovery of new identifiers from the contexts of known ones, based on Snowball and Espresso.

Mentions form a bipartite graph of *patterns* (the one or two words on one side of a mention) and
*instances* (the mentioned values). Seeds have reliability 1. A pattern gains confidence from its
reliable instances and propagates it to its other instances, which in turn support more patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import broadcast_or_salted_join, fits_broadcast
from emberwatch.llm.mentions import CANDIDATE, context_words
from emberwatch.operators.frames import stack, with_column_once
from emberwatch.session import checkpoint

_PATTERN_KEY = ["side", "phrase"]
# An instance that is not yet reliable may be a new identifier, so it only slightly penalizes a
# pattern. A pseudocount of one lowers the confidence of patterns with few instances.
_UNKNOWN_WEIGHT = 0.2
_CONFIDENCE_SMOOTHING = 1.0
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the iteration limit for confidence propagation.

    A pattern needs ``min_confidence`` and ``min_support`` distinct reliable instances. It extracts
    a value only if it matches at least ``min_mention_share`` of that value's mentions, so that one
    incidental mention does not flag a common value as an identifier.
    """

    min_confidence: float = 0.5
    min_support: int = 3
    min_mention_share: float = 0.2
    max_iterations: int = 8


def discover_identifiers(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``value`` and ``reliability`` of each candidate extracted by a trusted pattern.

    ``mentions`` must be derived from ``texts`` and is scanned several times.
    """
    edges = _build_pattern_graph(texts, mentions, config)
    identifiers = checkpoint(
        edges.select("value", F.lit(0.0).alias("reliability")).limit(0)
    )
    total = 0.0
    for _ in range(config.max_iterations):
        patterns = checkpoint(
            _select_trusted_patterns(
                broadcast_or_salted_join(edges, identifiers, ["value"], "left"), config
            )
        )
        matches = broadcast_or_salted_join(
            edges.filter(~F.col("is_seed") & F.col("is_typical")),
            patterns,
            _PATTERN_KEY,
        )
        identifiers = checkpoint(
            matches.groupBy("value").agg(F.max("confidence").alias("reliability"))
        )
        # Reliabilities never decrease, so checking their sum is enough to detect convergence.
        previous_total = total
        total = identifiers.agg(F.sum("reliability")).first()[0] or 0.0
        if total - previous_total < _CONVERGENCE_TOLERANCE:
            break
    return identifiers


def _select_trusted_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    reliability = F.when(F.col("is_seed"), 1.0).otherwise(
        F.coalesce("reliability", F.lit(0.0))
    )
    evidence = F.sum(reliability)
    penalty = _UNKNOWN_WEIGHT * F.sum(1 - reliability) + _CONFIDENCE_SMOOTHING
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        (F.max("selectivity") * evidence / (evidence + penalty)).alias("confidence"),
        F.count_if(reliability > 0).alias("support"),
    )
    return patterns.filter(
        (F.col("confidence") >= config.min_confidence)
        & (F.col("support") >= config.min_support)
    )


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build one edge per pattern-instance pair, pruning patterns that cannot meet the thresholds.

    A pattern's ``selectivity`` is the fraction of its phrase's corpus occurrences that are adjacent
    to a mention. It caps the confidence: "the" precedes many addresses, but those are only a small
    fraction of its occurrences.
    """
    before, after = F.col("before"), F.col("after")
    contexts = {
        "before": [[F.get(before, 0)], [F.get(before, 1), F.get(before, 0)]],
        "after": [[F.get(after, 0)], [F.get(after, 0), F.get(after, 1)]],
    }
    stacked_patterns = stack(
        {"side": F.lit(side), "phrase": _hash_phrase(*words)}
        for side, phrases in contexts.items()
        for words in phrases
    )
    occurrences = mentions.select("value", stacked_patterns).filter(
        F.col("phrase").isNotNull()
    )
    edges = checkpoint(
        occurrences.groupBy(*_PATTERN_KEY, "value").agg(F.count("*").alias("mentions"))
    )
    patterns = edges.groupBy(*_PATTERN_KEY).agg(
        F.sum("mentions").alias("hits"), F.count("*").alias("instances")
    )
    patterns = checkpoint(patterns.filter(F.col("instances") >= config.min_support))
    pattern_counts = patterns.join(
        _count_phrases(texts, patterns.select("phrase")), "phrase"
    )
    selectivity = F.least(F.col("hits") / F.col("count"), F.lit(1.0)).alias(
        "selectivity"
    )
    selective_patterns = pattern_counts.select(*_PATTERN_KEY, selectivity)
    selective_patterns = checkpoint(
        selective_patterns.filter(F.col("selectivity") >= config.min_confidence)
    )
    instances = mentions.groupBy("value").agg(
        F.bool_or(F.col("kind") != CANDIDATE).alias("is_seed"),
        F.count("*").alias("all_mentions"),
    )
    graph = broadcast_or_salted_join(
        broadcast_or_salted_join(edges, selective_patterns, _PATTERN_KEY),
        checkpoint(instances),
        ["value"],
    )
    is_typical = F.col("mentions") >= config.min_mention_share * F.col("all_mentions")
    return checkpoint(
        graph.select(
            *_PATTERN_KEY,
            "selectivity",
            "value",
            "is_seed",
            is_typical.alias("is_typical")
        )
    )


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count occurrences of ``phrases`` in the texts. The result may also include other phrases."""
    tokenized_df = with_column_once(
        texts.select("text"), "word", context_words(F.col("text"))
    )
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    bigrams = tokenized_df.select(F.inline(F.arrays_zip("word", next_words)))
    word = F.col("word")
    ngram_hashes = F.array(_hash_phrase(word), _hash_phrase(word, F.col("following")))
    occurrences = bigrams.select(F.explode(ngram_hashes).alias("phrase"))
    if fits_broadcast(phrases):
        occurrences = occurrences.join(F.broadcast(phrases), "phrase", "left_semi")
    return occurrences.groupBy("phrase").count()


def _hash_phrase(*words: Column) -> Column:
    """Hash a one- or two-word phrase in order, returning null if a word is missing."""
    return F.when(words[0].isNotNull() & words[-1].isNotNull(), F.xxhash64(*words))
