"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a linear function of its text features, and document A is preferred to B
with probability sigmoid(strength(A) - strength(B)). The weights are learned from preference pairs.
Documents are then accepted or rejected using a corpus-wide strength quantile as the threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.llm.corpus import text_or_empty
from emberwatch.llm.quality_features import extract_text_features
from emberwatch.llm.tasks import Columns, derive_columns
from emberwatch.operators.quantiles import value_counts
from emberwatch.operators.running import running_totals
from emberwatch.session import checkpoint

MAX_LABELLED = 10_000
PAIRS_PER_DOCUMENT = 2
PENALTY = 1e-4

_NEWTON_STEPS = 30
_GRADIENT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Ranker:
    """Feature weights and the strength threshold that best separates training winners and losers."""

    weights: np.ndarray
    parting_strength: float


def classify_quality(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Fit a ranker on ``labels_df`` and score all documents with ``score_quality``."""
    return score_quality(
        docs_df, fit_ranker(docs_df, preferences_from_labels(labels_df))
    )


def preferences_from_labels(
    labels_df: DataFrame,
    max_labelled: int = MAX_LABELLED,
    opponents: int = PAIRS_PER_DOCUMENT,
) -> DataFrame:
    """Build preference pairs of a ``winner_id`` (``quality`` 1) and a ``loser_id`` (``quality`` 0).

    Samples up to ``max_labelled`` rows by a hash of ``doc_id`` and pairs each with ``opponents``
    rows of the opposite label. Rows with a null id or a label other than 0 or 1 are ignored.
    """
    valid_df = labels_df.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sample_df = (
        valid_df.select("doc_id", "quality")
        .orderBy(*sort_keys, "quality")
        .limit(max_labelled)
    )
    row_index = (
        F.row_number().over(Window.partitionBy("quality").orderBy(*sort_keys)) - 1
    )
    indexed_df = checkpoint(sample_df.withColumn("seat", row_index))
    label_counts = dict(indexed_df.groupBy("quality").count().collect())
    opposite_count = F.when(F.col("quality") == 1, label_counts.get(0, 1)).otherwise(
        label_counts.get(1, 1)
    )
    paired_indices = F.array(
        *((F.col("seat") * opponents + i) % opposite_count for i in range(opponents))
    )
    pair_keys_df = indexed_df.select(
        F.col("doc_id").alias("challenger_id"),
        (1 - F.col("quality")).alias("quality"),
        F.explode(paired_indices).alias("seat"),
    )
    is_positive = F.col("quality") == 1
    return pair_keys_df.join(indexed_df, ["quality", "seat"]).select(
        F.when(is_positive, F.col("doc_id"))
        .otherwise(F.col("challenger_id"))
        .alias("winner_id"),
        F.when(is_positive, F.col("challenger_id"))
        .otherwise(F.col("doc_id"))
        .alias("loser_id"),
    )


def fit_ranker(
    docs_df: DataFrame,
    preferences_df: DataFrame,
    max_pairs: int = MAX_LABELLED * PAIRS_PER_DOCUMENT,
    l2_penalty: float = PENALTY,
) -> Ranker:
    """Minimise the mean logistic loss on the feature differences of ``winner_id`` and ``loser_id``.

    Samples up to ``max_pairs`` pairs by hash, which bounds the data broadcast and collected to the
    driver. Pairs that reference a missing document are ignored. If no pairs remain, all weights
    are zero and every document is accepted.
    """
    id_cols = ["winner_id", "loser_id"]
    pairs_df = (
        preferences_df.select(*id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    pairs_df = checkpoint(pairs_df)
    train_ids_df = pairs_df.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    train_docs_df = docs_df.select("doc_id", "text").join(
        F.broadcast(train_ids_df), "doc_id", "left_semi"
    )

    def compute_features(texts: pa.Array) -> Columns:
        return [[extract_text_features(text) for text in texts.to_pylist()]]

    text = text_or_empty().cast("binary")
    features_df = derive_columns(
        train_docs_df, ["doc_id"], [text], compute_features, "features array<float>"
    )
    table = (
        features_df.groupBy("doc_id").agg(F.max("features").alias("features")).toArrow()
    )
    table = table.sort_by("doc_id")
    index_by_id = {
        doc_id: index for index, doc_id in enumerate(table["doc_id"].to_pylist())
    }
    index_pairs = [
        [index_by_id[i] for i in pair]
        for pair in pairs_df.collect()
        if set(pair) <= index_by_id.keys()
    ]
    if not index_pairs:
        return Ranker(np.zeros(len(extract_text_features(b""))), 0.0)
    winners, losers = np.array(index_pairs).T
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    weights = _fit_bradley_terry(features.astype(float), winners, losers, l2_penalty)
    wins, losses = (
        np.bincount(indices, minlength=len(table)) for indices in (winners, losers)
    )
    return Ranker(
        weights, _find_decision_threshold(features @ weights, np.sign(wins - losses))
    )


def score_quality(
    docs_df: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` and ``accepted`` flag.

    The threshold is the exact ``reject_share`` quantile of all strengths. ``reject_share`` defaults
    to the fraction of the corpus below ``ranker.parting_strength``. The score is the probability of
    being preferred to a document at the threshold. Scores of 0.5 or more are accepted, including
    all ties at the threshold. Scoring uses only the text, so identical texts get the same score.
    Null text is treated as empty, and duplicate rows are preserved.
    """
    weights = ranker.weights

    def compute_strengths(texts: pa.Array) -> Columns:
        return [
            [
                float((extract_text_features(text) * weights).sum())
                for text in texts.to_pylist()
            ]
        ]

    text = text_or_empty().cast("binary")
    strengths_df = checkpoint(
        derive_columns(
            docs_df, ["doc_id"], [text], compute_strengths, "strength double"
        )
    )
    if reject_share is None:
        is_below_threshold = F.col("strength") < ranker.parting_strength
        reject_share = (
            strengths_df.agg(F.avg(is_below_threshold.cast("int"))).first()[0] or 0.0
        )
    score = 1 / (
        1 + F.exp(_strength_quantile(strengths_df, reject_share) - F.col("strength"))
    )
    return strengths_df.withColumns({"score": score, "accepted": score >= 0.5})


def _strength_quantile(strengths_df: DataFrame, fraction: float) -> float:
    """Return the midpoint of the highest strength in the bottom ``fraction`` of rows and the next row's."""
    counts_df = checkpoint(value_counts(strengths_df, [], "strength"))
    cumulative_df = running_totals(counts_df, [], ["strength"], ["row_count"])
    target_rank = F.round(F.col("row_count_total") * fraction)
    rows_before = F.col("row_count_before")
    boundary_df = cumulative_df.filter(
        target_rank.between(rows_before, rows_before + F.col("row_count"))
    )
    return boundary_df.agg(F.avg("strength")).first()[0] or 0.0


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the weights by Newton's method, without materialising the feature difference matrix."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def mean_difference(pair_weights: np.ndarray) -> np.ndarray:
        wins, losses = (
            np.bincount(indices, pair_weights, len(features))
            for indices in (winners, losers)
        )
        return (wins - losses) @ features / len(winners)

    def make_hessian_operator(
        error_probs: np.ndarray,
    ) -> Callable[[np.ndarray], np.ndarray]:
        return lambda v: l2_penalty * v + mean_difference(
            error_probs * (1 - error_probs) * compute_margins(v)
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        gradient = l2_penalty * weights - mean_difference(error_probs)
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        weights -= _conjugate_gradient(make_hessian_operator(error_probs), gradient)
    return weights


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 1e-3 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution


def _find_decision_threshold(strengths: np.ndarray, labels: np.ndarray) -> float:
    """Return the midpoint of the widest gap that misclassifies the fewest winners (1) and losers (-1)."""
    values, inverse_indices = np.unique(strengths, return_inverse=True)
    if len(values) == 1:
        return float(values[0])
    split_costs = np.cumsum(np.bincount(inverse_indices, labels))[:-1]
    best_split = np.lexsort((-np.diff(values), split_costs))[0]
    return float(values[best_split : best_split + 2].mean())
