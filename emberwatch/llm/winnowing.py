"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A fingerprint contains the minimum rolling hash of each window of k-grams, with its position. Two
texts that share ``gram + window - 1`` consecutive code points are guaranteed to share a hash
positioned within that passage. Matches shorter than ``gram`` are ignored.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.corpus import text_or_empty
from emberwatch.llm.rolling import MAX_WINDOW, window_minima
from emberwatch.llm.tasks import Columns, derive_columns, list_array


@dataclass(frozen=True)
class WinnowingConfig:
    """K-gram and window sizes. The defaults detect every match of at least 50 code points."""

    gram: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"gram must be positive, and window from 1 to {MAX_WINDOW}"
            )


class _Fingerprint:
    def __init__(self, text: str, config: WinnowingConfig) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.hashes, self.positions, _ = window_minima(
            code_points, config.gram, config.window
        )
        self._gap_type = np.min_scalar_type(config.window)

    @cached_property
    def members(self) -> np.ndarray:
        """The hash multiset encoded as a set, with each hash offset by its occurrence index."""
        ordered = np.sort(self.hashes)
        return ordered + (np.arange(len(ordered)) - ordered.searchsorted(ordered))

    def likeness(self, other: "_Fingerprint") -> float:
        intersection_size = len(
            np.intersect1d(self.members, other.members, assume_unique=True)
        )
        union_size = len(self.members) + len(other.members) - intersection_size
        return intersection_size / union_size if union_size else 1.0

    def __str__(self) -> str:
        entries = np.empty(len(self.hashes), [("hash", "<u4"), ("gap", self._gap_type)])
        entries["hash"] = self.hashes
        entries["gap"] = np.diff(self.positions, prepend=0)
        return base64.b64encode(entries.tobytes()).decode()


def compute_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``prints``, its ordered ``hash`` and ``position`` pairs.

    Positions are zero-based code point offsets. Null or empty text yields no pairs, and text
    shorter than a window yields one. Duplicate rows are preserved. No shuffle is required.
    """

    def fingerprint_batch(texts: pa.Array) -> Columns:
        fingerprints = [_Fingerprint(text, config) for text in texts.to_pylist()]
        hashes = np.concatenate([fp.hashes for fp in fingerprints])
        positions = np.concatenate([fp.positions for fp in fingerprints])
        pairs = pa.StructArray.from_arrays([hashes, positions], ["hash", "position"])
        return [list_array([len(fp.hashes) for fp in fingerprints], pairs)]

    schema = "prints array<struct<hash: bigint, position: bigint>>"
    return derive_columns(
        docs,
        ["doc_id"],
        [F.make_valid_utf8(text_or_empty())],
        fingerprint_batch,
        schema,
    )


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    printed: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Compute the fingerprint similarity between each row's ``text`` and its ``other_cols``.

    Returns the ``keep`` columns, ``<name>_fingerprint`` for each column in ``printed`` and
    ``<name>_likeness`` for each column in ``other_cols``. The latter is the Jaccard similarity of
    the two hash multisets, or 1 if both texts are null or empty. Fingerprints are serialized as
    Base64 of each hash's low 32 bits and its delta-encoded position. Duplicate rows are preserved.
    """
    text_cols = ["text", *other_cols]

    def compare_batch(*columns: pa.Array) -> Columns:
        # Cache fingerprints: a text often recurs in the next row, e.g. when comparing neighbours.
        get_fingerprint = lru_cache(2 * len(text_cols))(
            lambda text: _Fingerprint(text, config)
        )
        results = []
        for texts in zip(*(column.to_pylist() for column in columns), strict=True):
            fingerprints = dict(
                zip(text_cols, map(get_fingerprint, texts), strict=True)
            )
            scores = [
                fingerprints["text"].likeness(fingerprints[name]) for name in other_cols
            ]
            results.append([str(fingerprints[name]) for name in printed] + scores)
        return list(zip(*results, strict=True))

    fields = [f"{name}_fingerprint string" for name in printed]
    fields += [f"{name}_likeness double" for name in other_cols]
    texts = [F.make_valid_utf8(text_or_empty(name)) for name in text_cols]
    return derive_columns(df, keep, texts, compare_batch, ", ".join(fields))
