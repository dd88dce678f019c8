"""Stratified random splits with exact sizes, without sorting or shuffling the rows.

Each row gets a 64-bit hash of its key and the seed. Within a label, rows are assigned to splits in
hash order, so only the hash values at the split boundaries have to be found. Hashes are uniformly
distributed, so a few small histograms are enough to locate them. The key must be a unique integer,
which makes the hash one-to-one and rules out collisions.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberwatch.operators.frames import collect_bounded

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.3

_BITS_PER_PASS = 10
_MAX_CELLS = 1_000_000

_Histogram = dict[tuple[int, int], int]


class _HistogramPosition(NamedTuple):
    """Location of a split boundary, as a row offset into one of a label's histogram cells."""

    label: int
    cell: int
    offset: int


def with_split(
    rows: DataFrame,
    key: str,
    label: str,
    test_share: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` for ``ceil(test_share * n)`` rows, ``train`` for the others.

    Test rows are allocated to labels proportionally, using the largest remainder method.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")

    def allocate_test_sizes(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        num_test = math.ceil(Fraction(str(test_share)) * total)
        quotas = {value: size * num_test // total for value, size in sizes.items()}
        by_remainder = sorted(
            sizes, key=lambda value: (-(sizes[value] * num_test % total), value)
        )
        rounded_up = by_remainder[: num_test - sum(quotas.values())]
        return {
            value: [quota + (value in rounded_up)] for value, quota in quotas.items()
        }

    split_index = _assign_stratified_parts(rows, key, label, seed, allocate_test_sizes)
    return rows.withColumn("split", F.when(split_index == 0, "test").otherwise("train"))


def with_fold(
    rows: DataFrame, key: str, label: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``. Within a label, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"there must be at least two folds, not {num_folds}")

    def get_fold_offsets(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            value: [n * k // num_folds for k in range(1, num_folds)]
            for value, n in sizes.items()
        }

    return rows.withColumn(
        "fold", _assign_stratified_parts(rows, key, label, seed, get_fold_offsets) + 1
    )


def _assign_stratified_parts(
    rows: DataFrame,
    key: str,
    label: str,
    seed: int,
    get_split_offsets: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> Column:
    """Return an expression for each row's zero-based split index.

    ``get_split_offsets`` maps per-label row counts to the start offsets of all splits but the first.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key).cast("bigint"))
    hashes = rows.select(F.col(label).alias("label"), row_hash.alias("draw"))

    shift = 64 - _BITS_PER_PASS
    histogram = _collect_histogram(hashes, shift)
    sizes = Counter()
    for (value, _), count in histogram.items():
        sizes[value] += count
    boundaries = [
        _locate_in_histogram(histogram, value, -math.inf, offset)
        for value, offsets in get_split_offsets(sizes).items()
        for offset in offsets
        if offset < sizes[value]
    ]
    while boundaries and shift > 0:
        max_cell_size = max(histogram[b.label, b.cell] for b in boundaries)
        step = (
            shift
            if max_cell_size <= 2**_BITS_PER_PASS
            else min(shift, _BITS_PER_PASS)
        )
        candidates = hashes.filter(
            F.shiftright("draw", shift).isin([b.cell for b in boundaries])
        )
        shift -= step
        histogram = _collect_histogram(candidates, shift)
        boundaries = [
            _locate_in_histogram(histogram, b.label, b.cell << step, b.offset)
            for b in boundaries
        ]

    boundary_flags = [
        ((F.col(label) == b.label) & (row_hash >= b.cell)).cast("int")
        for b in boundaries
    ]
    return sum(boundary_flags, F.lit(0))


def _collect_histogram(hashes: DataFrame, shift: int) -> _Histogram:
    cells = hashes.groupBy("label", F.shiftright("draw", shift)).count()
    collected = collect_bounded(
        cells, _MAX_CELLS, "histogram cells; is the label a category?"
    )
    return {(value, cell): count for value, cell, count in sorted(collected)}


def _locate_in_histogram(
    histogram: _Histogram, label: int, first_cell: float, offset: int
) -> _HistogramPosition:
    """Locate the row at ``offset`` in a label's histogram, counting from ``first_cell``."""
    for (value, cell), count in histogram.items():
        if value == label and cell >= first_cell:
            if offset < count:
                return _HistogramPosition(label, cell, offset)
            offset -= count
    raise RuntimeError("the rows changed while they were being split")
