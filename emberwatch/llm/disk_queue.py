"""A priority queue and arrays backed by the running task's local spill directory."""

import os
import tempfile
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

UNBOUNDED_PRIORITY = 2**62


def create_spill_file() -> BinaryIO:
    """Create an anonymous temp file in Spark's spill directory, deleted on last close."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def create_memmap_array(length: int, dtype: DTypeLike) -> np.ndarray:
    """Create a zero-filled array in a memory-mapped spill file, so the OS can page it out."""
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=max(length, 1)))[:length]


class DiskQueue:
    """An external priority queue that stores sorted runs on disk and merges them in blocks.

    Each entry has a unique 64-bit priority and one value for each ``payload`` dtype. At most
    ``capacity`` entries may be pushed over the lifetime of the queue.
    """

    def __init__(self, capacity: int, *payload: DTypeLike) -> None:
        self._columns = [
            create_memmap_array(capacity, dtype) for dtype in (np.int64, *payload)
        ]
        self._runs: list[slice] = []
        self._pushed = 0

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, *columns: np.ndarray) -> None:
        """Append a run of entries, which must be sorted by priority (the first column)."""
        run = slice(self._pushed, self._pushed + len(columns[0]))
        for stored, values in zip(self._columns, columns, strict=True):
            stored[run] = values
        if run.stop > run.start:
            self._runs.append(run)
        self._pushed = run.stop

    def peek(self, limit: int) -> tuple[list[np.ndarray], int]:
        """Return the first 1 to ``limit`` entries as columns, and the next entry's priority."""
        # Each sample covers up to ``stride`` entries, so at most ``limit`` precede the cutoff.
        stride = max(limit // (4 * len(self._runs)), 1)
        samples = np.concatenate(
            [self._columns[0][run][: limit + stride : stride] for run in self._runs]
        )
        kth = limit // stride
        cutoff = (
            np.partition(samples, kth)[kth]
            if len(samples) > kth
            else UNBOUNDED_PRIORITY
        )
        heads = [slice(run.start, self._first_from(run, cutoff)) for run in self._runs]
        heads = [head for head in heads if head.stop > head.start]
        columns = [
            np.concatenate([stored[head] for head in heads]) for stored in self._columns
        ]
        order = np.argsort(columns[0], kind="stable")
        return [values[order] for values in columns], int(cutoff)

    def discard_below(self, priority: int) -> None:
        """Remove all entries with a priority value less than ``priority``."""
        remaining = (
            slice(self._first_from(run, priority), run.stop) for run in self._runs
        )
        self._runs = [run for run in remaining if run.stop > run.start]

    def _first_from(self, run: slice, priority: int) -> int:
        return run.start + int(self._columns[0][run].searchsorted(priority))
