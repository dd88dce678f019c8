"""Rolling k-gram hashes and sliding-window minimum (minimizer) selection."""

from functools import cache
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_WINDOWS_PER_STEP = 2**16
_POSITION_MASK = np.uint64(2 * _WINDOWS_PER_STEP - 1)

MAX_WINDOW = _WINDOWS_PER_STEP


class Minima(NamedTuple):
    """Selected k-grams in order: their hashes, positions and the first window to select each."""

    hashes: np.ndarray
    positions: np.ndarray
    first_windows: np.ndarray


def kgram_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Compute a 64-bit Karp-Rabin hash of every k-gram, in constant time per hash."""
    powers, inverses = _powers(len(symbols).bit_length())
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    hashes = prefix_sums[k:] - prefix_sums[:-k]
    hashes *= inverses[: len(hashes)]
    hashes ^= hashes >> np.uint64(32)
    hashes += np.uint64(k)
    hashes *= _MIX_MULTIPLIER
    return hashes


def window_minima(symbols: np.ndarray, k: int, window: int) -> Minima:
    """Select the minimum hash of every ``window`` consecutive k-grams, the rightmost on ties.

    Hashes are compared by their upper 47 bits. Input shorter than a window is treated as a single
    window, and input shorter than ``k`` as a single k-gram. Long inputs are processed in chunks,
    which does not affect the result.
    """
    if not len(symbols):
        return Minima(*np.empty((3, 0), np.int64))
    k = min(k, len(symbols))
    window = min(window, len(symbols) - k + 1)
    overlap = k + window - 2
    chunk_minima = [
        _step_minima(
            symbols[start : start + _WINDOWS_PER_STEP + overlap], start, k, window
        )
        for start in range(0, len(symbols) - overlap, _WINDOWS_PER_STEP)
    ]
    if len(chunk_minima) == 1:
        return chunk_minima[0]
    combined = Minima(*map(np.concatenate, zip(*chunk_minima, strict=True)))
    is_new = is_run_start(combined.positions)
    return Minima(*(values[is_new] for values in combined))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def _step_minima(symbols: np.ndarray, start: int, k: int, window: int) -> Minima:
    hashes = kgram_hashes(symbols, k)
    # Store the inverted position in the low bits so that ties resolve to the rightmost hash.
    minima = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        shift = min(width, window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    first_windows = np.flatnonzero(is_run_start(minima))
    positions = (~minima[first_windows] & _POSITION_MASK).view(np.int64)
    return Minima(
        hashes[positions].view(np.int64), positions + start, first_windows + start
    )


@cache
def _powers(bits: int) -> tuple[np.ndarray, ...]:
    bases = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.full(2**bits, base, np.uint64).cumprod() for base in bases)
