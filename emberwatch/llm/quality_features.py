"""Text feature extraction for the quality ranker. Every feature ranges from 0 to about 1."""

import string
import zlib

import numpy as np

from emberwatch.llm.rolling import is_run_start
from emberwatch.llm.words import iter_lowercase_word_batches

# Byte classes. Non-ASCII bytes and control codes fall into one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".!?",
    ",;:",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_BUCKETS = 256
_WORD_LENGTHS = 16
_NGRAM_LENGTHS = 4


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute byte, byte-class bigram, word length and word hash frequencies, plus repetition and size."""
    byte_classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    batches = [
        np.empty((2, 0), np.int64),
        *map(_hashes_and_lengths, iter_lowercase_word_batches(text)),
    ]
    hashes, lengths = np.concatenate(batches, axis=1)
    lines = [line for line in text.split(b"\n") if line]
    feature_groups = [
        _sqrt_frequencies(np.frombuffer(text, np.uint8), 256),
        _sqrt_frequencies(
            byte_classes[:-1] * _CLASS_COUNT + byte_classes[1:], _CLASS_COUNT**2
        ),
        _sqrt_frequencies(np.minimum(lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS),
        _sqrt_frequencies(hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        _repetition_features(hashes),
        [(len(lines) - len(set(lines))) / max(len(lines), 1)],
        [np.log1p(len(hashes)) / 10, 1 / np.sqrt(1 + len(hashes))],
    ]
    return np.concatenate(feature_groups).astype(np.float32)


def _hashes_and_lengths(words: list[bytes]) -> list[np.ndarray]:
    return [
        np.fromiter(map(func, words), np.int64, len(words))
        for func in (zlib.crc32, len)
    ]


def _sqrt_frequencies(bin_ids: np.ndarray, num_bins: int) -> np.ndarray:
    return np.sqrt(np.bincount(bin_ids, minlength=num_bins) / max(len(bin_ids), 1))


def _repetition_features(word_hashes: np.ndarray) -> list[float]:
    """For each n, return the duplicate fraction of word n-grams, overall and for the most frequent one."""
    fractions, ngrams = [], word_hashes
    for n in range(1, _NGRAM_LENGTHS + 1):
        run_starts = np.flatnonzero(is_run_start(np.sort(ngrams)))
        max_count = (np.append(run_starts[1:], len(ngrams)) - run_starts).max(initial=1)
        total = max(len(ngrams), 1)
        fractions += [(len(ngrams) - len(run_starts)) / total, (max_count - 1) / total]
        ngrams = ngrams[:-1] * 1_000_000_007 + word_hashes[n:]
    return fractions
