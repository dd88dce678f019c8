"""Encode texts to token IDs using a public tokenizer's vocabulary file."""

import hashlib
import os
import string
from dataclasses import dataclass
from functools import lru_cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MEMO_BYTES = 20 * 2**20
_WORDS_PER_TEXT = 128
_BYTES_PER_CALL = 2**12


@dataclass(frozen=True)
class Tokenizer:
    """Tokenizer backed by a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    The file must exist at the same path on every node. Encoding uses the library's defaults,
    except that truncation, padding and BOS/EOS tokens are disabled.
    """

    path: str

    def __post_init__(self) -> None:
        if not self.path.endswith((".json", ".model")):
            raise ValueError(f"{self.path} is neither a .json nor a .model file")

    @classmethod
    def named(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> "Tokenizer":
        """Create a tokenizer for the file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(str(Path(folder or os.environ["TOKENIZER_DIR"], name)))

    def version_digest(self) -> str:
        """Return a SHA-256 digest of the library version and the vocabulary file's contents."""
        library = "tokenizers" if self.path.endswith(".json") else "sentencepiece"
        version_header = f"{library} {version(library)}\n".encode()
        return hashlib.sha256(version_header + Path(self.path).read_bytes()).hexdigest()

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each text. The vocabulary is loaded once per process."""
        return _encoder(self.path, os.stat(self.path).st_mtime_ns).encode(texts)


class _Encoder:
    """Encoder that passes whole texts to the underlying tokenizer."""

    def __init__(
        self, tokenizer: tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor
    ) -> None:
        self._library = tokenizer

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        # Tokenizer output uses far more memory than its input, so encode in small batches.
        if len(texts) > 1 and texts.nbytes > _BYTES_PER_CALL:
            halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
            return pa.concat_arrays([self.encode(half) for half in halves])
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        if isinstance(self._library, tokenizers.Tokenizer):
            encodings = self._library.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
        else:
            ids = self._library.encode(strings, num_threads=1)
        return pa.array(ids, pa.list_(pa.uint32()))


class _WordCachingEncoder:
    """Encoder that caches token IDs per word, which makes encoding several times faster.

    Byte-level BPE never merges across pre-token boundaries. Texts are split only at guaranteed
    boundaries: between a visible character and a space or newline, and between an ASCII letter
    and a period or comma. Concatenating the words' IDs therefore matches encoding the whole text.
    """

    _CUT_BEFORE = " \n.,"

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._encoder = _Encoder(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        # Vocabulary entries use one character per byte, but added tokens are stored as plain text.
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        added_tokens = tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    @classmethod
    def suits(cls, tokenizer: tokenizers.Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
            and not any(
                token.single_word
                or token.lstrip
                or token.rstrip
                or set(token.content) & set(cls._CUT_BEFORE + string.whitespace)
                for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached first, so evict the newest entries.
            num_retained = 3 * len(self._words) // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        data, offsets = _bytes_and_offsets(texts)
        is_boundary = _find_pretoken_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _to_string_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids_per_word.offsets.take(word_offsets.searchsorted(offsets))
        return pa.ListArray.from_arrays(token_offsets, ids_per_word.values)

    def _recall(self, distinct: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each distinct word, encoding and caching any cache misses."""
        # Look up the cached words in ``distinct``, not the reverse, to keep the hash table small.
        input_indices = (
            pc.index_in(self._words, distinct).fill_null(len(distinct)).to_numpy()
        )
        cache_indices = np.full(len(distinct) + 1, -1, np.int32)
        cache_indices[input_indices] = np.arange(len(self._words), dtype=np.int32)
        miss_indices = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = distinct.take(miss_indices)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, concatenating them at guaranteed boundaries to reduce per-call overhead."""
        data, offsets = _bytes_and_offsets(words)
        is_split = ~_find_pretoken_boundaries(data)[offsets]
        is_split[::_WORDS_PER_TEXT] = True
        ids = self._encoder.encode(_to_string_array(data, offsets[is_split])).flatten()
        token_offsets = np.cumsum(self._token_bytes[ids.to_numpy()]).searchsorted(
            offsets, "right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _find_pretoken_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets that are guaranteed pre-token boundaries."""
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible_char[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_boundary


def _bytes_and_offsets(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offset_buffer, text_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    return np.frombuffer(text_buffer, np.uint8, offsets[-1]), offsets


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


@lru_cache(maxsize=2)
def _encoder(path: str, modified: int) -> _Encoder | _WordCachingEncoder:
    """Load the encoder for ``path``. The file's mtime, ``modified``, is part of the cache key."""
    if path.endswith(".model"):
        return _Encoder(sentencepiece.SentencePieceProcessor(model_file=path))
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    backend = tokenizers.Tokenizer.from_file(path)
    backend.no_truncation()
    backend.no_padding()
    return (
        _WordCachingEncoder(backend)
        if _WordCachingEncoder.suits(backend)
        else _Encoder(backend)
    )
