"""Split text of any length into words using bounded memory."""

import re
from collections.abc import Iterator

_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def iter_lowercase_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and lowercase A-Z, yielding a few thousand words per batch."""
    return (chunk[0].lower().split() for chunk in _CHUNK_PATTERN.finditer(text))
