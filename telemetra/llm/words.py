"""Words of a text as 64-bit hashes, shared by the operators on word sequences.

A word is a run of bytes other than the ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return); only A-Z are lower-cased.
Both are what Python's ``bytes`` methods do, so texts are handled as UTF-8
bytes and never decoded.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000


class WordHashes(dict):
    """Hash of each word, computed once per distinct word; bounded in size."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def word_hashes(text: bytes | None) -> np.ndarray:
    """The hashes of a text's words in order; empty for null, empty or blank text."""
    words = (text or b"").lower().split()
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range (a bijection)."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
