"""Word shingles as 64-bit hashes, for use inside Arrow tasks.

Words are maximal runs of bytes other than ASCII white space, with A-Z folded to
lower case: exactly what ``bytes.lower().split()`` yields.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Words remembered per task; beyond it the memory starts anew.
REMEMBERED = 500_000


class WordHashes(dict):
    """Word to 64-bit hash; words recur, so each is hashed once per task."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, width: int, seen: WordHashes) -> np.ndarray:
    """Sorted distinct hashes (63 bits) of the ``width``-word shingles of a whole text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or null, has none.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes.view(np.int64)
    width = min(width, len(hashes))
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:len(hashes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed >> np.uint64(1)).view(np.int64)
