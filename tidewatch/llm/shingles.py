"""Words and word shingles of whole texts, hashed to 64 bits with numpy.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z in lower case; letters outside ASCII stay as they are.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    words = (text or b"").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    out = words[:n].copy()
    for i in range(1, size):
        out *= _BASE
        out += words[i : n + i]
    return _mixed(out)


def shingle_set(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    A text with fewer words than ``size`` has its whole word sequence as its
    only shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(rolling_hashes(words, min(size, len(words))))


def jaccard_counts(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted distinct arrays."""
    if not len(a) or not len(b):
        return 0, len(a) + len(b)
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return common, len(a) + len(b) - common


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits, so that small values are a uniform sample of the shingles."""
    h ^= h >> _SHIFT
    h *= _MIX_1
    h ^= h >> _SHIFT
    h *= _MIX_2
    h ^= h >> _SHIFT
    return h
