"""Bounded work on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

MOST = 2_000_000


def by_length(texts: Sequence, most: int = MOST) -> Iterator[list]:
    """Cut texts into consecutive parts of at most ``most`` characters; a longer text is a part of its own.

    Splitting a text into words takes many times its size, so a batch of texts is
    worked on in such parts.
    """
    part, size = [], 0
    for text in texts:
        length = len(text or "")
        if part and size + length > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += length
    if part:
        yield part


def ranges_by_length(lengths: np.ndarray, most: int = MOST) -> Iterator[tuple[int, int]]:
    """The same parts as ``(start, end)`` positions, from the lengths of the texts."""
    ends, start = np.cumsum(lengths), 0
    while start < len(ends):
        before = ends[start] - lengths[start]
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, end
        start = end
