"""Compare all members of a group with each other, in blocks of bounded size.

A group of similar rows can hold a large part of a table.  Its members are dealt
into chunks, and every two chunks meet in one task of their own, so no task ever
holds more than two chunks and no pair of rows is ever a row of a table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 512


def chunked(members: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``chunk`` (from 0) and ``n_chunks`` to rows with ``node`` and ``group``."""
    counts = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / chunk_rows).cast("int").alias("n_chunks"))
    return members.join(counts, "group").withColumn("chunk", F.pmod(F.xxhash64("node"), "n_chunks").cast("int"))


def chunk_pairs(rows: DataFrame, meets=None) -> DataFrame:
    """Repeat chunked rows so that chunks ``i <= j`` of a group meet in one ``(group, i, j)``.

    ``meets(i, j)`` may leave out pairs of chunks that need no comparison.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    pairs = (rows.withColumn("_other", other)
             .withColumn("i", F.least("chunk", "_other")).withColumn("j", F.greatest("chunk", "_other")).drop("_other"))
    return pairs if meets is None else pairs.filter(meets(F.col("i"), F.col("j")))


def common_values(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections of distinct values, as one symmetric matrix."""
    n = len(sets)
    out = np.zeros((n, n), np.float32)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, col, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    col, used = (np.cumsum(shared) - 1)[col], shared[col]
    row, col = row[used], col[used]
    order = np.argsort(col, kind="stable")
    row, col = row[order], col[order]
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(col, (start, start + width))
        held_by = np.zeros((n, min(width, int(shared.sum()) - start)), np.float32)
        held_by[row[a:b], col[a:b] - start] = 1
        out += held_by @ held_by.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix of links, the smallest index it can reach."""
    label = np.arange(len(linked))
    while True:
        seen = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        seen = seen[seen]
        if np.array_equal(seen, label):
            return label
        label = seen
