"""Find benchmark items inside documents by greedy string tiling.

Documents and items that share a run of five words are compared: the longest
common run is marked in both, then the longest among what is left, until only
runs below five words remain.  The marked runs (tiles) show how much of an item a
document holds, in whatever order its passages stand.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.shingles import SHINGLE_WORDS, rolling_hashes, word_hashes
from tidewatch.session import ship_package
from tidewatch.sources.tables import read_table

MIN_COVERAGE = 0.8
#: Words of the items that are sent to the executors at a time (8 bytes each).
BLOCK_WORDS = 1_000_000
OVERLAPS = "doc_id long, item_id long, coverage double, tiles array<struct<item_start: int, doc_start: int, words: int>>"


def benchmark_overlaps(docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE,
                       min_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``tiles`` where a document holds an item.

    ``coverage`` is the share of the item's words in tiles of ``min_words`` or
    more; pairs below ``min_coverage`` are left out.  Items with fewer words than
    a tile, null or empty ones included, occur anywhere by chance and are never
    reported, nor are documents without text.  Repeated documents and repeated
    items give repeated rows.  Items of any number are compared in blocks of
    ``block_words``, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    # A word takes two bytes at least, with its space.
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // (2 * block_words)))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = []
    for block in range(n_blocks):
        part = chosen.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toPandas()
        index = spark.sparkContext.broadcast(ItemIndex(part["item_id"].tolist(), part["text"].tolist(), min_words))
        found.append(rows.mapInPandas(_finder(index, min_coverage), OVERLAPS))
    return reduce(DataFrame.unionByName, found)


def benchmark_overlap_query(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and its coverage."""
    found = benchmark_overlaps(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))


class ItemIndex:
    """Benchmark items with a sorted list of their runs of ``min_words`` words."""

    def __init__(self, ids: list, texts: list, min_words: int = SHINGLE_WORDS):
        words = [word_hashes(t) for t in texts]
        self.min_words = min_words
        self.items = [(i, len(w)) for i, w in zip(ids, words) if len(w) >= min_words]
        seeds = [rolling_hashes(w, min_words) for w in words if len(w) >= min_words]
        joined = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(joined, kind="stable")
        self.seeds = joined[order]
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])[order]
        self.place = np.concatenate([np.zeros(0, int), *[np.arange(len(s)) for s in seeds]])[order]

    def overlaps(self, text: bytes | None, min_coverage: float) -> Iterator[tuple]:
        """``(item, coverage, tiles)`` for every item that the text covers enough of."""
        runs = rolling_hashes(word_hashes(text), self.min_words)
        low = np.searchsorted(self.seeds, runs)
        at = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs) if len(self.seeds) else []
        if not len(at):
            return
        high = np.searchsorted(self.seeds, runs[at], side="right")
        shared = defaultdict(list)
        for doc_at, a, b in zip(at.tolist(), low[at].tolist(), high.tolist()):
            for s in range(a, b):
                shared[int(self.owner[s])].append((int(self.place[s]), doc_at))
        for owner, seeds in shared.items():
            item, n_words = self.items[owner]
            reach = set().union(*[range(i, i + self.min_words) for i in {i for i, _ in seeds}])
            if len(reach) < min_coverage * n_words:
                continue
            tiles = tile(seeds, self.min_words)
            coverage = sum(n for _, _, n in tiles) / n_words
            if coverage >= min_coverage:
                yield item, coverage, tiles


def tile(seeds: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item start, document start, words)`` from common runs of ``min_words``.

    ``seeds`` are the places where both texts hold the same run.
    """
    longest = []  # largest first; ties by place in the item, then in the document
    end_of = {}
    for i, d in sorted(seeds, reverse=True):
        end_of[i, d] = end_of.get((i + 1, d + 1), i + min_words)
    for (i, d), end in end_of.items():
        if (i - 1, d - 1) not in end_of:
            longest.append((i - end, i, d))
    heapq.heapify(longest)
    in_item, in_doc, tiles = set(), set(), []
    while longest:
        size, i, d = heapq.heappop(longest)
        free = [i + k not in in_item and d + k not in in_doc for k in range(-size)]
        if all(free):
            tiles.append((i, d, -size))
            in_item.update(range(i, i - size))
            in_doc.update(range(d, d - size))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= min_words:
                    heapq.heappush(longest, (start - k, i + start, d + start))
                start = None
    return sorted(tiles)


def _finder(index, min_coverage: float):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("item_start", "doc_start", "words")
        for batch in batches:
            rows = [(doc, item, coverage, [dict(zip(names, t)) for t in tiles])
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for item, coverage, tiles in index.value.overlaps(text, min_coverage)]
            out = pd.DataFrame(rows, columns=["doc_id", "item_id", "coverage", "tiles"])
            yield out.astype({"doc_id": "Int64", "item_id": "Int64", "coverage": "float64"})

    return find
