"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ensure_checkpoint_dir, ship_package

#: Links that one task reduces at once.
PART_LINKS = 500_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable, itself included) for every linked node.

    Links lie in parts of bounded size, and each task first reduces its part to stars
    around the smallest nodes.  While there are several parts, stars are joined across
    them: each node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, until nothing changes.  So no component has to fit in one task.
    Links with a null end and links of a node with itself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ship_package(links.sparkSession)
    edges = (links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("m"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("v", "m"))).first()
        if now == before:
            break
        before, parts = now, -(-now[0] // PART_LINKS)
        dealt = edges.coalesce(1) if parts <= 1 else edges.repartition(parts, "v")
        stars = dealt.mapInPandas(_stars, "v long, m long")
        if parts <= 1:
            edges = stars.checkpoint()
            break
        edges = _small_star(_large_star(stars)).filter("v != m").checkpoint()
    roots = edges.select(F.col("m").alias("node")).distinct()
    return (edges.select(F.col("v").alias("node"), F.col("m").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link every node of a task's links with the smallest node that they let it reach."""
    links = np.concatenate([np.zeros((0, 2), np.int64), *(batch[["v", "m"]].to_numpy() for batch in batches)])
    nodes, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    least = smallest_linked(len(nodes), a, b)
    far = np.flatnonzero(least != np.arange(len(nodes)))
    yield pd.DataFrame({"v": nodes[far], "m": nodes[least[far]]})


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per node from 0 to ``n`` - 1, the smallest node reachable over the links of ``a`` and ``b``."""
    least = np.arange(n)
    while True:
        x, y = least[a], least[b]
        if np.array_equal(x, y):
            return least
        np.minimum.at(least, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(least, least[least]):
            least = least[least]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("m").alias("v"), F.col("v").alias("m")))
    least = both.groupBy("v").agg(F.min("m").alias("least")).select("v", F.least("v", "least").alias("least"))
    return both.join(least, "v").filter("m > v").select(F.col("m").alias("v"), F.col("least").alias("m"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("v").agg(F.min("m").alias("least"))
    moved = edges.join(least, "v").filter("m != least").select(F.col("m").alias("v"), F.col("least").alias("m"))
    return moved.unionByName(least.select("v", F.col("least").alias("m"))).distinct()
