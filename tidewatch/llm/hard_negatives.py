"""Hard negatives for contrastive training: rows that look like an anchor but carry another label.

Every anchor is compared with all rows, exactly, but most inner products can be left
out.  Rows lie in buckets by length, longest first, and each bucket keeps its rows
sorted by every coordinate.  To reach a wanted score with a vector no longer than the
bucket's longest, a row must have values in a certain range at the coordinates where
the anchor is largest.  Those ranges are cut out of the sorted lists, and only rows
inside all of them are scored.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.session import ensure_checkpoint_dir, ship_package
from tidewatch.sources.tables import read_table

#: Rows that one task compares with a block of anchors, anchors in a block, and rows in a length bucket of a task.
TASK_ROWS, BLOCK_ANCHORS, BUCKET_ROWS = 32_768, 4096, 2048
#: Coordinates of an anchor whose value ranges are looked up.
FOCUS = 3
NEVER = np.iinfo(np.int64).max

FOUND = "anchor_id long, want int, id long, score long"


def hard_negatives(rows: DataFrame, is_anchor, n_positives: int = 5, n_negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, below 2**24 in size); ``is_anchor``
    is a condition on ``vec_id``.  A score is an inner product.  An anchor's positives are its ``n_positives``
    best other rows of the same label, and each positive gets the ``n_negatives`` best rows of other labels
    that score from ``least_percent`` to ``most_percent`` of it.  Ties go to the smaller id.

    Rows with a null id, label, vector or component take no part.  Of rows with the same id the smallest
    counts, and missing components of shorter vectors count as zeros.  Anchors without positives or
    negatives have no rows, nor has an empty table.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = (rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
            .groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<long>").alias("vector"))).alias("r"))
            .select("vec_id", "r.*")
            .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).checkpoint())
    anchors = rows.filter(is_anchor).drop("length")
    n_tasks, n_blocks = max(1, -(-rows.count() // TASK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))

    # Positives: tasks hold neighbouring labels, and anchors go to those that hold theirs.
    by_label = _dealt(rows, n_tasks, "label", F.desc("length"), "vec_id")
    alike = anchors.withColumn("scores", F.array(F.lit(None).cast("long"))).join(by_label.select("label", "task").distinct(), "label")
    positives = (_best(_found(by_label, alike, partial(_search, same=True, k=n_positives)), n_positives)
                 .select("anchor_id", F.col("rank").alias("want"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
                 .checkpoint())

    # Negatives: every anchor goes to all tasks, with the scores of its positives.
    wanted = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("want", "positive_score"))).alias("w"))
    unlike = (anchors.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
              .withColumn("scores", F.col("w.positive_score")).drop("w")
              .withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n_tasks - 1)))))
    search = partial(_search, same=False, k=n_negatives, percent=(least_percent, most_percent))
    negatives = _best(_found(_dealt(rows, n_tasks, F.desc("length"), "vec_id"), unlike, search), n_negatives)
    return negatives.join(positives, ["anchor_id", "want"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives_query(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth embedding among all of them.

    Components are cut to steps of 1/256, which makes all scores exact.  Every seventh label is
    moved on by one, so that the search also meets rows that are close but labelled apart.
    """
    rows = read_table(spark, base, "embeddings")
    finite = F.expr("NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(rows.filter(finite).select("vec_id", label.alias("label"), steps.alias("vector")), F.col("vec_id") % 100 == 0)


def _dealt(rows: DataFrame, n_tasks: int, *order) -> DataFrame:
    """``rows`` cut into ranges of ``order``, numbered by ``task``; stored, as a retry could cut them elsewhere."""
    return rows.repartitionByRange(n_tasks, *order).withColumn("task", F.spark_partition_id()).checkpoint()


def _found(rows: DataFrame, anchors: DataFrame, search) -> DataFrame:
    """Let each block of anchors meet the rows of its tasks."""
    rows = rows.join(anchors.select("task", "block").distinct(), "task")
    anchors = anchors.toDF(*anchors.columns)  # columns of its own, as both sides come from one table
    return rows.groupBy("task", "block").cogroup(anchors.groupBy("task", "block")).applyInPandas(search, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of what the tasks found for each wanted list; a task hands on ``k`` of them at most."""
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


# ------------------------------------------------------------- inside a task

def _search(rows: pd.DataFrame, anchors: pd.DataFrame, same: bool, k: int, percent: tuple[int, int] | None = None) -> pd.DataFrame:
    """For each anchor and each of its ``scores``, the ``k`` best rows whose score lies within ``percent`` of it."""
    out = []
    if len(rows) and len(anchors):
        width = max(map(len, [*rows["vector"], *anchors["vector"]]))
        rows = rows.sort_values(["length", "vec_id"], ascending=[False, True])
        buckets = [Bucket(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width))
                   for part in (rows[i : i + BUCKET_ROWS] for i in range(0, len(rows), BUCKET_ROWS))]
        for anchor_id, label, vector, scores in zip(anchors["vec_id"], anchors["label"], _matrix(anchors["vector"], width), anchors["scores"]):
            windows = [(-NEVER, NEVER) if percent is None else (-(-percent[0] * int(s) // 100), percent[1] * int(s) // 100) for s in scores]
            for want, (ids, found) in enumerate(best_in_windows(buckets, vector, windows, anchor_id, label, same, k), 1):
                out.append(pd.DataFrame({"anchor_id": anchor_id, "want": want, "id": ids, "score": found}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "want": [], "id": [], "score": []}, dtype="int64")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers as doubles, which hold their inner products exactly."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


class Bucket:
    """Rows of similar length, with a sorted list of their values at every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.length = float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0).T.copy()

    def candidates(self, vector: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that may score ``least`` or more with ``vector``.

        Seen from the anchor, such a row is at most an angle ``reach`` away if it is as long as
        the bucket's longest, and nearer if it is shorter.  Its angle to a coordinate's axis then
        differs from the anchor's by ``reach`` at most, which bounds its value there.
        """
        if least <= 0 or not length or not self.length:
            return slice(0, len(self.ids) if least <= 0 else 0)
        if least > length * self.length * (1 + 1e-9):
            return slice(0, 0)
        reach = np.arccos(min(1.0, least / (length * self.length)))
        angle = np.arccos(np.clip(vector[focus] / length, -1, 1))
        slack = 1e-6 * self.length
        low = np.where(angle + reach >= np.pi, -1, np.cos(np.minimum(angle + reach, np.pi))) * self.length - slack
        high = np.where(angle <= reach, 1, np.cos(np.maximum(angle - reach, 0))) * self.length + slack
        ranges = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, side="right"), f) for f, a, b in zip(focus, low, high)]
        ranges = [(a, b, f) for a, b, f in ranges if b - a < len(self.ids)]
        if not ranges:
            return slice(None)
        inside = np.zeros(len(self.ids), np.int8)
        for a, b, f in ranges:
            inside[self.order[a:b, f]] += 1
        return np.flatnonzero(inside == len(ranges))


def best_in_windows(buckets: list[Bucket], vector: np.ndarray, windows: list[tuple[int, int]], own_id: int, label: int,
                    same: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window ``(low, high)`` of scores, ids and scores of its ``k`` best rows with the same or another label."""
    length = float(np.sqrt(vector @ vector))
    focus = np.argsort(-np.abs(vector), kind="stable")[:FOCUS]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    # A score is of use if it lies in a window that isn't full, or reaches the last of its best.
    needed = [low if low <= high else NEVER for low, high in windows]
    for bucket in buckets:
        least = min(needed)
        at = bucket.candidates(vector, length, focus, float(least))
        scores = bucket.vectors[at] @ vector
        ids, labels = bucket.ids[at], bucket.labels[at]
        use = (scores >= least) & ((labels == label) == same) & (ids != own_id)
        scores, ids = scores[use].astype(np.int64), ids[use]
        for w, (low, high) in enumerate(windows):
            fits = (scores >= needed[w]) & (scores <= high)
            if fits.any():
                i, s = np.concatenate([best[w][0], ids[fits]]), np.concatenate([best[w][1], scores[fits]])
                order = np.lexsort((i, -s))[:k]
                best[w] = i[order], s[order]
                if len(order) == k:
                    needed[w] = max(low, int(s[order[-1]]))
    return best
