"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label is set aside: one fold of ``folds``, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int, columns: list[str],
                    id_col: str = "doc_id", seed: int = 5) -> pd.DataFrame:
    """``label`` and ``columns`` of at most ``max_per_class`` documents of each class.

    Held-out labels, null labels and null ids are left out; an id with several
    labels counts as the larger one.  Which documents are taken depends on a hash
    of their ids only.
    """
    known = (labels.filter(~is_held_out(F.col(id_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label")))
    order = F.xxhash64(F.lit(seed), "_id")
    some = [known.filter(F.col("label") == c).orderBy(order).limit(max_per_class) for c in (0, 1)]
    chosen = some[0].unionByName(some[1])
    sample = texts_of(docs, chosen, columns, id_col)
    return sample.drop_duplicates("_id").sort_values("_id").drop(columns="_id").reset_index(drop=True)


def texts_of(docs: DataFrame, chosen: DataFrame, columns: list[str], id_col: str = "doc_id") -> pd.DataFrame:
    """``columns`` of ``docs`` for the few ids in ``chosen``, with the columns of ``chosen``."""
    numbered = docs.select(F.col(id_col).alias("_doc"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)])
    found = numbered.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).drop("_doc").toPandas()
    return found.rename(columns={f"_{i}": c for i, c in enumerate(columns)})


class Adam:
    """Gradient steps with per-weight sizes, for a list of numpy arrays changed in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.turn += 1
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= self.rate * (m / (1 - 0.9**self.turn)) / (np.sqrt(v / (1 - 0.99**self.turn)) + 1e-8)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
