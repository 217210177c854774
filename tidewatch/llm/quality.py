"""Document quality by co-training on two views.

One classifier reads the content of a text (which kinds of characters follow
each other), the other its metadata (language, source, length, line lengths).
Each labels the documents it is sure of for the other, over several rounds, so
that a few labels reach further.  All documents take part: a round is one pass over
their stored features, in which every task adds up what the views teach each other,
and one step of each classifier.  The calibrated scores of both are then weighed on
labelled documents that neither was fitted on.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import isqrt
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.training import Adam, is_held_out, labelled_sample, sigmoid
from tidewatch.session import ensure_checkpoint_dir, ship_package
from tidewatch.sources.tables import read_table

MAX_PER_CLASS = 2000
KEEP_FROM = 0.3
ROUNDS = 4
#: A pseudo-label needs at least this score, or one minus it.
CONFIDENT = 0.95
DECAY = 1e-4

#: Kinds of characters: space, line end, lower case, upper case, digit, comma and stop,
#: quote and bracket, dash, vertical bar, other symbol, first byte beyond ASCII, further bytes.
KINDS = 12
_KIND = np.full(256, 9, np.uint8)
for _chars, _kind in ((b" \t", 0), (b"\r\n", 1), (b"abcdefghijklmnopqrstuvwxyz", 2), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 3),
                      (b"0123456789", 4), (b",.", 5), (b"\"'()[]", 6), (b"-_", 7), (b"|", 8)):
    _KIND[list(_chars)] = _kind
_KIND[0xC0:] = 10
_KIND[0x80:0xC0] = 11

TEXT_FEATURES = KINDS**2 + 1
HASHED = 32
METADATA_FEATURES = 2 * HASHED + 6


def text_features(text: str | None) -> np.ndarray:
    """How often each kind of character follows each other kind, and a word itself, on a root scale."""
    data = (text or "").encode()
    kinds, words = _KIND[np.frombuffer(data, np.uint8)].astype(np.int64), data.split()
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS**2) / max(len(kinds) - 1, 1)
    return np.sqrt(np.append(pairs, sum(map(eq, words, words[1:])) / max(len(words), 1)))


def metadata_features(lang: str | None, source: str | None, n_chars: int, n_lines: int) -> np.ndarray:
    """Hashed language and source, and the length in steps of powers of ten."""
    out = np.zeros(METADATA_FEATURES)
    for i, name in enumerate((lang, source)):
        out[i * HASHED + zlib.crc32(f"{name}".encode()) % HASHED] = 1
    size, line = np.log10(n_chars + 1), np.log10(n_chars / n_lines + 1)
    out[2 * HASHED:] = size / 5, (size - 3) ** 2 / 5, line / 5, (line - 2) ** 2 / 5, n_chars == 0, 1
    return out


class Logistic:
    """Logistic regression, fitted with both classes weighing the same."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.bias

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 400, decay: float = DECAY, balanced: bool = True):
        weights, bias = np.zeros(x.shape[1]), np.zeros(1)
        share = y.mean() if balanced else 0.5
        each = np.where(y == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) / len(y)
        adam = Adam([weights, bias], 0.2)
        for _ in range(steps):
            error = each * (sigmoid(x @ weights + bias[0]) - y)
            adam.step([x.T @ error + decay * weights, np.array([error.sum()])])
        return cls(weights, float(bias[0]))


class QualityModel:
    """Both views' classifiers and the weights that join their scores."""

    def __init__(self, text: Logistic, metadata: Logistic, joint: Logistic):
        self.text, self.metadata, self.joint = text, metadata, joint

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return sigmoid(self.joint.margin(np.stack([self.text.margin(text), self.metadata.margin(metadata)], axis=1)))


def class_sums(model: Logistic, x: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """For the rows said to be of class 0 and of class 1: their number, the slope of their loss and a bound of its curvature."""
    sums = []
    for label, chosen in enumerate(rows):
        some = np.column_stack([x[chosen], np.ones(chosen.sum())])
        slope = some.T @ (sigmoid(model.margin(x[chosen])) - label)
        sums += [[len(some)], slope, (some.T @ some / 4).ravel()]
    return np.concatenate(sums)


def lessons(models: list[Logistic], text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    """:func:`class_sums` of both views, each over the rows that the other is sure of; sums of parts add up."""
    views = [text, metadata]
    sure = [sigmoid(m.margin(x)) for m, x in zip(models, views)]
    return np.concatenate([class_sums(models[i], views[i], [sure[1 - i] <= 1 - CONFIDENT, sure[1 - i] >= CONFIDENT])
                           for i in (0, 1)])


def step(model: Logistic, *sources: np.ndarray) -> Logistic:
    """Move a classifier towards what labels and pseudo-labels say, both classes and both sources weighing the same.

    The bounded curvature keeps the step from going too far, whatever the rows are.
    """
    weights = np.append(model.weights, model.bias)
    size = len(weights)
    slope, curve = DECAY * weights, DECAY * np.eye(size)
    for label in (0, 1):
        parts = [np.split(s, 2)[label] for s in sources]
        parts = [p for p in parts if p[0]]
        for part in parts:
            share = 0.5 / len(parts) / part[0]
            slope = slope + share * part[1:size + 1]
            curve = curve + share * part[size + 1:].reshape(size, size)
    weights = weights - np.linalg.solve(curve, slope)
    return Logistic(weights[:-1], float(weights[-1]))


def co_train(text: np.ndarray, metadata: np.ndarray, labels: np.ndarray,
             gather: Callable[[list[Logistic]], np.ndarray], rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on labelled rows, then let each learn from what the other is sure of.

    ``gather`` returns the :func:`lessons` of all documents for the classifiers given to it.
    Every fifth labelled row is set aside to weigh the views.  Without both classes on
    either side nothing can be learnt and every document scores high.
    """
    labels, aside = np.asarray(labels, float), np.arange(len(labels)) % 5 == 0
    if not len(labels) or any(len(set(labels[part])) < 2 for part in (aside, ~aside)):
        blank = lambda n: Logistic(np.zeros(n), 0.0)
        return QualityModel(blank(TEXT_FEATURES), blank(METADATA_FEATURES), Logistic(np.zeros(2), 4.0))
    views, known = [text[~aside], metadata[~aside]], labels[~aside]
    models = [Logistic.fit(x, known) for x in views]
    for _ in range(rounds):
        taught = np.split(gather(models), [2 * (1 + (TEXT_FEATURES + 1) * (TEXT_FEATURES + 2))])
        models = [step(m, class_sums(m, x, [known == 0, known == 1]), t) for m, x, t in zip(models, views, taught)]
    margins = np.stack([models[0].margin(text[aside]), models[1].margin(metadata[aside])], axis=1)
    return QualityModel(*models, Logistic.fit(margins, labels[aside], steps=800, decay=1e-3))


def gather_lessons(features: DataFrame, models: list[Logistic]) -> np.ndarray:
    """The :func:`lessons` of all rows of ``features``, added up per task, per group of tasks and then here."""
    groups = isqrt(features.rdd.getNumPartitions()) + 1

    def of_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(lessons(models, *_views(frame["features"])) for frame in frames if len(frame))
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total]})

    def of_group(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [np.sum(frame["sums"].to_list(), axis=0)]})

    tasks = features.select("features").mapInPandas(of_task, "sums array<double>")
    parts = tasks.groupBy(F.spark_partition_id() % groups).applyInPandas(of_group, "sums array<double>").toPandas()
    nothing = np.zeros(sum(2 * (1 + (n + 1) * (n + 2)) for n in (TEXT_FEATURES, METADATA_FEATURES)))
    return sum(parts["sums"], nothing)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang", source_col: str = "source", label_col: str = "quality",
                   max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``kept``.

    The classifiers start from at most ``max_per_class`` labelled documents of each
    class, learn from all documents, and score every whole text, however long.  Null
    texts, languages and sources have features of their own; without labels every
    document is kept, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [text_col, lang_col, source_col]

    def describe(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series(list(np.hstack(_features(text, lang, source)).astype(np.float32)))

    # Each text is read once; the rounds and the scores need only its features.
    features = docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(describe, "array<float>")(*columns).alias("features")).checkpoint()
    sample = labelled_sample(docs, labels, label_col, max_per_class, columns, id_col)
    model = docs.sparkSession.sparkContext.broadcast(
        co_train(*_features(*(sample[c] for c in columns)), sample["label"].to_numpy(), lambda models: gather_lessons(features, models)))

    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.value.score(*_views(rows)) if len(rows) else [], dtype=float)

    scored = features.select("doc_id", F.pandas_udf(score, "double")("features").alias("score"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).alias("kept"))


def quality_query(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones, and whether it is good enough to keep."""
    return quality_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def _views(features: pd.Series) -> list[np.ndarray]:
    return np.split(np.stack(features.to_list()).astype(float), [TEXT_FEATURES], axis=1)


def _features(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    if not len(texts):
        return np.zeros((0, TEXT_FEATURES)), np.zeros((0, METADATA_FEATURES))
    texts = [t or "" for t in texts]
    return (np.stack([text_features(t) for t in texts]),
            np.stack([metadata_features(a, b, len(t), t.count("\n") + 1) for t, a, b in zip(texts, langs, sources)]))
