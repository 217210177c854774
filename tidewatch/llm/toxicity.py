"""Toxicity scores from subword embeddings.

A word is the average of the embeddings of its character n-grams, so a
misspelling that training never saw shares most of its vectors with the word it
stands for.  The words of a short window are averaged into a linear softmax, and
a document is as toxic as its worst window: one insult counts the same in a
short post and in a long article.  Embeddings and softmax are trained together.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import by_length
from tidewatch.llm.training import Adam, is_held_out, labelled_sample, sigmoid
from tidewatch.session import ship_package
from tidewatch.sources.tables import read_table

MIN_GRAM, MAX_GRAM = 3, 7
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW_WORDS = 8
MAX_PER_CLASS = 1000
#: An n-gram that fewer words of the training texts hold says nothing about new texts.
MIN_USES = 12
TOXIC_FROM = 0.7
#: Words whose value a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 400_000

_WORD = re.compile(r"\w+")
_STEP = np.uint32(0x01000193)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word number, hashed n-gram) for all n-grams of ``<word>``."""
    chars = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32)
    length = np.array([len(w) + 2 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), length)
    left = np.repeat(np.cumsum(length), length) - np.arange(len(chars))
    hashed, found = chars * _STEP, [(owner[:0], owner[:0])]
    for n in range(2, MAX_GRAM + 1):
        if len(chars) < n:
            break
        hashed = (hashed[:-1] ^ chars[n - 1:]) * _STEP
        hashed ^= hashed >> np.uint32(15)
        if n >= MIN_GRAM:
            inside = left[:len(hashed)] >= n
            found.append((owner[:len(hashed)][inside], hashed[inside].astype(np.int64) % BUCKETS))
    return np.concatenate([w for w, _ in found]), np.concatenate([g for _, g in found])


def mean_by_word(words: list[str], by_gram: np.ndarray) -> np.ndarray:
    """Per word, the mean value of its n-grams."""
    word, gram = subwords(words)
    count = np.maximum(np.bincount(word, minlength=len(words)), 1)
    return np.bincount(word, weights=by_gram[gram], minlength=len(words)) / count


class Windows:
    """Texts as word numbers, one after another with a window of silence (word 0) between them."""

    def __init__(self, texts: list[np.ndarray]):
        silence = np.zeros(WINDOW_WORDS, np.int64)
        self.words = np.concatenate([silence[:0], *[x for t in texts for x in (t, silence)]])
        length = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(length + WINDOW_WORDS) - length - WINDOW_WORDS
        self.text = np.repeat(np.arange(len(texts)), length + WINDOW_WORDS)
        self.silent = np.arange(len(self.words)) >= (self.starts + length)[self.text]

    def worst(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the largest mean of a window, and where it starts; silence has the value 0."""
        total = np.concatenate([[0.0], np.cumsum(value[self.words]), np.zeros(WINDOW_WORDS)])
        total[len(self.words) + 1:] = total[len(self.words)]
        means = (total[WINDOW_WORDS:-1] - total[:-WINDOW_WORDS - 1]) / WINDOW_WORDS
        means[self.silent] = 0.0  # a window from here would reach into the next text
        best = np.maximum.reduceat(means, self.starts)
        at = np.flatnonzero(means == best[self.text])
        return best, at[np.searchsorted(self.text[at], np.arange(len(self.starts)))]


class ToxicityModel:
    """``by_gram`` is each n-gram's embedding times the softmax weights, which is all that scoring needs."""

    def __init__(self, by_gram: np.ndarray, bias: float):
        self.by_gram, self.bias = by_gram.astype(np.float32), bias
        self.number, self.value = {}, np.zeros(1)

    def score(self, texts) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        return np.concatenate([np.zeros(0), *map(self._score_part, by_length(texts))])

    def _score_part(self, texts: list) -> np.ndarray:
        if len(self.number) > REMEMBERED_WORDS:
            self.number, self.value = {}, np.zeros(1)
        split = [_WORD.findall((t or "").lower()) for t in texts]
        fresh = [w for w in set().union(*split) if w not in self.number]
        self.number.update(zip(fresh, range(len(self.value), len(self.value) + len(fresh))))
        self.value = np.concatenate([self.value, mean_by_word(fresh, self.by_gram)])
        windows = Windows([np.fromiter(map(self.number.__getitem__, w), np.int64, len(w)) for w in split])
        return sigmoid(windows.worst(self.value)[0] + self.bias)


def train(texts: list[str], labels: np.ndarray, steps: int = 80, decay: float = 0.2, seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax weights together; without both classes all scores are equal."""
    labels = np.asarray(labels, float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(labels) and labels[0] else -4.0)
    number: dict[str, int] = {"": 0}
    numbered = [np.array([number.setdefault(w, len(number)) for w in _WORD.findall((t or "").lower())], np.int64) for t in texts]
    windows, n_words = Windows(numbered), len(number)
    word, gram = subwords(list(number))
    n_grams = np.maximum(np.bincount(word, minlength=n_words), 1)
    uses = np.bincount(np.concatenate([np.unique(t) for t in numbered]), minlength=n_words)
    common = np.flatnonzero(np.bincount(gram, weights=uses[word], minlength=BUCKETS) >= MIN_USES)
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    known = (place[gram] >= 0) & (word > 0)
    word, gram = word[known], place[gram[known]]

    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (len(common), DIMENSIONS))
    softmax, bias = rng.normal(0, 1, DIMENSIONS), np.array([-2.0])
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    adam = Adam([embedding, softmax, bias], 0.1)
    window = np.arange(WINDOW_WORDS)
    for _ in range(steps):
        value = np.bincount(word, weights=(embedding @ softmax)[gram], minlength=n_words) / n_grams
        best, start = windows.worst(value)
        error = weight * (sigmoid(best + bias[0]) - labels)
        inside = windows.words[np.minimum(start[:, None] + window, len(windows.words) - 1)]
        by_word = np.bincount(inside.ravel(), weights=np.repeat(error / WINDOW_WORDS, WINDOW_WORDS), minlength=n_words)
        by_gram = np.bincount(gram, weights=(by_word / n_grams)[word], minlength=len(common))
        adam.step([by_gram[:, None] * softmax + decay * embedding / len(common), by_gram @ embedding, np.array([error.sum()])])
    by_bucket = np.zeros(BUCKETS)
    by_bucket[common] = embedding @ softmax
    return ToxicityModel(by_bucket, float(bias[0]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model is fitted on at most ``max_per_class`` labelled documents of each
    class and scores every whole text; null texts are scored like empty ones.
    ``held_out`` marks documents whose labels are never used, for measuring.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, max_per_class, [text_col], id_col)
    model = docs.sparkSession.sparkContext.broadcast(train(sample[text_col].tolist(), sample["label"].to_numpy()))
    score = F.pandas_udf(lambda texts: pd.Series(model.value.score(texts)), "double")
    return (docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0).alias("predicted")))


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
