import numpy as np
import pytest

from tests.conftest import sf_dir
from tidewatch.llm import toxicity


def test_held_out_accuracy(spark):
    base = sf_dir("sf0.1")
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxicity_query(spark, base).collect() if r["held_out"] and r["doc_id"] in toxic]
    score, label = np.array([r["score"] for r in rows]), np.array([toxic[r["doc_id"]] for r in rows])
    better = (score[label == 1][:, None] > score[label == 0][None, :]).mean()
    assert better > 0.9 and 0 <= score.min() and score.max() <= 1
    flagged = np.array([r["predicted"] for r in rows])
    assert flagged[label == 1].mean() > 0.6 and flagged[label == 0].mean() < 0.03
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in rows)


def test_misspellings_share_subwords():
    # Made-up posts: one insult among neutral words.
    rng = np.random.default_rng(1)
    plain = [f"{a}{b}" for a in ("lan", "mor", "tir", "sul", "ven") for b in ("do", "ka", "ri", "ma", "so", "te")]
    post = lambda extra: " ".join(rng.permutation([*rng.choice(plain, 15), *extra]))
    texts = [post(["blockhead"] if i % 2 else []) for i in range(300)]
    model = toxicity.train(texts, np.arange(300) % 2, steps=80, decay=0.01)
    same, misspelt, clean = model.score([post(["Blockhead"]), post(["blockheadd"]), post([])])
    assert same > 0.7 and misspelt > clean + 0.2 and clean < 0.3


def test_windows_find_the_worst_place():
    value = np.array([0.0, 1.0, -1.0, 5.0])
    texts = [np.array([2] * 30 + [3] + [2] * 30), np.array([], int), np.array([1]), np.array([2, 2])]
    best, _ = toxicity.Windows(texts).worst(value)
    n = toxicity.WINDOW_WORDS
    assert best == pytest.approx([0, 0, 1 / n, 0], abs=1e-9)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "", 0.5), (None, "a b", 0.5), (3, "x " * 200_000, 0.5), (4, "y" * 99_999, 0.5)],
                                 "doc_id long, text string, score double")
    for labels in ([], [(1, 0)], [(1, 1), (3, None), (None, 1), (2, 0), (2, 1), (3, 0), (4, 0)]):
        got = toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
        assert len(got) == 6 and all(0 <= r["score"] <= 1 for r in got)
        assert len({r["score"] for r in got if r["doc_id"] in (1, 2)}) == 1
    assert toxicity.toxicity_scores(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).count() == 0
