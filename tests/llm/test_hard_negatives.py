import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tidewatch.llm import hard_negatives as hn


def plain(rows, every, n_pos=5, n_neg=10, least=30, most=90):
    """Every anchor against every row, with Python's whole numbers."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    out = set()
    for a, label, v in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for s, positive, _ in [r for r in scored if r[2] == label][:n_pos]:
            fits = [r for r in scored if r[2] != label and least * -s <= 100 * -r[0] <= most * -s][:n_neg]
            out |= {(a, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1)}
    return out


def run(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("small", [False, True])
def test_all_embeddings_match_all_pairs(spark, monkeypatch, small):
    if small:  # many tasks, blocks and buckets
        for name, size in (("TASK_ROWS", 150), ("BLOCK_ANCHORS", 3), ("BUCKET_ROWS", 20)):
            monkeypatch.setattr(hn, name, size)
    base = sf_dir("sf0.01")
    rows = [(r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"],
             [math.floor(256 * float(x)) for x in r["embedding"]]) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    want = plain(rows, 100)
    assert run(hn.hard_negatives_query(spark, base)) == want and want


def test_odd_rows(spark):
    rng = np.random.default_rng(8)
    # Made-up vectors of very different lengths, with many ties and copies.
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-3, 4, 4) * int(rng.integers(1, 9))).tolist()) for i in range(150)]
    rows += [(200, 1, [0, 0, 0, 0]), (205, 9, [1, 1, 1, 1]), (210, None, [1, 1, 1, 1]), (215, 1, None), (220, 1, [1, None, 1, 1]), (225, 2, [5, 5])]
    schema = "vec_id long, label int, vector array<int>, score int, task int, length int"
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows + rows[:9]], schema).select("vec_id", "label", "vector")
    want = plain([(i, la, v and v + [0] * (4 - len(v))) for i, la, v in rows], 5)
    assert run(hn.hard_negatives(docs, F.col("vec_id") % 5 == 0)) == want
    assert run(hn.hard_negatives(docs.limit(0), F.col("vec_id") % 5 == 0)) == set()


def test_ranges_leave_out_only_rows_that_score_less():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-9, 10, (800, 6)).astype(float)
    vectors[:400] *= 5
    bucket = hn.Bucket(np.arange(800), np.zeros(800), vectors)
    left_out = 0
    for v in vectors[:60]:
        scores, length = vectors @ v, float(np.sqrt(v @ v))
        focus = np.argsort(-np.abs(v))[:3]
        for least in (0, 1, scores.max() * 0.6, scores.max(), scores.max() + 1):
            found = np.arange(800)[bucket.candidates(v, length, focus, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(found)
            left_out += 800 - len(found)
    assert left_out > 60 * 800
