import random

import numpy as np
import pytest

from tests.conftest import sf_dir
from tidewatch.llm import blocks, graph, minhash
from tidewatch.llm.graph import connected_components


def plain(rows, percent, n=5):
    """All pairs of documents with Python sets: {(doc, shingles, component)}."""
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if min(len(sets[a]), len(sets[b])) * 100 < percent * max(len(sets[a]), len(sets[b])):
                continue
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(d, len(sets[d]), find(d)) for d in sets}


def run(docs, percent):
    return [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in minhash.near_duplicates(docs, percent).collect()]


@pytest.mark.parametrize("percent", [80, 85])
def test_documents_match_all_pairs(spark, percent):
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    want = plain([(r["doc_id"], r["text"]) for r in docs.collect()], percent)
    assert set(run(docs, percent)) == want
    assert any(c != d for d, _, c in want)


def test_large_groups_are_split_and_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CHUNK_ROWS", 8)
    monkeypatch.setattr(minhash, "chunked", lambda m: blocks.chunked(m, 8))
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows = []
    for i in range(90):
        words = list(base)
        for _ in range(i % 9):  # up to eight changed words put many copies near the limit
            words[rng.randrange(120)] = f"x{rng.randrange(10**9)}"
        rows.append((1000 - i, " ".join(words)))
    assert set(run(spark.createDataFrame(rows, "doc_id long, text string"), 80)) == plain(rows, 80)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE two"), (6, "one two three"), (7, "a b c d e"),
            (8, "a b c d e"), (8, "a b c d e"), (None, "a b c d e"), (None, "alone here"), (9, "z " * 200_000),
            (10, "\x85a b c d e"), (11, "ÀB c d e f"), (12, "àb c d e f")]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, node int, component int")
    got = sorted(run(docs, 80), key=str)
    want = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 7), (8, 1, 7),
            (None, 1, 7), (None, 1, None), (9, 1, 9), (10, 1, 10), (11, 1, 11), (12, 1, 12)]
    assert got == sorted(want, key=str)
    assert run(docs.limit(0), 80) == []


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 2000, dtype=np.uint64)
    a, b = np.unique(pool[:1500]), np.unique(pool[500:])
    got = minhash.sketch_similarity([a[:256], b[:256], a[:9]], 256)
    assert got[0, 1] == pytest.approx(0.5, abs=0.12) and got[0, 0] == 1 and got[2, 2] == 1


@pytest.mark.parametrize("part_links", [500_000, 20])
def test_components_of_chains_and_stars(spark, monkeypatch, part_links):
    monkeypatch.setattr(graph, "PART_LINKS", part_links)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 90), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 90 for i in [90, *range(100, 140)]}}
