import numpy as np
import pytest

from tidewatch.llm import vectors


def plain(rows, threshold=0.9):
    """All pairs in double precision: [(id, links, component)]."""
    good = [i for i, (_, v) in enumerate(rows)
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links, root = [0] * len(rows), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in good}
    for n in {len(u) for u in unit.values()}:
        at = [i for i in good if len(unit[i]) == n]
        m = np.stack([unit[i] for i in at])
        for a, b in zip(*np.nonzero(np.triu(m @ m.T >= threshold, 1))):
            links[at[a]] += 1
            links[at[b]] += 1
            root[find(at[a])] = find(at[b])
    least = {}
    for i, (vec, _) in enumerate(rows):
        least[find(i)] = min(vec, least.get(find(i), vec))
    return sorted((vec, links[i], least[find(i)]) for i, (vec, _) in enumerate(rows))


def run(df):
    return sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in vectors.near_vectors(df).collect())


def test_small_groups_among_many_vectors(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((3000, 64))
    for start, n in ((0, 2), (10, 5), (40, 30), (200, 2), (500, 12)):
        rows[start:start + n] = rows[start] + 0.3 * rng.standard_normal((n, 64))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(3000), rows)]
    want, got = plain(rows), run(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sum(n for _, n, _ in got) >= 0.99 * sum(n for _, n, _ in want) > 0
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.99
    assert all(g[1] <= w[1] for g, w in zip(got, want))


def test_a_group_larger_than_the_lists(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal(32)
    rows = [(i, (centre + 0.25 * rng.standard_normal(32)).tolist()) for i in range(150)]
    rows += [(i, rng.standard_normal(32).tolist()) for i in range(150, 300)]
    assert run(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) == plain(rows)


def test_links_between_groups_that_fill_their_lists(spark):
    rng = np.random.default_rng(3)
    a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
    centres = np.repeat([a, 0.94 * a + np.sqrt(1 - 0.94 ** 2) * b], 40, axis=0)
    rows = np.vstack([centres + 0.008 * rng.standard_normal((80, 64)), rng.standard_normal((400, 64))])
    rows = [(i, v.tolist()) for i, v in enumerate(rows)]
    want = plain(rows)
    assert [n for _, n, _ in want[:80]] == [79] * 80
    assert run(spark.createDataFrame(rows, "vec_id long, embedding array<double>")) == want


def test_few_isolated_pairs_among_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 4)
    monkeypatch.setattr(vectors, "PROBES", 100)
    rows = np.random.default_rng(7).standard_normal((3000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[:60] = 0.905 * rows[60:120] + np.sqrt(1 - 0.905 ** 2) * rows[:60]
    rows = [(i, v.tolist()) for i, v in enumerate(rows)]
    due = sum(n for _, n, _ in plain(rows))
    assert due > 60
    assert sum(n for _, n, _ in run(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))) >= 0.95 * due


def test_odd_rows(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, a), (2, a), (2, a), (3, [2.0, 0.0, 0.0]), (4, b), (5, None), (6, []), (7, [0.0] * 3),
            (8, [1.0, None, 0.0]), (9, [float("nan"), 0.0, 1.0]), (10, [float("inf"), 0.0, 0.0]),
            (11, [1.0, 0.0]), (12, [1e200, 1e200, 0.0]), (13, [1e-200, 1e-200, 0.0]), (14, [-1.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, node int, copies int")
    want = dict.fromkeys(range(1, 15))
    got = {(v, n, c) for v, n, c in run(table)}
    assert got == {(1, 3, 1), (2, 3, 1), (3, 3, 1), (12, 1, 12), (13, 1, 12)} | {(i, 0, i) for i in want if i not in (1, 2, 3, 12, 13)}
    assert run(table.limit(0)) == []


@pytest.mark.parametrize("sizes", [[3, 5, 1], [10], [1, 1, 1]])
def test_groups_are_never_divided(sizes):
    import pandas as pd

    keys = np.repeat(np.arange(len(sizes)), sizes)
    batches = (pd.DataFrame({"k": keys[i:i + 2]}) for i in range(0, len(keys), 2))
    seen = [set(b["k"]) for b in vectors._whole_groups(batches, "k")]
    assert sum(map(len, seen)) == len(sizes)
