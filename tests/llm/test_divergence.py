import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import sf_dir
from tidewatch.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, min_documents=10, top=10):
    """Every pair and every term, with Python's own whole numbers."""
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = [w.translate(LOWER) for w in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(words)
        holders[lang or ""].update(set(words))
    out = set()
    for lang, source in uses:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        own = {s: {t: c[t] for t in kept} for (at, s), c in uses.items() if at == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}

        def shares(counts):
            total = sum(counts.values())
            return {t: 1 + 10**9 * (n + 2) // (total + 2 * len(kept)) for t, n in counts.items()}

        p, q = shares(own[source]), shares(whole)
        cost = lambda x, y: (x - y) ** 2 // (x + y)
        pairs = [(sum(cost(p[t], r[t]) for t in kept), s) for s, r in ((s, shares(c)) for s, c in own.items() if s != source)]
        terms = [(cost(p[t], q[t]), t) for t in kept if own[source][t] > 0 and p[t] > q[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, top)):
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(items[:most])}
    return out


def run(docs, **options):
    rows = [tuple(r) for r in divergence.source_divergence(docs, **options).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cells", [1 << 20, 3000])
def test_all_documents_match_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet")
    want = plain([(r["lang"], r["source"], r["text"]) for r in docs.collect()])
    assert run(docs) == want
    assert {part for _, _, part, *_ in want} == {"pair", "term"}


def test_odd_rows(spark):
    rows = [("en", "a", "Tree tree\x85É 1x_y"), ("en", "a", None), ("en", None, "tree ÉA éa"), (None, "a", "tree"), ("", None, ""),
            ("en", "z", "..."), ("en", "a", "x " * 3_000_000 + "tree"), ("en", "a", "x y"), ("en", "a", "x y"), ("de", "b", "ja")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, value int")
    assert run(docs, min_documents=2, top_terms=2) == plain(rows, 2, 2)
    assert run(docs.limit(0)) == set()


def test_empty_quadrants_are_never_entered():
    rng = np.random.default_rng(4)
    held = rng.random((9, 70)) < 0.05
    price = np.where(held, rng.integers(5, 99, held.shape), 3)
    value, met = divergence.pair_costs(divergence.quadtree(held), price)
    for a in range(9):
        for b in range(a + 1, 9):
            used = held[a] | held[b]
            x, y = price[a][used], price[b][used]
            assert (value[a, b], met[a, b]) == (((x - y) ** 2 // (x + y)).sum(), used.sum())
