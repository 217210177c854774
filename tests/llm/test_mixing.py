import re
from collections import defaultdict

import pytest

from tests.conftest import sf_dir
from tidewatch.llm import mixing


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2):
    """Give out shares by weight, stop full sources, and share again what they leave."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else left * weight[s] / total
        if not full:
            break
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_targets_and_taken_words(spark, scale):
    rows = spark.read.parquet(f"{sf_dir(scale)}/documents.parquet").collect()
    size = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows}
    per_source, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        per_source[r["source"]] += size[r["doc_id"]]
        largest[r["source"]] = max(largest[r["source"]], size[r["doc_id"]])
    want = plain_targets(per_source)
    got = mixing.source_mix_query(spark, sf_dir(scale)).collect()
    taken = defaultdict(int)
    for r in got:
        assert r["size"] == size[r["doc_id"]] and r["taken"] <= 2 * r["size"]
        assert r["source_size"] == per_source[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows)
    for s in want:
        assert abs(taken[s] - want[s]) <= largest[s]
    assert sorted(map(str, got)) == sorted(map(str, mixing.source_mix_query(spark, sf_dir(scale)).collect()))


def test_odd_rows(spark):
    rows = [(1, "a b c", "x", 1), (1, "a b c", "x", 1), (2, None, "x", 1), (3, "", "empty", 1), (4, "d " * 50_000, None, 1),
            (None, "e f", None, 1), (5, "g", "ä", 1), (6, "h i", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mix = mixing.mix_sources(docs)
    got = {(r["doc_id"], r["source"]): r for r in mix.collect()}
    assert mix.count() == len(rows)
    assert got[(3, "empty")]["copies"] == 0 and got[(3, "empty")]["target"] == 0
    mixed = mixing.repeat_documents(docs, mix)
    assert mixed.columns == docs.columns
    want = sum(r["copies"] for r in mix.collect())
    assert abs(mixed.count() - want) <= 2  # the two equal rows may share one number of copies
    assert mixing.mix_sources(docs.limit(0)).count() == 0
