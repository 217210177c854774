import random

from tests.conftest import sf_dir
from tidewatch.llm import decontaminate


def plain_tiles(item, doc, least=5):
    """Search all places for the longest unmarked common run, mark it, and start over."""
    marked_i, marked_d, total = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                       and i + n not in marked_i and d + n not in marked_d):
                    n += 1
                if n > best[0]:
                    best = (n, i, d)
        n, i, d = best
        if n < least:
            return total
        marked_i.update(range(i, i + n))
        marked_d.update(range(d, d + n))
        total += n


def test_tiles_match_a_plain_search():
    rng = random.Random(4)
    for _ in range(60):
        item = [str(rng.randrange(30)) for _ in range(rng.randrange(5, 40))]
        parts = [item[a:a + rng.randrange(3, 20)] for a in (rng.randrange(len(item)) for _ in range(4))]
        doc = [w for p in parts for w in [*p, *[str(rng.randrange(30)) for _ in range(rng.randrange(3))]]]
        index = decontaminate.ItemIndex([1], [" ".join(item).encode()])
        got = list(index.overlaps(" ".join(doc).encode(), 0.0))
        covered = got[0][1] * len(item) if got else 0
        assert round(covered) == plain_tiles(item, doc)


def test_reordered_passages_are_found_and_clean_ones_are_not(spark):
    item = [f"w{i}" for i in range(40)]
    text = lambda *spans: " and then ".join(" ".join(item[a:b]) for a, b in spans)
    rows = [(1, text((0, 40))), (2, text((20, 40), (0, 20)).upper()), (3, text((0, 20))), (4, None), (5, ""),
            (6, "x " * 100_000 + text((0, 40))), (None, text((0, 40))), (1, text((0, 40))), (7, text((0, 4), (10, 14)))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "w1 w2"), (4, ""), (5, "other words " * 9)], "item_id long, text string")
    for block_words in (1_000_000, 30):
        got = decontaminate.benchmark_overlaps(docs, items, block_words=block_words).collect()
        assert sorted((str(r["doc_id"]), r["item_id"], r["coverage"]) for r in got) == [
            ("1", 1, 1.0), ("1", 1, 1.0), ("2", 1, 1.0), ("6", 1, 1.0), ("None", 1, 1.0)]
    assert decontaminate.benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert decontaminate.benchmark_overlaps(docs.limit(0), items).count() == 0


def test_documents_with_whole_items(spark):
    base = sf_dir("sf0.1")
    squeeze = lambda t: f" {' '.join((t or '').lower().split())} "
    items = {r["item_id"]: squeeze(r["text"]) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    want = {(r["doc_id"], i) for r in spark.read.parquet(f"{base}/documents.parquet").collect()
            for t in [squeeze(r["text"])] for i, item in items.items() if item in t}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_overlap_query(spark, base).collect()}
    assert want and want <= got and len(got) <= len(want) * 1.3
