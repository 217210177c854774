import hashlib
from collections import defaultdict

from tests.conftest import sf_dir
from tidewatch.llm import lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars=20, min_docs=3):
    """The same rule with dictionaries: {row number: (kept text, lines, dropped)}."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and doc != max(holders[k], key=lambda d: (d is not None, d or 0))
        kept = [x for x in all_lines if not gone(key(x))]
        out.append((doc, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=str)


def run(spark, rows):
    docs = spark.createDataFrame([(a, b, 0, 0) for a, b in rows], "doc_id long, text string, dropped int, pos int")
    got = lines.apply_bitmaps(docs, lines.line_bitmaps(docs))
    return sorted(((r["doc_id"], r["kept_text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=str)


def test_small_and_odd_rows(spark):
    common = "this line is in every one of them"
    long = "\n".join(f"line number {i} of a long text" for i in range(300))
    rows = [(1, common), (2, f"\t{common.upper()} \r\nown"), (3, f"{common}\n{common}\n\n"), (4, None), (5, ""),
            (6, long), (7, long), (8, long + "\n" + common), (9, "short\nshort"), (10, "short"), (11, "short"),
            (12, "in two documents, not three"), (13, "in two documents, not three"), (13, "another text of the same id"),
            (None, common), (14, "é" * 20), (15, "É" * 20), (16, "é" * 20), (16, "é" * 20), (17, "é" * 20)]
    assert run(spark, rows) == plain(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lines.apply_bitmaps(docs, lines.line_bitmaps(docs)).count() == 0


def test_documents_match_the_plain_rule(spark):
    for scale in ("sf0.01",):
        docs = spark.read.parquet(f"{sf_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
        want = {d: (n, gone, hashlib.sha256(t.encode()).hexdigest()) for d, t, n, gone in plain([tuple(r) for r in docs])}
        got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"])
               for r in lines.shared_lines_query(spark, sf_dir(scale)).collect()}
        assert got == want and any(gone for _, gone, _ in want.values())


def test_main_path_has_no_python(spark):
    docs = spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet")
    plan = lines.apply_bitmaps(docs, lines.line_bitmaps(docs))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
