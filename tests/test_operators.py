"""Skew-safe operators against plain loops on small generated inputs, with tiny
time buckets so every row crosses bucket boundaries."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewatch.operators import asof
from tidewatch.operators.asof import asof_latest
from tidewatch.operators.ordering import global_sequence, next_value, previous_value, top_k
from tidewatch.operators.sessions import session_starts
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.sampled_from(["a", "b", "hot"])
times = st.integers(min_value=0, max_value=60)


@SETTINGS
@given(left=st.lists(st.tuples(keys, times), max_size=25),
       right=st.lists(st.tuples(keys, times, st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 9)), max_size=12),
       bucket=st.sampled_from([1, 4, 7, 1000]), slice_rows=st.sampled_from([1, 3, 100]), whole_rows=st.sampled_from([0, 5, 100]))
def test_asof_latest_matches_loop(spark, left, right, bucket, slice_rows, whole_rows):
    ldf = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(left)], "lid long, k string, t long")
    rdf = spark.createDataFrame(right, "k string, t long, id string, v int")
    got = {r.lid: r.v for r in asof_latest(ldf, rdf, ["k"], "t", "t", ["id"], ["v"], bucket=bucket, slice_rows=slice_rows,
                                           whole_rows=whole_rows).collect()}
    want = {}
    for i, (k, t) in enumerate(left):
        c = [r for r in right if r[0] == k and r[1] <= t]
        best = max(c, key=lambda r: (r[1], r[2])) if c else None
        # Equal (time, id) pairs carrying different values are ambiguous; accept either.
        ties = {r[3] for r in c if best and (r[1], r[2]) == (best[1], best[2])}
        want[i] = ties if best else {None}
    assert set(got) == set(want)
    assert all(got[i] in want[i] for i in want)


@pytest.mark.parametrize("whole_rows, few", [(100, 100), (0, 100), (0, 0)])
def test_asof_latest_keeps_rows_without_key_or_time(spark, monkeypatch, whole_rows, few):
    monkeypatch.setattr(asof, "BROADCAST_LIMIT", few)
    left = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, None, 5), (3, "a", None), (4, None, None), (5, "b", -7)], "lid long, k string, t long")
    right = spark.createDataFrame([("a", 1, "u", 7), (None, 1, "u", 8), ("a", None, "u", 9), ("b", -9, "u", None)], "k string, t long, id string, v int")
    got = asof_latest(left, right, ["k"], "t", "t", ["id"], ["v"], bucket=2, whole_rows=whole_rows)
    assert sorted((r.lid, r.v) for r in got.collect()) == [(1, 7), (1, 7), (2, None), (3, None), (4, None), (5, None)]


@SETTINGS
@given(rows=st.lists(st.tuples(keys, times), max_size=40), gap=st.sampled_from([0, 2, 5]),
       bucket=st.sampled_from([1, 3, 10, 1000]))
def test_sessions_match_loop(spark, rows, gap, bucket):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "rid long, k string, t long")
    got = {r.rid: r.session_start for r in session_starts(df, ["k"], "t", gap, bucket).collect()}
    want = {}
    by = defaultdict(list)
    for i, (k, t) in enumerate(rows):
        by[k].append((t, i))
    for items in by.values():
        items.sort()
        start = prev = None
        for t, i in items:
            if prev is None or t - prev > gap:
                start = t
            want[i] = start
            prev = t
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 30), st.integers(0, 5)), max_size=30, unique_by=lambda r: (r[0], r[1], r[2])),
       bucket=st.sampled_from([1, 5, 1000]))
def test_previous_and_next_match_loop(spark, rows, bucket):
    df = (spark.createDataFrame(rows, "k string, t long, s long")
          .withColumn("v", F.concat_ws(":", F.col("t").cast("string"), F.col("s").cast("string")))
          .withColumn("b", F.floor(F.col("t") / bucket)))
    prev = {(r.k, r.t, r.s): r.p for r in previous_value(df, ["k"], ["t", "s"], "v", "b", "p").collect()}
    nxt = {(r.k, r.t, r.s): r.n for r in next_value(df, ["k"], ["t", "s"], "v", "b", "n").collect()}
    by = defaultdict(list)
    for k, t, s in rows:
        by[k].append((t, s))
    for k, items in by.items():
        items.sort()
        for j, (t, s) in enumerate(items):
            assert prev[(k, t, s)] == (f"{items[j-1][0]}:{items[j-1][1]}" if j else None)
            assert nxt[(k, t, s)] == (f"{items[j+1][0]}:{items[j+1][1]}" if j + 1 < len(items) else None)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 5), st.text("xyz", max_size=2)), max_size=40))
def test_top_k_and_sequence(spark, rows):
    df = spark.createDataFrame([(i, k, n, w) for i, (k, n, w) in enumerate(rows)], "rid long, k string, n long, w string")
    ranked = top_k(df, ["k"], [F.col("n").desc(), F.col("w"), F.col("rid")], 2, salt_buckets=3).collect()
    got = {(r.k, r["rank"]): r.rid for r in ranked}
    by = defaultdict(list)
    for i, (k, n, w) in enumerate(rows):
        by[k].append((-n, w, i))
    want = {}
    for k, items in by.items():
        for r, (_, _, i) in enumerate(sorted(items)[:2]):
            want[(k, r + 1)] = i
    assert got == want
    seq = {r.rid: r.seq for r in global_sequence(df.repartition(3), ["n", "w", "rid"]).collect()}
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], rows[i][2], i))
    assert seq == {i: p + 1 for p, i in enumerate(order)}


# Kind strings in time order and the expected matches (1-based positions).
SEQUENCE_CASES = [
    ("ABC", [(1, 2, 3)]), ("AXBC", []), ("ABXC", [(1, 2, 4)]), ("ABCC", [(1, 2, 3)]),
    ("AABC", [(2, 3, 4)]), ("ABABC", [(1, 2, 5), (3, 4, 5)]), ("AB", []),
]


def test_match_sequence_fixture_cases(spark):
    from tidewatch.operators.patterns import match_sequence
    rows = []
    for n, (kinds, _) in enumerate(SEQUENCE_CASES):
        for i, k in enumerate(kinds):
            rows.append((f"key{n}", n * 100 + i + 1, i * 1_000_000, k))
    df = spark.createDataFrame(rows, "key string, id long, ts long, kind string")
    got = {(r.key, r.a_id, r.b_id, r.c_id) for r in match_sequence(
        df, "key", "ts", "id", F.col("kind") == "A", F.col("kind") == "B", F.col("kind") == "C", bucket=2_000_000).collect()}
    want = {(f"key{n}", n * 100 + a, n * 100 + b, n * 100 + c)
            for n, (_, ms) in enumerate(SEQUENCE_CASES) for a, b, c in ms}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.integers(0, 50), st.integers(0, 6)), max_size=30),
       gap=st.sampled_from([0, 2, 5]), bucket=st.sampled_from([1, 4, 1000]))
def test_merge_intervals_matches_loop(spark, rows, gap, bucket):
    from tidewatch.operators.sessions import merge_intervals
    data = [(i, k, s, s + d) for i, (k, s, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid long, k string, s long, l long")
    got = {r.rid: r.session_start for r in merge_intervals(df, ["k"], "s", "l", gap, bucket).collect()}
    want = {}
    by = defaultdict(list)
    for i, k, s, l in data:
        by[k].append((s, l, i))
    for items in by.values():
        items.sort()
        reach = start = None
        for s, l, i in items:
            if reach is None or s - reach > gap:
                start = s
            want[i] = start
            reach = l if reach is None else max(reach, l)
    assert got == want
