"""Remaining queries against plain-Python versions of their rules."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

from tidewatch.plans import metrics, monitor, replay, text
from tests.conftest import sf_dir
from tests.envelopes import load_messages, parse_number
from tests.test_metrics import events, finite, hour_start


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return sf_dir(request.param)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_decode_undecodable_and_summary(spark, base):
    rows = load_messages(f"{base}/metric_messages.parquet")
    ok = {(r["topic"], r["partition"], r["offset"]): r["decoded"] for r in rows if r["decoded"][0] is None}
    bad = {(r["topic"], r["partition"], r["offset"]): r["decoded"][0] for r in rows if r["decoded"][0] is not None}
    got = {(r.topic, r.partition, r.offset): (r.kind, r.id, r.name, r.timestamp, r.data)
           for r in monitor.decode_metric_messages_query(spark, base).collect()}
    assert got == {k: ("event" if d[1] == 11 else "threshold",) + d[2:] for k, d in ok.items()}
    got = {(r.topic, r.partition, r.offset): r.reason for r in monitor.undecodable_messages_query(spark, base).collect()}
    assert got == bad
    summ = defaultdict(Counter)
    for r in rows:
        s = summ[(r["topic"], r["partition"])]
        s["messages"] += 1
        s["null_keys"] += r["key"] is None
        s["tombstones"] += r["value"] is None
        s["undecodable"] += r["decoded"][0] is not None
    got = {(r.topic, r.partition): (r.messages, r.null_keys, r.tombstones, r.undecodable)
           for r in metrics.topic_partition_summary_query(spark, base).collect()}
    assert got == {k: (c["messages"], c["null_keys"], c["tombstones"], c["undecodable"]) for k, c in summ.items()}


def _updates(base):
    out = []
    for r in load_messages(f"{base}/metric_messages.parquet"):
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 12:
            lo, hi = parse_number(data.get("LOWER_BOUND")), parse_number(data.get("UPPER_BOUND"))
            out.append((r["partition"], r["offset"], id_, name, ts, lo, hi))
    return out


def test_bound_updates_history_and_latest(spark, base):
    ups = _updates(base)
    got = {(r.partition, r.offset): r for r in monitor.threshold_bound_updates_query(spark, base).collect()}
    assert set(got) == {(p, o) for p, o, *_ in ups}
    for p, o, id_, name, ts, lo, hi in ups:
        r = got[(p, o)]
        assert (r.id, r.name, r.ts, r.valid) == (id_, name, ts, lo is not None and hi is not None)
        assert same(r.lower, lo) and same(r.upper, hi)
    valid = {}
    for p, o, id_, name, ts, lo, hi in ups:
        if lo is not None and hi is not None:
            valid[(name, id_)] = (ts, lo, hi)
    by = defaultdict(list)
    for (name, id_), (ts, lo, hi) in valid.items():
        by[name].append((ts, id_, lo, hi))
    want = {}
    for name, items in by.items():
        items.sort()
        for j, (ts, id_, lo, hi) in enumerate(items):
            want[(name, id_)] = (ts, items[j + 1][0] if j + 1 < len(items) else None, lo, hi)
    got = {(r.name, r.update_id): (r.valid_from, r.valid_to, r.lower, r.upper)
           for r in metrics.threshold_bound_history_query(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        g = got[k]
        assert g[:2] == v[:2] and same(g[2], v[2]) and same(g[3], v[3])


def test_events_with_bounds_keep_nan(spark, base):
    ups = defaultdict(list)
    for p, o, id_, name, ts, lo, hi in _updates(base):
        if lo is not None and hi is not None:
            ups[name].append((ts, id_, lo, hi))
    got = {(r.partition, r.offset): (r.lower, r.upper) for r in monitor.events_with_latest_bounds_query(spark, base).collect()}
    evs = events(base)
    assert len(got) == len(evs)
    for e in evs:
        c = [u for u in ups.get(e["name"], []) if u[0] <= e["ts"]]
        lo, hi = max(c)[2:] if c else (None, None)
        g = got[(e["partition"], e["offset"])]
        assert same(g[0], lo) and same(g[1], hi)


def test_approximate_queries_within_tolerance(spark, base):
    evs = events(base)
    groups = defaultdict(list)
    names = defaultdict(set)
    counts = Counter()
    for e in evs:
        if finite(e["value"]):
            groups[(e["name"], hour_start(e["ts"]))].append(e["value"])
        b = e["broker"].astimezone(timezone.utc).replace(tzinfo=None, minute=0, second=0, microsecond=0)
        names[b].add(e["name"])
        counts[b] += 1
    got = {(r.name, r.window_start): r for r in metrics.approx_metric_quantiles_query(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        r = got[k]
        assert r.n == n
        e_ = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = math.ceil(q * n)
            lo, hi = s[max(1, rank - e_) - 1], s[min(n, rank + e_) - 1]
            assert lo <= v <= hi
    got = {r.window_start: (r.events, r.distinct_names) for r in metrics.approx_distinct_names_hourly_query(spark, base).collect()}
    assert set(got) == set(names)
    for k, ns in names.items():
        assert got[k][0] == counts[k]
        assert abs(got[k][1] - len(ns)) <= max(2, 0.05 * len(ns))


def test_top_words(spark, base):
    import pyarrow.parquet as pq
    c = Counter()
    for r in pq.read_table(f"{base}/text_lines.parquet").to_pylist():
        v = r["value"]
        if v == "":
            c[""] += 1
        elif v.rstrip(" ") != "":
            c.update(v.rstrip(" ").split(" "))
    total = sum(c.values())
    top = c.most_common()
    c20 = top[min(19, len(top) - 1)][1]
    got = {r.word: r.n for r in text.approx_top_words_query(spark, base).collect()}
    assert len(got) == min(20, len(c))
    for w, n in got.items():
        assert abs(n - c[w]) <= 0.001 * total and c[w] >= c20 - 0.002 * total
    for w, n in c.items():
        if n > c20 + 0.002 * total:
            assert w in got


def test_replayed_monitor(spark, base):
    ups = defaultdict(list)
    for p, o, id_, name, ts, lo, hi in _updates(base):
        if lo is not None and hi is not None:
            ups[name].append((ts, id_, lo, hi))
    rows = {(r.file, r.line_no): r for r in replay.timed_metric_replay_query(spark, base).collect()}
    got = {(r.file, r.line_no): r for r in replay.replayed_metric_monitor_query(spark, base).collect()}
    assert set(got) == set(rows)
    for k, e in rows.items():
        c = [u for u in ups.get(e.name, []) if u[0] <= e.timestamp]
        lo, hi = max(c)[2:] if c else (None, None)
        v = parse_number(e.value)
        st = None
        if v is not None and lo is not None and not math.isnan(v):
            if not math.isnan(lo) and v <= lo:
                st = "BELOW_THRESHOLD"
            elif not math.isnan(hi) and v >= hi:
                st = "ABOVE_THRESHOLD"
        g = got[k]
        assert g.status == st and g.event_ts == e.timestamp


def test_learned_baseline_and_agreement(spark, base):
    from tests.test_monitor import expected_monitor
    evs = [e for e in events(base) if finite(e["value"])]
    daily = defaultdict(list)
    for e in evs:
        daily[(e["name"], e["ts"] // 86_400_000)].append(e["value"])
    flags = {}
    for e in evs:
        day = e["ts"] // 86_400_000
        hist = [v for (n, d), vals in daily.items() if n == e["name"] and d < day for v in vals]
        if len(hist) < 30:
            flags[(e["partition"], e["offset"])] = None
            continue
        m = sum(hist) / len(hist)
        spread = math.sqrt(max(0.0, sum(v * v for v in hist) / len(hist) - m * m))
        flags[(e["partition"], e["offset"])] = (abs((e["value"] - m) / spread) > 3) if spread > 0 else e["value"] != m
    got = {(r.partition, r.offset): r.anomalous for r in metrics.learned_metric_baseline_query(spark, base).collect()}
    assert set(got) == set(flags)
    mismatched = [k for k in flags if got[k] != flags[k]]
    assert not mismatched
    mon = expected_monitor(base)
    in_force = {(r.partition, r.offset): r.lower is not None
                for r in monitor.events_with_latest_bounds_query(spark, base).collect()}
    agg = defaultdict(Counter)
    for k, b in got.items():
        eid, name, ts, v, lo, hi, st = mon[k]
        if b is None or v is None or not math.isfinite(v) or not in_force[k]:
            continue
        a = agg[name]
        a["events"] += 1
        a["t"] += st is not None
        a["b"] += b
        a["both"] += (st is not None) and b
    rows = {r.name: r for r in metrics.baseline_threshold_agreement_query(spark, base).collect()}
    assert set(rows) == set(agg)
    for n, a in agg.items():
        r = rows[n]
        assert (r.events, r.threshold_breaches, r.baseline_anomalies, r.both) == (a["events"], a["t"], a["b"], a["both"])
