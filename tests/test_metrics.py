"""Metric-log analytics checked against plain-Python versions of each rule."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from decimal import Decimal
from pyspark.sql import functions as F

from tidewatch.plans import metrics
from tests.conftest import sf_dir
from tests.envelopes import load_messages, parse_number
from tests.test_monitor import expected_monitor

HOUR = 3_600_000


def events(base):
    out = []
    for r in load_messages(f"{base}/metric_messages.parquet"):
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 11 and r["topic"] == "metric.events":
            out.append(dict(partition=r["partition"], offset=r["offset"], id=id_, name=name, ts=ts, data=data,
                            value=parse_number(data.get("VALUE")), broker=r["timestamp"], raw=r["value"]))
    return out


def finite(v):
    return v is not None and math.isfinite(v)


def hour_start(ms):
    return datetime.fromtimestamp((ms // HOUR) * HOUR / 1000, tz=timezone.utc).replace(tzinfo=None)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = sf_dir(request.param)
    return base, events(base)


def test_window_stats(spark, case):
    base, evs = case
    groups = defaultdict(list)
    for e in evs:
        groups[(e["name"], hour_start(e["ts"]))].append(e["value"])
    got = {(r.name, r.window_start): r for r in metrics.metric_value_window_stats_query(spark, base).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        u = [v for v in vals if finite(v)]
        r = got[k]
        assert (r.events, r.usable) == (len(vals), len(u))
        if u:
            assert close(r.sum, sum(u)) and close(r.min, min(u)) and close(r.max, max(u))
        else:
            assert r.sum is None and r.mean is None


def test_quality_and_categorical(spark, case):
    base, evs = case
    want = defaultdict(Counter)
    cat = defaultdict(Counter)
    for e in evs:
        raw = e["data"].get("VALUE")
        v = parse_number(raw)
        if raw is None:
            c = "missing"
        elif raw.strip(" \t\n\r\f\v") == "":
            c = "empty"
        elif v is not None and math.isnan(v):
            c = "nan"
        elif v is not None and math.isinf(v):
            c = "infinite"
        elif v is not None:
            c = "numeric"
        else:
            c = "text"
        want[e["name"]][c] += 1
        s = e["data"].get("STATUS")
        if s in ("hit", "miss"):
            cat[(e["name"], hour_start(e["ts"]))][s] += 1
    got = {r.name: r for r in metrics.metric_value_quality_query(spark, base).collect()}
    assert set(got) == set(want)
    for n, c in want.items():
        r = got[n]
        assert (r.numeric, r.missing, r.empty, r.nan, r.infinite, r.text) == tuple(
            c[k] for k in ("numeric", "missing", "empty", "nan", "infinite", "text"))
        assert r.events == sum(c.values())
    got = {(r.name, r.window_start): (r.hits, r.misses) for r in metrics.categorical_status_ratio_query(spark, base).collect()}
    assert got == {k: (c["hit"], c["miss"]) for k, c in cat.items()}


def _sessions(items, gap):
    """items: sorted timestamps -> list of (start, last, indices)"""
    out = []
    for i, t in enumerate(items):
        if out and t - out[-1][1] <= gap:
            out[-1][1] = t
            out[-1][2].append(i)
        else:
            out.append([t, t, [i]])
    return out


def test_event_sessions(spark, case):
    base, evs = case
    by = defaultdict(list)
    for e in evs:
        by[e["name"]].append(e["ts"])
    want = set()
    for n, ts in by.items():
        for s, last, idx in _sessions(sorted(ts), 5000):
            want.add((n, s, last + 5000, len(idx)))
    got = {(r.name, int(r.session_start.replace(tzinfo=timezone.utc).timestamp() * 1000 + 0.5),
            int(r.session_end.replace(tzinfo=timezone.utc).timestamp() * 1000 + 0.5), r.n)
           for r in metrics.metric_event_sessions_query(spark, base).collect()}
    assert got == want


def test_breach_queries(spark, case):
    base, _ = case
    mon = expected_monitor(base)
    breaches = defaultdict(list)
    for (p, o), (eid, name, ts, v, lo, hi, st) in mon.items():
        if st:
            breaches[name].append((ts, st))
    want = set()
    for n, items in breaches.items():
        items.sort()
        for s, last, idx in _sessions([t for t, _ in items], 300_000):
            sts = [items[i][1] for i in idx]
            want.add((n, s, last, len(idx), sts.count("ABOVE_THRESHOLD"), sts.count("BELOW_THRESHOLD")))
    got = {tuple(r) for r in metrics.breach_incidents_query(spark, base).collect()}
    assert got == want
    minute = defaultdict(list)
    for n, items in breaches.items():
        for t, _ in items:
            minute[(n, t // 60000)].append(t)
    want = {(n, m, min(ts), len(ts)) for (n, m), ts in minute.items() if len(ts) > 4}
    got = {(r.name, int(r.window_start.replace(tzinfo=timezone.utc).timestamp()) // 60, r.first_ts, r.n)
           for r in metrics.breach_bursts_query(spark, base).collect()}
    assert got == want


def test_status_transitions(spark, case):
    base, _ = case
    mon = expected_monitor(base)
    by = defaultdict(list)
    for (p, o), (eid, name, ts, v, lo, hi, st) in mon.items():
        by[name].append((ts, eid, p, o, st or "OK"))
    want = set()
    for n, rows in by.items():
        rows.sort()
        prev = None
        for ts, eid, p, o, st in rows:
            if prev != st:
                want.add((n, p, o, ts, prev, st))
            prev = st
    got = {tuple(r) for r in metrics.alert_status_transitions_query(spark, base).collect()}
    assert got == want


def test_dedupe_late_and_order(spark, case):
    base, evs = case
    groups = defaultdict(list)
    for e in evs:
        groups[e["raw"]].append(e)
    want = set()
    for copies in groups.values():
        f = min(copies, key=lambda e: (e["broker"], e["partition"], e["offset"]))
        want.add((f["partition"], f["offset"], f["id"], f["name"], f["ts"], len(copies)))
    assert {tuple(r) for r in metrics.dedupe_metric_events_query(spark, base).collect()} == want

    want = set()
    for e in evs:
        lag = int(e["broker"].timestamp() * 1000 + 0.5) - e["ts"]
        if lag > 60000:
            want.add((e["partition"], e["offset"], lag))
    got = {(r.partition, r.offset, r.lag_ms) for r in metrics.late_metric_events_query(spark, base).collect()}
    assert got == want

    order = sorted(evs, key=lambda e: (e["ts"], e["id"], e["partition"], e["offset"]))
    want = {(e["partition"], e["offset"]): i + 1 for i, e in enumerate(order)}
    got = {(r.partition, r.offset): r.seq for r in metrics.chronological_metric_events_query(spark, base).collect()}
    assert got == want


def _daily(evs):
    d = defaultdict(list)
    for e in evs:
        if finite(e["value"]):
            d[(e["name"], e["ts"] // 86_400_000)].append(e["value"])
    return d


def test_exact_quantiles(spark, case):
    from tidewatch.operators.quantiles import exact_quantiles
    base, evs = case
    daily = _daily(evs)
    qs = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    got = {(r.name, r.day): (r.n, r.p01, r.p50, r.p99) for r in exact_quantiles(
        metrics._finite_values(spark, base).withColumn("day", F.floor(F.col("event_ts") / 86_400_000)),
        ["name", "day"], "value", qs).collect()}
    want = {}
    for key, vals in daily.items():
        s = sorted(vals)
        want[key] = (len(s),) + tuple(s[max(1, math.ceil(Decimal(str(q)) * len(s))) - 1] for q in qs.values())
    assert got == want


def test_derived_thresholds_and_shift(spark, case):
    base, evs = case
    daily = _daily(evs)
    want = {}
    for (n, day), vals in daily.items():
        if len(vals) >= 10:
            s = sorted(vals)
            want[(n, day + 1)] = (s[math.ceil(0.01 * len(s)) - 1], s[math.ceil(0.99 * len(s)) - 1], len(s))
    got = {}
    for r in metrics.derived_threshold_updates_query(spark, base).collect():
        day = (r.day - datetime(1970, 1, 1).date()).days
        assert r.valid_from == day * 86_400_000
        got[(r.name, day)] = (r.lower, r.upper, r.n)
    assert got == want

    got = {(r.name, (r.day - datetime(1970, 1, 1).date()).days): r for r in metrics.metric_mean_shift_query(spark, base).collect()}
    assert set(got) == set(daily)
    for (n, day), vals in daily.items():
        m = sum(vals) / len(vals)
        r = got[(n, day)]
        assert r.n == len(vals) and close(r.mean, m)
        prev = daily.get((n, day - 1))
        if prev is None or len(prev) < 2:
            assert r.shift is None


@pytest.mark.parametrize("local_limit", [None, 0])
def test_robust_bounds(spark, case, local_limit):
    base, evs = case
    by = defaultdict(list)
    for e in evs:
        if finite(e["value"]):
            by[e["name"]].append(e["value"])
    want = {}
    for n, vals in by.items():
        if len(vals) < 2:
            continue
        kept = list(vals)
        rounds = 0
        while True:
            rounds += 1
            m = sum(kept) / len(kept)
            s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
            nk = [v for v in kept if abs(v - m) <= 3 * s]
            if len(nk) == len(kept) or not nk:
                break
            kept = nk
        want[n] = (rounds, len(kept), m, s)
    if local_limit is None:
        result = metrics.robust_bounds_by_trimming_query(spark, base)
    else:
        from tidewatch.operators.trimming import trimmed_bands
        result = trimmed_bands(metrics._finite_values(spark, base), "name", "value", local_limit=local_limit)
    got = {r.name: r for r in result.collect()}
    assert set(got) == set(want)
    for n, (rounds, kept, m, s) in want.items():
        r = got[n]
        assert (r.rounds, r.kept) == (rounds, kept)
        assert math.isclose(r.mean, m, rel_tol=1e-9) and math.isclose(r.std, s, rel_tol=1e-6, abs_tol=1e-9)


def test_merged_tables(spark, case):
    base, _ = case
    mon = expected_monitor(base)
    got = {(r.partition, r.offset): (r.event_id, r.name, r.event_ts, r.value, r.lower_bound, r.upper_bound, r.status)
           for r in metrics.merge_alerts_table_query(spark, base).collect()}
    assert got == mon

    from tests.envelopes import load_messages
    latest = {}
    for r in load_messages(f"{base}/metric_messages.parquet"):
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 12 and r["topic"] == "metric.thresholds":
            lo, hi = parse_number(data.get("LOWER_BOUND")), parse_number(data.get("UPPER_BOUND"))
            if lo is not None and hi is not None and (name not in latest or (ts, id_) > latest[name][:2]):
                latest[name] = (ts, id_, lo, hi)
    got = {r.name: (r.updated_ts, r.update_id, r.lower, r.upper) for r in metrics.upsert_current_bounds_query(spark, base).collect()}
    assert set(got) == set(latest)
    for n, (ts, id_, lo, hi) in latest.items():
        g = got[n]
        assert g[:2] == (ts, id_)
        assert (g[2] == lo or (math.isnan(g[2]) and math.isnan(lo))) and (g[3] == hi or (math.isnan(g[3]) and math.isnan(hi)))
