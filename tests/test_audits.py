"""Audits of the metric log checked against plain-Python versions of each rule."""

import math
from collections import Counter, defaultdict

import pytest

from tidewatch.operators.running import running
from tidewatch.plans import audits
from tests.conftest import sf_dir
from tests.envelopes import load_messages, parse_number
from tests.test_metrics import close, events, finite, hour_start
from tests.test_monitor import expected_monitor

DAY = 86_400_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    base = sf_dir(request.param)
    return base, events(base)


def bounds_by_name(base):
    found = defaultdict(list)
    for r in load_messages(f"{base}/metric_messages.parquet"):
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 12 and r["topic"] == "metric.thresholds":
            lo, hi = parse_number(data.get("LOWER_BOUND")), parse_number(data.get("UPPER_BOUND"))
            if lo is not None and hi is not None:
                found[name].append((ts, id_, lo, hi))
    return found


def daily(evs):
    found = defaultdict(list)
    for e in evs:
        if finite(e["value"]):
            found[e["name"], e["ts"] // DAY].append(e["value"])
    return found


def day_number(date):
    return date.toordinal() - 719163


def test_blind_spots(spark, case):
    base, evs = case
    updates, want = bounds_by_name(base), defaultdict(Counter)
    for e in evs:
        known = [u for u in updates[e["name"]] if u[0] <= e["ts"]]
        _, _, lo, hi = max(known, key=lambda u: u[:2]) if known else (None,) * 4
        if not known:
            reason = "no_bounds"
        elif e["value"] is None or math.isnan(e["value"]):
            reason = "no_value"
        elif math.isnan(lo) or math.isnan(hi):
            reason = "nan_bound"
        else:
            reason = "inverted" if lo >= hi else "sound"
        want[e["name"]].update([reason, "events"])
    got = {r.name: Counter({k: v for k, v in r.asDict().items() if k != "name" and v})
           for r in audits.monitor_blind_spots_query(spark, base).collect()}
    assert got == dict(want)


def test_silences(spark, case):
    base, evs = case
    times = defaultdict(set)
    for e in evs:
        times[e["name"]].add(e["ts"])
    newest, want = max(e["ts"] for e in evs), set()
    for name, ts in times.items():
        ts = sorted(ts)
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        if len(gaps) >= 10:
            usual = sorted(gaps)[math.ceil(len(gaps) / 2) - 1]
            want |= {(name, a, b, b - a, usual) for a, b in zip(ts, ts[1:]) if b - a > 10 * usual}
            if newest - ts[-1] > 10 * usual:
                want.add((name, ts[-1], None, newest - ts[-1], usual))
    rows = [tuple(r) for r in audits.metric_silences_query(spark, base).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_event_disorder(spark, case):
    base, evs = case
    delays, newest = defaultdict(list), {}
    for e in sorted(evs, key=lambda e: (e["partition"], e["offset"])):
        newest[e["partition"]] = max(newest.get(e["partition"], e["ts"]), e["ts"])
        delays[e["partition"]].append(newest[e["partition"]] - e["ts"])
    want = set()
    for p, ds in delays.items():
        ds.sort()
        n = len(ds)
        want.add((p, n, sum(d > 0 for d in ds), ds[-(-99 * n // 100) - 1], ds[-(-999 * n // 1000) - 1], ds[-1]))
    assert {tuple(r) for r in audits.event_disorder_by_partition_query(spark, base).collect()} == want


def test_update_lag(spark, case):
    base, evs = case
    derived = {(name, day + 1) for (name, day), values in daily(evs).items() if len(values) >= 10}
    updates = defaultdict(set)
    for name, found in bounds_by_name(base).items():
        updates[name] |= {(u[0], 0) for u in found}
    for name, day in derived:
        updates[name].add((day * DAY, 1))
    first = {}
    for e in evs:
        known = [u for u in updates[e["name"]] if u[0] <= e["ts"]]
        if known and max(known)[1]:
            key = e["name"], max(known)[0] // DAY
            first[key] = min(first.get(key, e["ts"]), e["ts"])
    want = {(n, d, d * DAY, first.get((n, d)), first[n, d] - d * DAY if (n, d) in first else None) for n, d in derived}
    got = {(r.name, day_number(r.day), r.valid_from, r.first_event_ts, r.lag_ms)
           for r in audits.threshold_update_lag_query(spark, base).collect()}
    assert got == want


def test_band_violations(spark, case):
    base, evs = case
    values, hours = daily(evs), defaultdict(list)
    for _, name, ts, value, _, _, status in expected_monitor(base).values():
        hours[name, hour_start(ts)].append((ts // DAY, value, status))
    got = {(r.name, r.window_start): r for r in audits.metric_band_violations_hourly_query(spark, base).collect()}
    assert set(got) == set(hours)
    for key, rows in hours.items():
        r = got[key]
        assert (r.events, r.breaches) == (len(rows), sum(s is not None for _, _, s in rows))
        past = [v for (n, d), vs in values.items() if n == key[0] and d < rows[0][0] for v in vs]
        if len(past) < 10:
            assert r.band_lower is r.band_upper is r.outside is None
            continue
        mean = math.fsum(past) / len(past)
        spread = math.sqrt(math.fsum((v - mean) ** 2 for v in past) / len(past))
        if min(past) < max(past):
            assert close(r.band_lower, mean - 3 * spread) and close(r.band_upper, mean + 3 * spread)
        else:
            assert r.band_lower == r.band_upper == past[0]
        assert r.outside == sum(v is not None and not r.band_lower <= v <= r.band_upper for _, v, _ in rows)


def test_distribution_shift(spark, case):
    base, evs = case
    values = daily(evs)
    got = {(r.name, day_number(r.day)): r for r in audits.metric_distribution_shift_query(spark, base).collect()}
    assert set(got) == set(values)
    for (name, day), now in values.items():
        before, r = values.get((name, day - 1), []), got[name, day]
        assert (r.n, r.previous_n) == (len(now), len(before))
        want = max(abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in before) / len(before))
                   for x in now + before) if before else None
        assert close(r.distance, want)


@pytest.mark.parametrize("combine", ["sum", "max"])
def test_running_spans_partitions(spark, combine):
    rows = [(k, i, (i * 7919) % 101 - 50) for k in ("a", "b") for i in range(400 if k == "a" else 3)]
    fold = {"sum": sum, "max": max}[combine]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running(spark.createDataFrame(rows, "k string, i int, x long"), ["k"], ["i"], ["x"], combine).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in got} == {(k, i, fold(x for q, j, x in rows if q == k and j <= i)) for k, i, _ in rows}
