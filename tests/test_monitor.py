import math

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import monitor
from tests.conftest import sf_dir
from tests.envelopes import load_messages, parse_number


def nn(x):
    return None if x is None or math.isnan(x) else x


def expected_monitor(base):
    rows = load_messages(f"{base}/metric_messages.parquet")
    updates = {}
    for r in rows:
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 12 and r["topic"] == "metric.thresholds":
            lo, hi = parse_number(data.get("LOWER_BOUND")), parse_number(data.get("UPPER_BOUND"))
            if lo is not None and hi is not None:
                updates.setdefault(name, []).append((ts, id_, lo, hi))
    out = {}
    for r in rows:
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is not None or sid != 11 or r["topic"] != "metric.events":
            continue
        cands = [u for u in updates.get(name, []) if u[0] <= ts]
        lo = hi = None
        if cands:
            _, _, lo, hi = max(cands, key=lambda u: (u[0], u[1]))
        v = parse_number(data.get("VALUE"))
        status = None
        if v is not None and lo is not None and not math.isnan(v):
            if not math.isnan(lo) and v <= lo:
                status = "BELOW_THRESHOLD"
            elif not math.isnan(hi) and v >= hi:
                status = "ABOVE_THRESHOLD"
        out[(r["partition"], r["offset"])] = (id_, name, ts, nn(v), nn(lo), nn(hi), status)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threshold_monitor_matches_plain_loop(spark, scale):
    base = sf_dir(scale)
    got = {(r.partition, r.offset): (r.event_id, r.name, r.event_ts, r.value, r.lower_bound, r.upper_bound, r.status)
           for r in monitor.threshold_monitor_query(spark, base).collect()}
    want = expected_monitor(base)
    assert len(got) == len(want)
    assert got == want
    assert any(v[6] == "ABOVE_THRESHOLD" for v in got.values())
    assert any(v[6] == "BELOW_THRESHOLD" for v in got.values())


def test_alert_corrections(spark, scratch):
    from tests.test_streaming import expected_by_arrival

    # Made up for the test: the broker receives threshold updates two days late.
    log = spark.read.parquet(f"{sf_dir('sf0.01')}/metric_messages.parquet")
    late = F.when(F.col("topic") == "metric.thresholds", F.expr("timestamp + INTERVAL 2 DAYS")).otherwise(F.col("timestamp"))
    log.withColumn("timestamp", late).write.parquet(f"{scratch}/metric_messages.parquet")
    live, final = expected_by_arrival(scratch), {k: v[-1] for k, v in expected_monitor(scratch).items()}
    want = {(*k, live[k], final[k]) for k in final if live[k] != final[k]}
    rows = monitor.alert_corrections_query(spark, scratch).collect()
    assert {(r.partition, r.offset, r.live_status, r.final_status) for r in rows} == want and len(rows) == len(want) > 0
    for _ in range(2):  # a rerun adds nothing
        monitor.run_alert_corrections(spark, f"{scratch}/metric_messages.parquet", f"{scratch}/alerts")
    assert spark.read.parquet(f"{scratch}/alerts").count() == len(want)
