"""Small hand-built cases for the building blocks (all rows made up for the tests)."""

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tidewatch.functions.text import space_tokens
from tidewatch.operators import messages as msg
from tidewatch.operators import thresholds as th
from tidewatch.operators.windows import bursts, session_count, windowed_mean
from tidewatch.sources import files


def test_threshold_rules(spark):
    # (ts, kind, name, value or bounds) in time order; expected status per event.
    events = [(1, "e1", "m", "99", None), (2, "e2", "m", "30", "BELOW_THRESHOLD"), (3, "e3", "m", "45", None),
              (4, "e4", "m", "60", "ABOVE_THRESHOLD"), (5, "e5", "o", "99", None), (6, "e6", "m", "NaN", None),
              (8, "e7", "m", "50", "BELOW_THRESHOLD"), (9, "e8", "m", "", None)]
    updates = [(2, "t1", "m", 30.0, 60.0), (7, "t2", "m", 70.0, 40.0)]
    ev = spark.createDataFrame([(t, i, n, {"VALUE": v}) for t, i, n, v, _ in events],
                               "event_ts long, event_id string, name string, data map<string,string>")
    ev = ev.withColumn("value", th.payload_number(th.VALUE_KEY)).drop("data")
    bounds = spark.createDataFrame(updates, "ts long, id string, name string, lower double, upper double")
    got = {r.event_id: r.status for r in th.judge(th.with_latest_bounds(ev, bounds, bucket_ms=3)).collect()}
    assert got == {i: s for _, i, _, _, s in events}


def test_tokens(spark):
    cases = [("a b a", ["a", "b", "a"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
             ("", [""]), ("   ", []), ("A a,", ["A", "a,"])]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", space_tokens(F.col("line")).alias("t")).collect()}
    assert got == {i: t for i, (_, t) in enumerate(cases)}


def test_bursts_and_means(spark):
    base = 1_700_000_040_000  # a minute boundary
    rows = ([(1, 50.0, base)] + [(1, 61.0, base + s * 1000) for s in range(1, 6)]
            + [(2, 61.0, base + s * 1000) for s in range(1, 5)] + [(2, 60.0, base + 5000)]
            + [(3, 70.0, base + s * 1000) for s in (57, 58, 59, 60, 61)])
    df = spark.createDataFrame(rows, "device_id int, temp double, timestamp long")
    got = [(r.device_id, r.first_ts, r.n) for r in bursts(df, "device_id", F.col("temp") > 60, "timestamp").collect()]
    assert got == [(1, base + 1000, 5)]
    obs = spark.createDataFrame([("v", 2.0, datetime(2024, 1, 1, 0, 0, 0)), ("v", 4.0, datetime(2024, 1, 1, 0, 0, 0, 999000)),
                                 ("v", 9.0, datetime(2024, 1, 1, 0, 0, 1)), ("v", float("nan"), datetime(2024, 1, 1, 0, 0, 1))],
                                "variant string, cev double, ts timestamp")
    got = sorted((r["count"], r["sum"], r["mean"]) for r in windowed_mean(obs, "variant", "cev", "ts").collect())
    assert got == [(1, 9.0, 9.0), (2, 6.0, 3.0)]


def test_session_merge(spark):
    df = spark.createDataFrame([("acme", t * 1000) for t in (0, 5, 11)], "m string, t long")
    got = sorted((r.n, r.session_end.timestamp() - r.session_start.timestamp()) for r in session_count(df, "m", "t", 5000).collect())
    assert got == [(1, 5.0), (2, 10.0)]
    merged = df.unionByName(spark.createDataFrame([("acme", 8000)], "m string, t long"))
    got = [(r.n, r.session_end.timestamp() - r.session_start.timestamp()) for r in session_count(merged, "m", "t", 5000).collect()]
    assert got == [(4, 16.0)]


def test_json_round_trip_and_alerts(spark):
    df = spark.createDataFrame([(1, "café", None), (2, None, 2.5)], "a int, b string, c double")
    m = msg.to_json_messages(df)
    back = msg.from_json_messages(m, "a int, b string, c double").collect()
    assert [tuple(r) for r in back] == [(1, "café", None), (2, None, 2.5)]
    assert '"c":null' in bytes(m.first().value).decode()
    judged = spark.createDataFrame([(0, 1, "m", 10, "ABOVE_THRESHOLD"), (0, 2, "m", 11, None)],
                                   "partition int, offset long, name string, event_ts long, status string")
    alerts = {r.timestamp: r.data for r in th.to_alerts(judged).collect()}
    assert alerts == {10: {"STATUS": "ABOVE_THRESHOLD"}, 11: {}}
    assert th.to_alerts(judged, breaches_only=True).count() == 1


def test_read_csv_without_quoting(spark, scratch):
    path = f"{scratch}/cars.csv"
    with open(path, "w") as f:
        f.write("manufacturer,model,price\nAcme,\"Swift,16.9\n")
    rows = files.read_csv(spark, path, "manufacturer string, model string, price double", quote=None).collect()
    assert [tuple(r) for r in rows] == [("Acme", '"Swift', 16.9)]
    assert not math.isnan(rows[0].price)


def test_text_lines_stream_to_parquet(spark, scratch):
    import os
    src = os.path.join(scratch, "lines")
    os.makedirs(src)
    # Two made-up text files.
    for i, body in enumerate(["a b a\n\nA a,\n", " a\na  b\n"]):
        with open(os.path.join(src, f"f{i}.txt"), "w") as f:
            f.write(body)
    assert sorted(r.value for r in files.read_lines(spark, src).collect()) == sorted(["a b a", "", "A a,", " a", "a  b"])
    stream = files.read_lines(spark, src, stream=True, max_files_per_trigger=1)
    words = stream.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = files.write_results(words, "parquet", out, ck, {"availableNow": True})
    q.awaitTermination()
    got = Counter(r.word for r in spark.read.parquet(out).collect())
    assert got == Counter(["a", "b", "a", "", "A", "a,", "", "a", "a", "", "b"])
