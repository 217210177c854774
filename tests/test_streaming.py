"""Continuous jobs: fed file by file with a restart in between, their merged
output must equal the batch result."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.plans import sensors, text
from tidewatch.operators import thresholds as th
from tidewatch.sources import topics
from tidewatch.streaming import clock, jobs, monitor
from tidewatch.streaming.engine import drain, file_stream
from tests.conftest import sf_dir
from tests.envelopes import decode, load_messages, parse_number
from tests.oracle import normalized

DRAIN = {"availableNow": True}


def land(spark, scratch, table, order_col, parts=3, reverse=True):
    """Cut a table into ``parts`` files by ranges of ``order_col``; returns the
    file folders in landing order (latest range first when ``reverse``)."""
    df = spark.read.parquet(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    cut = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).persist()
    folders = []
    for i in range(1, parts + 1):
        path = os.path.join(scratch, "staged", f"part-{i}")
        cut.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    cut.unpersist()
    return (list(reversed(folders)) if reverse else folders), df.schema


def feed(spark, scratch, folders, schema, run):
    """Land files one run at a time into the source folder, restarting the job each time."""
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for i, folder in enumerate(folders):
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(source, f"{i}-{f}"))
        started = run(file_stream(spark, source, schema, max_files_per_trigger=1))
        for query in started if isinstance(started, list) else [started]:
            drain(query)


def test_word_count_stream(spark, scratch):
    folders, schema = land(spark, scratch, "text_lines", "ts")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    feed(spark, scratch, folders, schema, lambda s: jobs.word_count_job(s, out, ck, DRAIN))
    got = normalized(tuple(r) for r in jobs.word_count_result(spark, out).collect())
    want = normalized(tuple(r) for r in text.windowed_word_count_query(spark, sf_dir("sf0.01")).collect())
    assert got == want


@pytest.mark.parametrize("delay", ["36500 days", "1 minute"])
def test_sensor_bursts_stream(spark, scratch, delay):
    folders, schema = land(spark, scratch, "sensor_readings", "timestamp", reverse=False)
    out, hot, ck = (os.path.join(scratch, x) for x in ("bursts", "hot", "ck"))
    last = closing(spark, scratch, schema, timestamp=F.unix_millis(F.lit(clock.END_OF_TIME).cast("timestamp")))
    feed(spark, scratch, shuffled(folders) + [last], schema, lambda s: jobs.sensor_bursts_job(s, out, hot, ck, DRAIN, delay))
    base = sf_dir("sf0.01")
    assert (normalized(tuple(r) for r in spark.read.parquet(hot).collect())
            == normalized(tuple(r) for r in sensors.hot_readings_query(spark, base).collect()))
    found = {(r.device_id, r.window_start): tuple(r) for r in spark.read.parquet(out).collect()}
    assert len(found) == spark.read.parquet(out).count()
    late = {(r.device_id, r.window_start): tuple(r) for r in jobs.late_bursts(spark, out, hot).collect()}
    assert bool(late) == (delay == "1 minute")
    want = [tuple(r) for r in sensors.hot_sensor_monitor_query(spark, base).collect()]
    assert normalized((found | late).values()) == normalized(want)


def expected_by_arrival(base):
    rows = load_messages(f"{base}/metric_messages.parquet")
    ups = {}
    for r in rows:
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is None and sid == 12 and r["topic"] == "metric.thresholds":
            lo, hi = parse_number(data.get("LOWER_BOUND")), parse_number(data.get("UPPER_BOUND"))
            if lo is not None and hi is not None:
                ups.setdefault(name, []).append((r["timestamp"], ts, id_, lo, hi))
    out = {}
    for r in rows:
        reason, sid, id_, name, ts, data = r["decoded"]
        if reason is not None or sid != 11 or r["topic"] != "metric.events":
            continue
        cands = [u for u in ups.get(name, []) if u[0] <= r["timestamp"]]
        lo = hi = None
        if cands:
            lo, hi = max(cands, key=lambda u: u[:3])[3:]
        v = parse_number(data.get("VALUE"))
        st = None
        if v is not None and lo is not None and not math.isnan(v):
            if not math.isnan(lo) and v <= lo:
                st = "BELOW_THRESHOLD"
            elif not math.isnan(hi) and v >= hi:
                st = "ABOVE_THRESHOLD"
        out[(r["partition"], r["offset"])] = st
    return out


def shuffled(folders):
    """Three files in an order that is neither theirs nor its reverse."""
    return [folders[1], folders[0], folders[2]]


def closing(spark, scratch, schema, **values):
    """A folder with a made-up last row, which moves the watermark past everything."""
    path = os.path.join(scratch, "staged", "closing")
    clock.close(spark, path, schema, **values)
    return path


@pytest.mark.parametrize("delay", ["0 seconds", "30 days"])
def test_threshold_monitor_stream(spark, scratch, delay):
    folders, schema = land(spark, scratch, "metric_messages", "timestamp", reverse=False)
    ev, al, ck = (os.path.join(scratch, x) for x in ("events", "alerts", "ck"))
    last = closing(spark, scratch, schema, timestamp=F.lit(clock.END_OF_TIME))
    feed(spark, scratch, shuffled(folders) + [last], schema, lambda s: monitor.threshold_monitor_job(s, ev, al, ck, DRAIN, delay))
    want = expected_by_arrival(sf_dir("sf0.01"))
    got = [((r.partition, r.offset), r.status) for r in monitor.threshold_monitor_result(spark, ev).collect()]
    assert len(got) == len(want) and dict(got) == want
    # The last alert published for each event says the same.
    alerts = {}
    for r in sorted(spark.read.parquet(al).collect(), key=lambda r: r.batch):
        _, _, id_, name, ts, data = decode(b"\0\0\0\0\x0b" + bytes(r.value)[5:])
        alerts[id_] = data.get("STATUS")
    ids = {r.id: (r.partition, r.offset) for r in spark.createDataFrame(list(want), "partition int, offset long")
           .select("partition", "offset", th.alert_id("partition", "offset").alias("id")).collect()}
    assert {ids[i]: status for i, status in alerts.items()} == want
    if delay != "0 seconds":  # nothing had to be corrected
        assert spark.read.parquet(al).count() == len(want)


def test_state_of_the_monitor_does_not_grow_by_a_row_per_metric(spark, scratch):
    """Made-up metrics, each with bounds, an update received while its events wait, and three events."""
    n = 700
    name, at = F.concat(F.lit("metric-"), F.col("id").cast("string")), F.col("k") * 10

    def messages(schema_id, topic, times, data):
        rows = spark.range(n).withColumn("k", F.explode(F.array(*map(F.lit, times))))
        body = avro.encode_envelope(schema_id, F.concat_ws("-", "id", "k"), name, at.cast("long"), data)
        return rows.select(F.lit(None).cast("binary").alias("key"), body.alias("value"), F.lit(topic).alias("topic"),
                           F.col("k").cast("int").alias("partition"), F.col("id").alias("offset"),
                           F.timestamp_seconds(at).alias("timestamp"))

    events = messages(avro.EVENT_SCHEMA_ID, topics.EVENT_TOPIC, [1, 3, 5], F.create_map(F.lit(th.VALUE_KEY), F.col("id").cast("string")))
    lower = (F.col("id") + F.when(F.col("k") == 2, -1).otherwise(0)).cast("string")
    bounds = messages(avro.THRESHOLD_SCHEMA_ID, topics.THRESHOLD_TOPIC, [2, 4],
                      F.create_map(F.lit(th.LOWER_KEY), lower, F.lit(th.UPPER_KEY), F.lit("1000")))
    source, ev, al, ck = (os.path.join(scratch, x) for x in ("source", "events", "alerts", "ck"))
    events.unionByName(bounds).write.parquet(source)
    clock.close(spark, source, events.schema, timestamp=F.lit(clock.END_OF_TIME))
    query = monitor.threshold_monitor_job(file_stream(spark, source, events.schema), ev, al, ck, DRAIN)
    drain(query)
    assert 0 < max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) <= monitor.GROUPS
    want = {1: (None, None), 3: (-1, None), 5: (0, "BELOW_THRESHOLD")}
    got = {(r.partition, r.offset): (r.lower_bound, r.status) for r in monitor.threshold_monitor_result(spark, ev).collect()}
    assert got == {(k, i): (None if shift is None else i + shift, status) for i in range(n) for k, (shift, status) in want.items()}
    assert spark.read.parquet(al).count() == 3 * n


def test_files_spread_over_batches_load_as_whole_ones(spark, scratch):
    from tidewatch.plans import replay
    # Cut by line number, so that every file has lines in every batch; the header comes second.
    folders, schema = land(spark, scratch, "metric_csv_lines", "line_no", reverse=False)
    out, topic, q, first, ck = (os.path.join(scratch, x) for x in ("out", "topic", "q", "first", "ck"))
    feed(spark, scratch, shuffled(folders), schema,
         lambda s: jobs.metric_csv_job(s, out, topic, q, first, ck, DRAIN))
    base = sf_dir("sf0.01")
    loaded = spark.read.parquet(out)
    got = sorted((r.file, r.line_no, r.name, sorted(r.data.items())) for r in loaded.collect())
    assert got == sorted((r.file, r.line_no, r.name, sorted(r.data.items()))
                         for r in replay.metric_csv_publish_query(spark, base).collect())
    assert spark.read.parquet(q).count() == replay.metric_csv_rejects_query(spark, base).count()
    published = {decode(bytes(r.value))[2] for r in spark.read.parquet(topic).collect()}
    assert published == {r.id for r in loaded.collect()}


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1]])
def test_sequence_matches_stream(spark, scratch, order):
    from tidewatch.plans import stations
    from tidewatch.streaming import sequences

    # In order of time, and dealt out so that each file has rows between those of the others.
    folders, schema = land(spark, scratch, "station_events", "ts" if order[0] == 0 else F.col("event_id") % 4, parts=4, reverse=False)
    out, found, ck = (os.path.join(scratch, x) for x in ("rows", "found", "ck"))
    last = closing(spark, scratch, schema, ts=F.lit(clock.END_OF_TIME))
    feed(spark, scratch, [folders[i] for i in order] + [last], schema,
         lambda s: sequences.sequence_matches_job(s, out, found, ck, DRAIN, delay="0 seconds"))
    rows = [tuple(r) for r in sequences.sequence_matches_result(spark, found).drop("message").collect()]
    bound = F.col("c_ts") <= F.col("a_ts") + F.expr("INTERVAL 1 HOUR")
    want = {tuple(r) for r in stations.station_sequence_alerts_query(spark, sf_dir("sf0.01")).filter(bound).drop("message").collect()}
    assert set(rows) == want and len(rows) == len(want) > 0


def test_sequence_rows_reach_python_without_their_timestamp(spark):
    from tidewatch.streaming import sequences
    events = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "station_events.parquet"))
    assert sequences.role_rows(events, "1 minute").columns == ["station_id", clock.CLOCK, *sequences.ROW]


def test_sequence_stream_with_odd_rows(spark, scratch):
    """Made-up rows: ids beyond what a double holds, one row twice, and rows without station or time."""
    from tidewatch.streaming import sequences
    big, at = 2**62 + 1, dt.datetime(2025, 3, 3, 12, tzinfo=dt.timezone.utc)
    minute = lambda n: at + dt.timedelta(minutes=n)
    rows = [(big, "s", minute(0), "reading", 90.0, None, "tick"), (big, "s", minute(0), "reading", 90.0, None, "tick"),
            (big + 1, "s", minute(1), "sub", None, 12.0, "tick"), (big + 2, "s", minute(2), None, None, None, "end"),
            (5, None, minute(1), "sub", None, 12.0, "end"), (6, "s", None, "sub", None, 12.0, "end"),
            (7, "t", minute(0), "reading", 90.0, None, None), (8, "t", minute(1), "sub", None, 12.0, None)]
    events = spark.createDataFrame(rows, "event_id long, station_id string, ts timestamp, kind string, humidity double, volume double, name string")
    source, out, found, ck = (os.path.join(scratch, x) for x in ("source", "rows", "found", "ck"))
    events.write.parquet(source)
    for _ in range(2):
        drain(sequences.sequence_matches_job(file_stream(spark, source, events.schema), out, found, ck, DRAIN))
        clock.close(spark, source, events.schema, ts=F.lit(clock.END_OF_TIME))
    got = [(r.station_id, r.a_event_id, r.b_event_id, r.c_event_id) for r in sequences.sequence_matches_result(spark, found).collect()]
    assert got == [("s", big, big + 1, big + 2)]


def _land_by_file(spark, scratch, table):
    df = spark.read.parquet(os.path.join(sf_dir("sf0.01"), f"{table}.parquet"))
    files = sorted(r[0] for r in df.select("file").distinct().collect())
    folders = []
    for i in range(3):
        path = os.path.join(scratch, "staged", f"part-{i}")
        df.filter(F.col("file").isin(files[i::3])).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders, df.schema


def test_arrival_time_word_count_keeps_totals(spark, scratch):
    from tidewatch.streaming import runs
    base = sf_dir("sf0.01")
    got = {r.word: r.n for r in runs.arrival_time_word_count_query(spark, base).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    want = {r.word: r.n for r in text.windowed_word_count_query(spark, base).groupBy("word").agg(F.sum("n").alias("n")).collect()}
    assert got == want
