"""Jobs that write their outputs: quarantines, topics and read-back."""

import os

from pyspark.sql import functions as F

from tidewatch.plans import monitor, replay
from tidewatch.sources import tables, topics
from tests.conftest import sf_dir
from tests.envelopes import decode


def test_run_threshold_monitor_writes_alerts_and_quarantine(spark, scratch):
    base = sf_dir("sf0.01")
    alerts, quarantine = os.path.join(scratch, "alerts"), os.path.join(scratch, "quarantine")
    rows = monitor.run_threshold_monitor(spark, tables.table_path(base, "metric_messages"), alerts, quarantine)
    judged = rows.count()
    written = spark.read.parquet(alerts).collect()
    assert len(written) == judged
    assert all(r.key is None and r.topic == "alerts.topic" and bytes(r.value)[:5] == bytes.fromhex("000000000d")
               for r in written)
    assert len({(r.partition, r.offset) for r in written}) == judged and all(r.timestamp for r in written)
    monitor.run_threshold_monitor(spark, tables.table_path(base, "metric_messages"), alerts, quarantine)
    assert spark.read.parquet(alerts).count() == judged
    q = spark.read.parquet(quarantine)
    assert q.count() == monitor.undecodable_messages_query(spark, base).count() > 0


def test_only_a_quote_that_opens_a_field_quotes_it(spark):
    from tidewatch.functions.fields import split_quoted

    cases = {'1,rack 12",5,hit': ["1", 'rack 12"', "5", "hit"], '"a,b",,"say ""x"""': ["a,b", "", 'say "x"'],
             '"a"b,c"': ['"a"b', 'c"'], '"open,x': ['"open', "x"], "": [""], '""': [""], "a,": ["a", ""]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_quoted(F.col("line")).alias("f")).collect()}
    assert got == cases


def test_metric_csv_messages_decode_back(spark):
    base = sf_dir("sf0.01")
    lines = tables.read_table(spark, base, "metric_csv_lines")
    env = replay.csv_envelopes(replay.classify_csv_lines(lines), F.lit(1_741_000_000_000))
    msgs = {(r.file, r.line_no): (bytes(r.key), bytes(r.value)) for r in replay.event_messages(env).collect()}
    for r in env.collect():
        key, value = msgs[(r.file, r.line_no)]
        assert key == r.name.encode("utf-8")
        assert decode(value) == (None, 11, r.id, r.name, r.timestamp, r.data)


def test_chronological_output_reads_back_in_order(spark, scratch):
    import pyarrow.parquet as pq
    from tidewatch.plans import metrics

    out = os.path.join(scratch, "chrono")
    metrics.write_chronological(metrics.chronological_metric_events_query(spark, sf_dir("sf0.01")), out)
    seq = pq.read_table(out).column("seq").to_pylist()
    assert seq == list(range(1, len(seq) + 1))


def test_hot_sensor_monitor_writes_side_output(spark, scratch):
    from tidewatch.plans import sensors

    base = sf_dir("sf0.01")
    hot, bursts = os.path.join(scratch, "hot"), os.path.join(scratch, "bursts")
    sensors.run_hot_sensor_monitor(spark, base, hot, bursts)
    assert spark.read.parquet(hot).count() == sensors.hot_readings_query(spark, base).count()
    assert spark.read.parquet(bursts).count() == sensors.hot_sensor_monitor_query(spark, base).count() > 0


def test_timed_replay_publishes_in_time_order_and_once(spark, scratch):
    base = sf_dir("sf0.01")
    lines = tables.read_table(spark, base, "timed_metric_lines")
    topic, quarantine = os.path.join(scratch, "topic"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        replay.run_timed_replay(spark, lines, topic, quarantine)
    sent = [decode(bytes(r.value)) for r in spark.read.parquet(topic).orderBy("partition", "offset").collect()]
    want = replay.timed_metric_replay_query(spark, base).orderBy("seq").collect()
    assert [(m[2], m[3], m[4]) for m in sent] == [(r.id, r.name, r.timestamp) for r in want]
    assert spark.read.parquet(quarantine).count() == replay.timed_metric_rejects_query(spark, base).count()


def test_lines_that_repeat_those_of_another_file_are_published(spark, scratch):
    line = "a1,cpu,2025-03-03T00:00:00.000,7"
    first = [("one.csv", 1, line), ("one.csv", 2, line), ("one.csv", 3, "a2,cpu,2025-03-03T00:00:01.000,8")]
    later = [("two.csv", 1, line)]
    topic, quarantine = os.path.join(scratch, "topic"), os.path.join(scratch, "quarantine")
    counts = []
    for rows in (first, later, first + later):
        replay.run_timed_replay(spark, spark.createDataFrame(rows, "file string, line_no int, value string"), topic, quarantine)
        counts.append(topics.read_topic(spark, topic, topics.EVENT_TOPIC).count())
    assert counts == [3, 4, 4]


def test_metric_csv_load_can_run_again(spark, scratch):
    base = sf_dir("sf0.01")
    lines = tables.read_table(spark, base, "metric_csv_lines")
    topic, quarantine = os.path.join(scratch, "topic"), os.path.join(scratch, "quarantine")
    for _ in range(2):
        replay.run_metric_csv_load(spark, lines, topic, quarantine, 1_741_000_000_000)
    assert spark.read.parquet(topic).count() == replay.metric_csv_publish_query(spark, base).count()
    assert spark.read.parquet(quarantine).count() == replay.metric_csv_rejects_query(spark, base).count()


def test_derived_thresholds_come_back_as_bounds(spark, scratch):
    from tidewatch.operators import thresholds
    from tidewatch.plans import metrics

    base, topic = sf_dir("sf0.01"), os.path.join(scratch, "topic")
    for _ in range(2):
        metrics.run_threshold_derivation(spark, base, topic)
    bounds = thresholds.valid_bounds(monitor.threshold_updates(topics.read_topic(spark, topic)))
    got = sorted((r["name"], r["lower"], r["upper"]) for r in bounds.collect())
    want = metrics.derived_threshold_updates_query(spark, base).collect()
    assert got == sorted((r["name"], r["lower"], r["upper"]) for r in want) and want


def test_sequence_alerts_are_written_once(spark, scratch):
    from tidewatch.plans import stations

    base, out = sf_dir("sf0.01"), os.path.join(scratch, "alerts")
    for _ in range(2):
        stations.run_station_sequence_alerts(spark, base, out)
    assert spark.read.parquet(out).count() == stations.station_sequence_alerts_query(spark, base).count() > 0
