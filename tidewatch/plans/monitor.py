"""The threshold monitor and the jobs around it, over the metric topic log.

The topic log (``metric_messages``) holds two topics: metric events (schema 11)
and threshold updates (schema 12), both as registry-framed Avro envelopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.functions.numeric import nan_to_null
from tidewatch.operators import messages as msg
from tidewatch.operators import thresholds as th
from tidewatch.operators.asof import asof_latest
from tidewatch.session import ensure_checkpoint_dir
from tidewatch.sources import tables, topics

LOG_TABLE = "metric_messages"


def topic_log(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, LOG_TABLE, spread_out=True)


def decoded_log(spark: SparkSession, base: str, keep_value: bool = False,
                topic: str | None = None) -> DataFrame:
    return msg.decode_messages(topic_log(spark, base), keep_value=keep_value, topic=topic)


def metric_events(log: DataFrame) -> DataFrame:
    """Decodable metric events of the event topic, with ``value`` parsed from VALUE."""
    decoded = msg.decode_messages(log, topic=topics.EVENT_TOPIC)
    return msg.decodable(decoded, "event").withColumn("value", th.payload_number(th.VALUE_KEY))


def threshold_updates(log: DataFrame) -> DataFrame:
    """Decodable threshold updates of the threshold topic."""
    return msg.decodable(msg.decode_messages(log, topic=topics.THRESHOLD_TOPIC), "threshold")


def judged_events(log: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Every metric event with the bounds in force at its envelope time and its status.

    Columns: partition, offset, event_id, name, event_ts, value, lower, upper,
    status (NaN kept in value and bounds).  The as-of join cuts the time of metrics
    with many events into slices of ``bucket_ms`` or less, so a metric holding a
    large share of all events is spread over many tasks.
    """
    # Decoded events and bounds are written once to the checkpoint folder, as the
    # as-of join reads them more than once and decoding is the costliest step per message.
    ensure_checkpoint_dir(log.sparkSession)
    events = metric_events(log).select("partition", "offset", F.col("id").alias("event_id"),
                                       "name", "event_ts", "value").checkpoint()
    bounds = th.valid_bounds(threshold_updates(log)).checkpoint()
    return th.judge(th.with_latest_bounds(events, bounds, bucket_ms=bucket_ms))


def monitor_rows(judged: DataFrame) -> DataFrame:
    """Judged events in the monitor's output layout; NaN shows as null."""
    return judged.select("partition", "offset", "event_id", "name", "event_ts",
                         nan_to_null(F.col("value")).alias("value"),
                         nan_to_null(F.col("lower")).alias("lower_bound"),
                         nan_to_null(F.col("upper")).alias("upper_bound"), "status")


def alert_messages(judged: DataFrame, random_ids: bool = False, clock_time: bool = False) -> DataFrame:
    """One framed Avro alert (schema 13) per judged event, without key.

    By default the alert carries a stable id derived from the event's position
    and the event's envelope time, so a rerun writes identical alerts;
    ``random_ids`` and ``clock_time`` switch to a random UUID and the current
    time.  Data is {STATUS} for a breach or an empty map.
    """
    aid = F.expr("uuid()") if random_ids else th.alert_id("partition", "offset")
    ats = F.unix_millis(F.current_timestamp()) if clock_time else F.col("event_ts")
    body = avro.encode_envelope(avro.ALERT_SCHEMA_ID, aid, F.col("name"), ats, th.alert_data(F.col("status")))
    return judged.select(F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"),
                         F.lit(None).cast("binary").alias("key"), body.alias("value"))


# ------------------------------------------------------------------ queries

def read_topic_messages_query(spark: SparkSession, base: str, topic: str = topics.EVENT_TOPIC) -> DataFrame:
    """Scan one topic from its earliest offset, every message kept as it is."""
    return (topics.messages_of(topic_log(spark, base), topic)
            .select("key", "value", "partition", "offset", "timestamp"))


def decode_metric_messages_query(spark: SparkSession, base: str) -> DataFrame:
    """Decodable messages of both topics as envelopes."""
    return (msg.decodable(decoded_log(spark, base))
            .select("topic", "partition", "offset", "kind", "id", "name",
                    F.col("event_ts").alias("timestamp"), "data"))


def undecodable_messages_query(spark: SparkSession, base: str) -> DataFrame:
    """Messages that do not decode, with the first reason that applies."""
    return (msg.undecodable(decoded_log(spark, base, keep_value=True))
            .select("topic", "partition", "offset", "value", "reason"))


def threshold_bound_updates_query(spark: SparkSession, base: str) -> DataFrame:
    """Bounds read from every decodable threshold update, with a validity flag."""
    updates = msg.decodable(decoded_log(spark, base), "threshold")
    return th.bound_updates(updates)


def events_with_latest_bounds_query(spark: SparkSession, base: str) -> DataFrame:
    """Every metric event with the bounds in force for its metric at its time."""
    return (judged_events(topic_log(spark, base))
            .select("partition", "offset", "name", "event_ts", "lower", "upper"))


def threshold_monitor_query(spark: SparkSession, base: str) -> DataFrame:
    """The flagship monitor: one judged row per metric event."""
    return monitor_rows(judged_events(topic_log(spark, base)))


def breach_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    """Only the events that break their bounds."""
    return (monitor_rows(judged_events(topic_log(spark, base)))
            .filter(F.col("status").isNotNull())
            .select("partition", "offset", "name", "event_ts", "value", "status"))


def encode_alert_messages_query(spark: SparkSession, base: str) -> DataFrame:
    """One framed Avro alert message per metric event, ready for the alert topic."""
    return alert_messages(judged_events(topic_log(spark, base)))


def corrected_alerts(log: DataFrame) -> DataFrame:
    """Events whose live status differs from their final one.

    A live monitor judges an event by the bounds that had arrived when the broker received it;
    the final status goes by the times that events and updates carry.  Columns: those of a judged
    event, with ``live_status`` and the final ``status``.
    """
    ensure_checkpoint_dir(log.sparkSession)
    events = metric_events(log).select("partition", "offset", F.col("id").alias("event_id"), "name", "event_ts", "value",
                                       F.unix_millis("broker_ts").alias("broker_ms")).checkpoint()
    # Whatever the bounds, an event without a number has no status.
    events = events.filter(nan_to_null(F.col("value")).isNotNull())
    updates = msg.decodable(msg.decode_messages(log, topic=topics.THRESHOLD_TOPIC), "threshold").select(
        "name", F.unix_millis("broker_ts").alias("broker_ms"), F.col("event_ts").alias("ts"), "id",
        th.payload_number(th.LOWER_KEY).alias("lower"), th.payload_number(th.UPPER_KEY).alias("upper"))
    updates = updates.filter("lower IS NOT NULL AND upper IS NOT NULL").checkpoint()
    live = th.judge(asof_latest(events, updates, ["name"], "broker_ms", "broker_ms", ["ts", "id"], ["lower", "upper"]))
    live = live.withColumnRenamed("status", "live_status").drop("lower", "upper")
    final = th.judge(th.with_latest_bounds(live, updates.select("name", "ts", "id", "lower", "upper")))
    return final.filter(~F.col("status").eqNullSafe(F.col("live_status")))


def alert_corrections_query(spark: SparkSession, base: str) -> DataFrame:
    """Alerts that the live monitor got wrong because events or thresholds arrived late."""
    return corrected_alerts(topic_log(spark, base)).select(
        "partition", "offset", "event_id", "name", "event_ts", nan_to_null(F.col("value")).alias("value"), "live_status",
        F.col("status").alias("final_status"))


def run_alert_corrections(spark: SparkSession, log_path: str, alert_topic_path: str) -> None:
    """Publish the right alert for each wrong one, under the id of the alert that it replaces."""
    corrected = corrected_alerts(topics.read_topic(spark, log_path))
    topics.write_topic(alert_messages(corrected), alert_topic_path, topics.ALERT_TOPIC, once=("value",))


def run_threshold_monitor(spark: SparkSession, log_path: str, alert_topic_path: str,
                          quarantine_path: str) -> DataFrame:
    """Batch run of the monitor: quarantine undecodable messages, append one
    framed alert per event to the alert topic and return the judged rows.

    A run over a log that was judged before adds only what is new since then."""
    log = topics.read_topic(spark, log_path)
    damaged = (msg.undecodable(msg.decode_messages(log, keep_value=True))
               .select("topic", "partition", "offset", "value", "reason"))
    tables.append_new(damaged, quarantine_path, ["topic", "partition", "offset"])
    judged = judged_events(log)
    topics.write_topic(alert_messages(judged), alert_topic_path, topics.ALERT_TOPIC, once=("value",))
    return monitor_rows(judged)
