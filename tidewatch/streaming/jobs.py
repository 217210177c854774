"""The continuous jobs: windowed counts and averages, hot-sensor bursts, file
ingest (telemetry, metric CSV, vehicle sessions) and the threshold monitor.

Each job has a ``*_job`` function that starts the stream and a ``*_result``
function that merges the partial results written so far into the job's
output table.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import fields as fl
from tidewatch.functions.text import space_tokens
from tidewatch.operators.patterns import match_rows
from tidewatch.operators.windows import bursts, with_event_time
from tidewatch.operators.sessions import merge_intervals, session_starts
from tidewatch.plans import ingest, replay
from tidewatch.plans.sensors import is_hot
from tidewatch.sources import topics
from tidewatch.sources.files import write_results
from tidewatch.sources.tables import spread
from tidewatch.streaming.engine import read_batches, start, with_first_lines, write_batch

# ------------------------------------------------------------ word counts

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("window_start", T.TimestampType()),
                            T.StructField("window_end", T.TimestampType()), T.StructField("n", T.LongType())])


def _word_counts(lines: DataFrame, ts: F.Column, size: str) -> DataFrame:
    tokens = lines.select(ts.alias("_t"), F.explode(space_tokens(F.col("value"))).alias("word"))
    return (tokens.groupBy("word", F.window("_t", size).alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def word_count_job(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                   size: str = "5 seconds", arrival_time: bool = False) -> StreamingQuery:
    """Count words per tumbling window of event time (``ts``), or of arrival
    (processing) time when ``arrival_time`` is set."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = F.current_timestamp() if arrival_time else F.col("ts")
        write_batch(_word_counts(spread(batch), ts, size), out, batch_id)
    return start(lines, handle, checkpoint, trigger or {"processingTime": "5 seconds"})


def word_count_result(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, out, WORD_COUNTS).groupBy("word", "window_start", "window_end")
            .agg(F.sum("n").alias("n")))


# ------------------------------------------------------------ variant averages

VARIANT_PARTS = T.StructType([T.StructField("variant", T.StringType()),
                              T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("count", T.LongType()), T.StructField("sum", T.DoubleType())])


def variant_average_job(obs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        usable = batch.filter(F.col("cev").isNotNull() & ~F.isnan("cev"))
        part = (usable.groupBy("variant", F.window("ts", "1 second").alias("w"))
                .agg(F.count(F.lit(1)).alias("count"), F.sum("cev").alias("sum"))
                .select("variant", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "count", "sum"))
        write_batch(part, out, batch_id)
    return start(obs, handle, checkpoint, trigger)


def variant_average_result(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, out, VARIANT_PARTS).groupBy("variant", "window_start", "window_end")
            .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
            .withColumn("mean", F.col("sum") / F.col("count")))


# ------------------------------------------------------------ hot-sensor bursts

def hot_bursts(readings: DataFrame, delay: str, size: str = "1 minute", more_than: int = 4) -> DataFrame:
    """Windows with more than ``more_than`` hot readings of a device, each given out once, when it closes.

    A window closes when the latest reading is ``delay`` past its end; then its state is dropped, and
    readings that come later still are not counted here (see :func:`late_bursts`).  Hot readings are
    counted inside the aggregation rather than filtered first, so that cool ones advance time as well.
    """
    hot = is_hot(F.col("temp"))
    return (with_event_time(readings, "timestamp", delay=delay)
            .groupBy("device_id", F.window("event_time", size).alias("w"))
            .agg(F.min(F.when(hot, F.col("timestamp"))).alias("first_ts"), F.count_if(hot).alias("n"))
            .filter(F.col("n") > more_than)
            .select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "first_ts", "n"))


def sensor_bursts_job(readings: DataFrame, bursts_out: str, hot_out: str, checkpoint: str, trigger: dict | None = None,
                      delay: str = "1 hour") -> list[StreamingQuery]:
    """Append hot readings unchanged as they arrive, and every burst once with its final count.

    The two are queries of their own: a hot reading need not wait for its window.
    """
    hot = match_rows(readings, is_hot(F.col("temp")))
    return [write_results(hot, "parquet", hot_out, f"{checkpoint}/hot", trigger),
            write_results(hot_bursts(readings, delay), "parquet", bursts_out, f"{checkpoint}/bursts", trigger)]


def late_bursts(spark: SparkSession, bursts_out: str, hot_out: str, more_than: int = 4) -> DataFrame:
    """Bursts that readings later than the job's ``delay`` have made or changed, with their right counts.

    The stored hot readings hold the late ones too, so this is a recount of them.  Run it from time to
    time and replace the bursts of the same device and window.
    """
    right = bursts(spark.read.parquet(hot_out), "device_id", F.lit(True), "timestamp", more_than=more_than)
    return right.join(spark.read.parquet(bursts_out), right.columns, "left_anti")


# ------------------------------------------------------------ file ingest

def telemetry_ingest_job(lines: DataFrame, out: str, topic_out: str, quarantine: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse sampler lines per batch: typed rows (with errors) to ``out``,
    JSON messages of accepted rows to the telemetry topic folder, rejected
    lines to ``quarantine``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_process_samples(spread(batch)).persist()
        try:
            write_batch(parsed, out, batch_id)
            ok = fl.rows_where(parsed, F.col("error").isNull())
            rows = topics.as_topic_rows(ingest.sample_messages(ok), topics.TELEMETRY_TOPIC, value="message")
            write_batch(topics.with_positions(rows, batch_id), topic_out, batch_id)
            write_batch(fl.rows_where(parsed, F.col("error").isNotNull()).select("file", "line_no", "error"),
                        quarantine, batch_id)
        finally:
            parsed.unpersist()
    return start(lines, handle, checkpoint, trigger or {"processingTime": "5 seconds"})


def metric_csv_job(lines: DataFrame, out: str, topic_out: str, quarantine: str, first_lines: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Load headed metric CSV files as they land: envelopes to ``out``, framed
    Avro events keyed by name to the event topic folder, rejects to ``quarantine``.
    ``first_lines`` keeps each file's first line, as a file may be spread over batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = with_first_lines(batch, first_lines, batch_id, replay.without_return(F.col("value")) != "")
        classified = replay.classify_csv_lines(spread(lines)).persist()
        try:
            # One load time for both outputs, as the ids depend on it.
            env = replay.csv_envelopes(classified, F.lit(time.time_ns() // 1_000_000))
            write_batch(env, out, batch_id)
            msgs = topics.as_topic_rows(replay.event_messages(env), topics.EVENT_TOPIC, key="key")
            write_batch(topics.with_positions(msgs, batch_id), topic_out, batch_id)
            write_batch(fl.rows_where(classified, F.col("role") == "rejected").select("file", "line_no", "value"),
                        quarantine, batch_id)
        finally:
            classified.unpersist()
    return start(lines, handle, checkpoint, trigger)


SESSION_PARTS = T.StructType([T.StructField("manufacturer", T.StringType()), T.StructField("start", T.LongType()),
                              T.StructField("last", T.LongType()), T.StructField("n", T.LongType())])


def vehicle_sessions_job(lines: DataFrame, out: str, quarantine: str, first_lines: str, checkpoint: str,
                         gap_seconds: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Per batch, parse vehicle-sales files and keep per-manufacturer session
    fragments (first and last arrival, rows); fragments of different batches
    are merged when the result is read.

    ``first_lines`` keeps each file's first line, as a file may be spread over
    batches.  Lines equal to the first line are skipped, so a file's header
    should arrive no later than its data."""
    gap = gap_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = with_first_lines(batch, first_lines, batch_id, F.lit(True))
        parsed = ingest.parse_vehicle_sales(spread(lines)).persist()
        try:
            write_batch(fl.rows_where(parsed, F.col("error").isNotNull()).select("file", "line_no", "error"),
                        quarantine, batch_id)
            ok = fl.rows_where(parsed, F.col("error").isNull()).select(
                "manufacturer", F.unix_micros("arrived").alias("_t"))
            frags = (session_starts(ok, ["manufacturer"], "_t", gap)
                     .groupBy("manufacturer", F.col("session_start").alias("start"))
                     .agg(F.max("_t").alias("last"), F.count(F.lit(1)).alias("n")))
            write_batch(frags, out, batch_id)
        finally:
            parsed.unpersist()
    return start(lines, handle, checkpoint, trigger)


def vehicle_sessions_result(spark: SparkSession, out: str, gap_seconds: int = 5) -> DataFrame:
    """Merge fragments: a fragment starting within the gap of an earlier one's end joins it."""
    gap = gap_seconds * 1_000_000
    frags = merge_intervals(read_batches(spark, out, SESSION_PARTS), ["manufacturer"], "start", "last", gap)
    return (frags.groupBy("manufacturer", "session_start")
            .agg(F.max("last").alias("_l"), F.sum("n").alias("n"))
            .select("manufacturer", F.timestamp_micros("session_start").alias("session_start"),
                    F.timestamp_micros(F.col("_l") + gap).alias("session_end"), "n"))
