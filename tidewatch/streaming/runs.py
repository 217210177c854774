"""Drain-and-return runs of the continuous jobs over stored tables.

Each function streams a table (as a file source over the table's files) with
an ``availableNow`` trigger into fresh folders under the checkpoint root, waits
until everything available has been processed, and returns the job's merged
output.  The same job functions run continuously with a processing-time
trigger over a folder that keeps receiving files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import scratch_path
from tidewatch.sources import tables
from tidewatch.streaming import jobs, monitor, sequences
from tidewatch.streaming.clock import END_OF_TIME, closable, close
from tidewatch.streaming.engine import drain, file_stream

DRAIN = {"availableNow": True}


def _source(spark: SparkSession, base: str, table: str) -> DataFrame:
    schema = tables.read_table(spark, base, table).schema
    return file_stream(spark, tables.table_glob(base, table), schema)


def _drain_and_close(spark: SparkSession, base: str, table: str, closing: str, end: Column, ts: str, run) -> None:
    """Run a job over a table's stream, then once more with a last row, at time ``end``, that lets it close what it holds."""
    for is_last in (False, True):
        source = closable(_source(spark, base, table), closing)
        if is_last:
            close(spark, closing, source.schema, **{ts: end})
        started = run(source)
        for query in started if isinstance(started, list) else [started]:
            drain(query)


def word_count_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Five-second word counts computed as a stream over the text lines."""
    root = scratch_path(spark, "word-count-stream")
    drain(jobs.word_count_job(_source(spark, base, "text_lines"), f"{root}/out", f"{root}/checkpoint", DRAIN))
    return jobs.word_count_result(spark, f"{root}/out")


def arrival_time_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over five-second windows of arrival (processing) time."""
    root = scratch_path(spark, "arrival-word-count")
    drain(jobs.word_count_job(_source(spark, base, "text_lines"), f"{root}/out", f"{root}/checkpoint", DRAIN,
                              arrival_time=True))
    return jobs.word_count_result(spark, f"{root}/out")


def variant_average_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Per-variant one-second count, sum and mean computed as a stream."""
    root = scratch_path(spark, "variant-stream")
    drain(jobs.variant_average_job(_source(spark, base, "variant_observations"), f"{root}/out",
                                   f"{root}/checkpoint", DRAIN))
    return jobs.variant_average_result(spark, f"{root}/out")


def sensor_bursts_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Hot-sensor bursts computed as a stream of readings.

    Sensors without a clock report the year 1970, so windows stay open for a century."""
    root = scratch_path(spark, "sensor-stream")
    _drain_and_close(spark, base, "sensor_readings", f"{root}/closing", F.unix_millis(F.lit(END_OF_TIME).cast("timestamp")),
                     "timestamp", lambda readings: jobs.sensor_bursts_job(
                         readings, f"{root}/bursts", f"{root}/hot", f"{root}/checkpoint", DRAIN, delay="36500 days"))
    return spark.read.parquet(f"{root}/bursts")


def telemetry_ingest_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Process-sampler lines ingested as a stream: typed rows or errors."""
    root = scratch_path(spark, "telemetry-stream")
    drain(jobs.telemetry_ingest_job(_source(spark, base, "process_lines"), f"{root}/out", f"{root}/topic",
                                    f"{root}/quarantine", f"{root}/checkpoint", DRAIN))
    return spark.read.parquet(f"{root}/out").drop("batch")


def metric_csv_file_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Metric CSV files loaded as a stream into envelopes."""
    root = scratch_path(spark, "metric-csv-stream")
    drain(jobs.metric_csv_job(_source(spark, base, "metric_csv_lines"), f"{root}/out", f"{root}/topic",
                              f"{root}/quarantine", f"{root}/first-lines", f"{root}/checkpoint", DRAIN))
    return spark.read.parquet(f"{root}/out").drop("batch")


def vehicle_sessions_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Per-manufacturer arrival sessions computed as a stream of vehicle-sales files."""
    root = scratch_path(spark, "vehicle-stream")
    drain(jobs.vehicle_sessions_job(_source(spark, base, "vehicle_sale_lines"), f"{root}/out",
                                    f"{root}/quarantine", f"{root}/first-lines", f"{root}/checkpoint",
                                    trigger=DRAIN))
    return jobs.vehicle_sessions_result(spark, f"{root}/out")


def threshold_monitor_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """The threshold monitor as a stream over both topics, bounds in arrival order."""
    root = scratch_path(spark, "monitor-stream")
    _drain_and_close(spark, base, "metric_messages", f"{root}/closing", F.lit(END_OF_TIME), "timestamp", lambda log: monitor.threshold_monitor_job(
        log, f"{root}/events", f"{root}/alerts", f"{root}/checkpoint", DRAIN))
    return monitor.threshold_monitor_result(spark, f"{root}/events")


def sequence_matches_stream_query(spark: SparkSession, base: str) -> DataFrame:
    """Humid -> large sub -> end sequences within one hour, detected as a stream."""
    root = scratch_path(spark, "sequence-stream")
    _drain_and_close(spark, base, "station_events", f"{root}/closing", F.lit(END_OF_TIME), "ts", lambda events: sequences.sequence_matches_job(
        events, f"{root}/rows", f"{root}/found", f"{root}/checkpoint", DRAIN))
    return sequences.sequence_matches_result(spark, f"{root}/found")
