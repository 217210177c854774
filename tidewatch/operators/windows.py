"""Time columns and windowed aggregates (tumbling windows are epoch-aligned
and half-open; empty windows produce no row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import ms_to_ts
from tidewatch.operators.sessions import session_starts


def with_event_time(df: DataFrame, ms_col: str, out: str = "event_time", delay: str | None = None) -> DataFrame:
    """Event time from an epoch-millisecond column, with a watermark ``delay`` on streams."""
    out_df = df.withColumn(out, ms_to_ts(F.col(ms_col)))
    return out_df.withWatermark(out, delay) if delay and df.isStreaming else out_df


def with_arrival_time(df: DataFrame, out: str = "arrival_time", delay: str | None = None) -> DataFrame:
    """Processing time as the time column (one value per micro-batch)."""
    out_df = df.withColumn(out, F.current_timestamp())
    return out_df.withWatermark(out, delay) if delay and df.isStreaming else out_df


def windowed_mean(df: DataFrame, key: str, value: str, ts: str, size: str = "1 second") -> DataFrame:
    """Tumbling count, sum and mean of ``value`` per key; null and NaN values are skipped."""
    v = F.col(value)
    return (df.filter(v.isNotNull() & ~F.isnan(v))
            .groupBy(key, F.window(ts, size).alias("w"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(value).alias("sum"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "count", "sum", (F.col("sum") / F.col("count")).alias("mean")))


def windowed_hits(df: DataFrame, key: str, cond: Column, ts_ms: str, size: str) -> DataFrame:
    """Per key and tumbling window: rows meeting ``cond`` (n) and the earliest of them (first_ts).

    The condition is applied before the shuffle and partial aggregation keeps
    a hot key cheap.  (On a stream with a watermark, aggregate conditionally
    instead, so that non-matching rows still advance event time.)
    """
    return (df.filter(cond)
            .groupBy(key, F.window(ms_to_ts(F.col(ts_ms)), size).alias("w"))
            .agg(F.min(ts_ms).alias("first_ts"), F.count(F.lit(1)).alias("n"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "first_ts", "n"))


def bursts(df: DataFrame, key: str, cond: Column, ts_ms: str, size: str = "1 minute",
           more_than: int = 4) -> DataFrame:
    """Windows of :func:`windowed_hits` holding more than ``more_than`` matches."""
    return windowed_hits(df, key, cond, ts_ms, size).filter(F.col("n") > more_than)


def session_count(df: DataFrame, key: str, ts_ms: str, gap_ms: int) -> DataFrame:
    """Rows per key per session (consecutive rows at most ``gap_ms`` apart):
    key, session_start, session_end (last + gap, exclusive), n."""
    s = session_starts(df.select(key, ts_ms), [key], ts_ms, gap_ms)
    return (s.groupBy(key, "session_start").agg(F.max(ts_ms).alias("_last"), F.count(F.lit(1)).alias("n"))
            .select(key, ms_to_ts(F.col("session_start")).alias("session_start"),
                    ms_to_ts(F.col("_last") + gap_ms).alias("session_end"), "n"))
