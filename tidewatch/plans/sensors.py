"""Temperature readings: hot readings, per-minute hot counts, bursts, activity
sessions and the latest reading per device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.windows import windowed_hits
from tidewatch.operators.sessions import session_starts
from tidewatch.sources import tables

READINGS = "sensor_readings"
HOT_ABOVE = 60.0


def is_hot(temp: Column, above: float = HOT_ABOVE) -> Column:
    """Strictly above the limit; NaN is never hot (Spark orders NaN above every number)."""
    return ~F.isnan(temp) & (temp > F.lit(above))


def readings(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, READINGS)


def hot_readings_query(spark: SparkSession, base: str) -> DataFrame:
    """Every reading strictly above 60 degrees, unchanged (a filter: no shuffle)."""
    return readings(spark, base).filter(is_hot(F.col("temp"))).select("device_id", "temp", "timestamp")


def device_minute_hot_counts_query(spark: SparkSession, base: str) -> DataFrame:
    """Per device and minute: number of hot readings and the time of the first."""
    return windowed_hits(readings(spark, base), "device_id", is_hot(F.col("temp")), "timestamp", "1 minute")


def hot_sensor_monitor_query(spark: SparkSession, base: str, more_than: int = 4) -> DataFrame:
    """Devices with more than four hot readings in a one-minute window."""
    return device_minute_hot_counts_query(spark, base).filter(F.col("n") > more_than)


def run_hot_sensor_monitor(spark: SparkSession, base: str, hot_out: str, bursts_out: str) -> None:
    """Write the hot readings as a side output and the bursts as the main output."""
    hot_readings_query(spark, base).write.mode("overwrite").parquet(hot_out)
    hot_sensor_monitor_query(spark, base).write.mode("overwrite").parquet(bursts_out)


def device_reading_sessions_query(spark: SparkSession, base: str, gap_ms: int = 5_000) -> DataFrame:
    """Each device's readings grouped into sessions separated by more than five quiet seconds."""
    s = session_starts(readings(spark, base), ["device_id"], "timestamp", gap_ms)
    hot = is_hot(F.col("temp"))
    return (s.groupBy("device_id", "session_start")
            .agg(F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("n"),
                 F.count_if(hot).alias("hot"),
                 F.max(F.when(~F.isnan("temp"), F.col("temp"))).alias("max_temp"))
            .select("device_id", "session_start", (F.col("_last") + gap_ms).alias("session_end"),
                    "n", "hot", "max_temp"))


def _reading_rank(temp: Column) -> Column:
    """Order key for 'latest reading': NaN below every number."""
    return F.struct(F.when(F.isnan(temp), 0).otherwise(1), temp)


def merge_latest_readings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw readings into (device_id, temp, timestamp, readings)."""
    part = (batch.groupBy("device_id")
            .agg(F.max_by(F.struct("temp", "timestamp"), F.struct(F.col("timestamp"), _reading_rank(F.col("temp"))))
                 .alias("r"), F.count(F.lit(1)).alias("readings"))
            .select("device_id", "r.temp", "r.timestamp", "readings"))
    rows = part if stored is None else stored.unionByName(part)
    return (rows.groupBy("device_id")
            .agg(F.max_by(F.struct("temp", "timestamp"), F.struct(F.col("timestamp"), _reading_rank(F.col("temp"))))
                 .alias("r"), F.sum("readings").alias("readings"))
            .select("device_id", "r.temp", "r.timestamp", "readings"))


def device_latest_reading_query(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading and reading count per device, in one keyed aggregation;
    later increments go through :func:`merge_latest_readings` with the stored table."""
    return merge_latest_readings(None, readings(spark, base))


# Expected results in DuckDB SQL (used by the tests).  DuckDB does not treat every
# NaN bit pattern read from Parquet as NaN, so NaN is recognised by its text form.
HOT_READINGS_SQL = """
SELECT device_id, temp, "timestamp" FROM sensor_readings WHERE CAST(temp AS VARCHAR) NOT ILIKE '%nan%' AND temp > 60
"""

DEVICE_MINUTE_HOT_COUNTS_SQL = """
SELECT device_id,
       make_timestamp(("timestamp" // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(("timestamp" // 60000 + 1) * 60000 * 1000) AS window_end,
       min("timestamp") AS first_ts, count(*) AS n
FROM sensor_readings WHERE CAST(temp AS VARCHAR) NOT ILIKE '%nan%' AND temp > 60
GROUP BY device_id, "timestamp" // 60000
"""

HOT_SENSOR_MONITOR_SQL = f"SELECT * FROM ({DEVICE_MINUTE_HOT_COUNTS_SQL}) WHERE n > 4"

DEVICE_READING_SESSIONS_SQL = """
WITH o AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp") AS prev FROM sensor_readings),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR "timestamp" - prev > 5000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT device_id, min("timestamp") AS session_start, max("timestamp") + 5000 AS session_end,
       count(*) AS n, count(*) FILTER (WHERE CAST(temp AS VARCHAR) NOT ILIKE '%nan%' AND temp > 60) AS hot,
       max(temp) FILTER (WHERE CAST(temp AS VARCHAR) NOT ILIKE '%nan%') AS max_temp
FROM s GROUP BY device_id, sid
"""

DEVICE_LATEST_READING_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id
                               ORDER BY "timestamp" DESC, CASE WHEN CAST(temp AS VARCHAR) ILIKE '%nan%' THEN 0 ELSE 1 END DESC, temp DESC) AS rn,
         count(*) OVER (PARTITION BY device_id) AS readings
  FROM sensor_readings)
SELECT device_id, temp, "timestamp", readings FROM r WHERE rn = 1
"""
