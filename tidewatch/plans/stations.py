"""Station event sequences: a humid reading, immediately a large sub event, and
later an end event, per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.patterns import match_alerts, match_sequence
from tidewatch.sources import tables

EVENTS = "station_events"


def is_humid(df_col: str = "humidity", above: float = 80.0) -> Column:
    h = F.col(df_col)
    return ~F.isnan(h) & (h > F.lit(above))


def is_large_sub(kind: Column, volume: Column, at_least: float = 10.0) -> Column:
    return (kind == "sub") & ~F.isnan(volume) & (volume >= F.lit(at_least))


ALERT_TEXT = "station %s: humid event %d, then large sub event %d, then end event %d"


def station_sequence_alerts_query(spark: SparkSession, base: str) -> DataFrame:
    """Alert once per humid -> large sub -> end sequence of each station."""
    ev = tables.read_table(spark, base, EVENTS)
    matches = match_sequence(ev, "station_id", "ts", "event_id", a=is_humid(),
                             b=is_large_sub(F.col("kind"), F.col("volume")), c=F.col("name") == "end")
    return match_alerts(matches, ALERT_TEXT, "station_id").select(
        "station_id", F.col("a_id").alias("a_event_id"), F.col("b_id").alias("b_event_id"),
        F.col("c_id").alias("c_event_id"), "a_ts", "c_ts", "message")


def run_station_sequence_alerts(spark: SparkSession, base: str, out: str) -> None:
    """Append an alert for every sequence whose first event has none in ``out`` yet."""
    tables.append_new(station_sequence_alerts_query(spark, base), out, ["a_event_id"])


# Expected results in DuckDB SQL (used by the tests).  DuckDB does not treat every
# NaN bit pattern read from Parquet as NaN, so NaN is recognised by its text form.
STATION_SEQUENCE_ALERTS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, event_id) AS rn FROM station_events),
a AS (SELECT station_id, rn, event_id, ts FROM o WHERE humidity > 80 AND CAST(humidity AS VARCHAR) NOT ILIKE '%nan%'),
b AS (SELECT station_id, rn, event_id FROM o WHERE kind = 'sub' AND volume >= 10 AND CAST(volume AS VARCHAR) NOT ILIKE '%nan%'),
c AS (SELECT station_id, rn, event_id, ts FROM o WHERE name = 'end'),
ab AS (SELECT a.station_id, a.event_id AS a_event_id, a.ts AS a_ts, b.event_id AS b_event_id, b.rn AS b_rn
       FROM a JOIN b ON a.station_id = b.station_id AND b.rn = a.rn + 1)
SELECT ab.station_id, a_event_id, b_event_id, c.event_id AS c_event_id, a_ts, c.ts AS c_ts
FROM ab JOIN c ON c.station_id = ab.station_id AND c.rn > ab.b_rn
QUALIFY row_number() OVER (PARTITION BY a_event_id ORDER BY c.rn) = 1
"""
