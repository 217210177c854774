"""Event patterns over ordered rows per key.

``match_rows`` is a one-step pattern (a filter: no shuffle, no state).
``match_sequence`` finds A, then B immediately after A, then C, the first
qualifying row after B, with no time limit; matches may overlap and share a C,
and a row may be B of one match and A of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.keyed import join_on
from tidewatch.operators.ordering import next_value

HOUR_US = 3_600_000_000


def match_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows matching ``cond`` unchanged (null counts as no match); a plain
    filter, so simple conditions are pushed into the scan."""
    return df.filter(cond)


def measure(df: DataFrame, col: str) -> DataFrame:
    """Project one measure."""
    return df.select(col)


def match_sequence(df: DataFrame, key: str, ts: str, tiebreak: str, a: Column, b: Column, c: Column,
                   bucket: int = HOUR_US) -> DataFrame:
    """One row per match: key, a_id, b_id, c_id, a_ts, b_ts, c_ts.

    Rows are ordered per key by (ts, tiebreak); a null predicate is false.
    "The first C after a row" is a running value over the key's rows in
    descending order, computed inside (key, time bucket) groups and carried
    across buckets through a table with one row per (key, bucket); the row
    after each row comes from :func:`next_value`.  So a hot key is spread over
    its buckets and no window sees more than one bucket of rows.  ``bucket`` is
    in microseconds for timestamp columns, else in the unit of ``ts``.
    """
    t = F.col(ts)
    micros = F.unix_micros(t) if isinstance(df.schema[ts].dataType, (T.TimestampType, T.TimestampNTZType)) else t
    me = F.struct(F.col(tiebreak).alias("id"), t.alias("ts"))
    rows = df.select(key, ts, tiebreak,
                     F.coalesce(a, F.lit(False)).alias("_is_a"), F.coalesce(b, F.lit(False)).alias("_is_b"),
                     F.coalesce(c, F.lit(False)).alias("_is_c"),
                     F.floor(micros / F.lit(bucket)).alias("_b"))
    desc = Window.partitionBy(key, "_b").orderBy(t.desc(), F.col(tiebreak).desc())
    rows = rows.withColumn("_c_in", F.last(F.when(F.col("_is_c"), me), ignorenulls=True).over(
        desc.rowsBetween(Window.unboundedPreceding, -1)))
    # Rows with no C after them in their bucket take the first C of the
    # nearest later bucket that has one.
    wb = Window.partitionBy(key).orderBy(F.col("_b").desc())
    first_c = (rows.filter("_is_c").groupBy(key, "_b")
               .agg(F.min_by(me, F.struct(t, F.col(tiebreak))).alias("_fc")))
    seeds = (rows.select(key, "_b").distinct().join(first_c, [key, "_b"], "left")
             .withColumn("_after", F.last("_fc", ignorenulls=True).over(
                 wb.rowsBetween(Window.unboundedPreceding, -1)))
             .select(key, "_b", "_after"))
    rows = (join_on(rows, seeds, [key, "_b"], "left")
            .withColumn("_me", F.struct(F.col(tiebreak).alias("id"), t.alias("ts"), F.col("_is_b").alias("is_b"),
                                        F.coalesce("_c_in", "_after").alias("c"))))
    nxt = next_value(rows, [key], [ts, tiebreak], "_me", "_b", "_next")
    nb = F.col("_next")
    hit = F.col("_is_a") & nb.isNotNull() & nb["is_b"] & nb["c"].isNotNull()
    return nxt.filter(hit).select(
        key, F.col(tiebreak).alias("a_id"), nb["id"].alias("b_id"), nb["c"]["id"].alias("c_id"),
        t.alias("a_ts"), nb["ts"].alias("b_ts"), nb["c"]["ts"].alias("c_ts"))


def match_alerts(matches: DataFrame, message: str, key: str) -> DataFrame:
    """One alert per completed sequence: ``message`` is a format string over
    (key, a_id, b_id, c_id)."""
    return matches.withColumn("message", F.format_string(message, F.col(key), F.col("a_id"), F.col("b_id"),
                                                         F.col("c_id")))
