"""Gap-based sessions (gaps and islands) that stay parallel for hot keys.

Consecutive rows of a key share a session when the later is at most ``gap``
after the earlier.  Instead of one window over all rows of a key, rows are cut
into (key, time bucket) groups: sessions are found inside each bucket, and a
table with one row per (key, bucket) stitches sessions that cross bucket
boundaries.  Only that small table is windowed per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on


def session_starts(df: DataFrame, keys: list[str], ts: str, gap: int,
                   bucket: int | None = None, out: str = "session_start") -> DataFrame:
    """Add ``out``, the first ``ts`` of the row's session.

    ``ts`` is a long column (milliseconds, microseconds, ...) and ``gap`` and
    ``bucket`` are in the same unit; ``bucket`` defaults to 64 gaps.
    """
    bucket = bucket or gap * 64
    t = F.col(ts)
    w = Window.partitionBy(*keys, "_sb").orderBy(ts)
    rows = (df.withColumn("_sb", F.floor(t / F.lit(bucket)))
            .withColumn("_prev", F.lag(t).over(w))
            .withColumn("_inner", F.when(F.col("_prev").isNotNull() & (t - F.col("_prev") > gap), t))
            .withColumn("_local", F.last("_inner", ignorenulls=True).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    wb = Window.partitionBy(*keys).orderBy("_sb")
    buckets = (rows.groupBy(*keys, "_sb")
               .agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.max("_inner").alias("_last_inner"))
               .withColumn("_prev_last", F.lag("_last").over(wb))
               .withColumn("_new", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap))
               .withColumn("_point", F.coalesce("_last_inner", F.when(F.col("_new"), F.col("_first"))))
               .withColumn("_end_start", F.last("_point", ignorenulls=True).over(
                   wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .withColumn("_carry", F.when(F.col("_new"), F.col("_first")).otherwise(
                   F.lag("_end_start").over(wb)))
               .select(*keys, "_sb", "_carry"))
    return (join_on(rows, buckets, [*keys, "_sb"], "left")
            .withColumn(out, F.coalesce("_local", "_carry"))
            .drop("_sb", "_prev", "_inner", "_local", "_carry"))


def _running_max(df: DataFrame, keys: list[str], order: list[str], value: str, bucket: str,
                 out: str, inclusive: bool) -> DataFrame:
    """Add ``out``, the maximum of ``value`` over the key's earlier rows (and the
    row itself when ``inclusive``), computed per (key, bucket) plus a carry from
    a one-row-per-(key, bucket) table."""
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    rows = df.withColumn("_in", F.max(value).over(w))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
             .withColumn("_carry", F.max("_bmax").over(wb)).select(*keys, bucket, "_carry"))
    return (join_on(rows, carry, [*keys, bucket], "left")
            .withColumn(out, F.greatest("_in", "_carry")).drop("_in", "_carry"))


def merge_intervals(df: DataFrame, keys: list[str], start: str, last: str, gap: int,
                    bucket: int | None = None, out: str = "session_start") -> DataFrame:
    """Add ``out`` to interval rows (``start`` <= ``last``, long columns): the start
    of the merged session each interval belongs to.  An interval joins the
    session before it when it starts at most ``gap`` after the latest end seen
    so far.  Running maxima are taken per (key, start bucket) and carried across
    buckets, so a key with many intervals is not ordered in one task.
    """
    bucket = bucket or gap * 64
    order = [start, last]
    rows = df.withColumn("_fb", F.floor(F.col(start) / F.lit(bucket)))
    rows = _running_max(rows, keys, order, last, "_fb", "_reach", inclusive=False)
    rows = rows.withColumn("_open", F.when(F.col("_reach").isNull() | (F.col(start) - F.col("_reach") > gap),
                                           F.col(start)))
    rows = _running_max(rows, keys, order, "_open", "_fb", out, inclusive=True)
    return rows.drop("_fb", "_reach", "_open")
