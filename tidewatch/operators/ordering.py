"""Orders that span a whole table or a hot group, computed without pulling a
group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on
from tidewatch.session import ensure_checkpoint_dir


def global_sequence(df: DataFrame, order: list[str], out: str = "seq") -> DataFrame:
    """Add ``out``, the 1-based position of each row in one total order.

    The table is range-partitioned and sorted by ``order``; each row's position
    is its index inside its sorted partition plus the number of rows in earlier
    partitions.  The sorted, tagged rows are checkpointed so that positions stay
    stable if a task is retried.  The per-partition counts (one row per
    partition) are the only thing broadcast.  The result stays in sorted order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_p", F.spark_partition_id())
              .withColumn("_i", F.monotonically_increasing_id())
              .checkpoint())
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_p", "_off")
    index = F.col("_i") - F.shiftleft(F.col("_p").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_p")
            .withColumn(out, F.col("_off") + index + 1)
            .drop("_p", "_i", "_off")
            .sortWithinPartitions(out))


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          out: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (which should be a total order).

    Each group is first split by a hash of the whole row into ``salt_buckets``
    parts that keep their own top k, so a hot group is ranked in parallel and
    the final ranking per group sees at most ``k * salt_buckets`` rows.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cand = (df.withColumn("_salt", salt)
            .withColumn("_r1", F.row_number().over(w1))
            .filter(F.col("_r1") <= k).drop("_r1", "_salt"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(out, F.row_number().over(w2)).filter(F.col(out) <= k)


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   bucket_col: str, out: str = "previous") -> DataFrame:
    """Add ``out``, ``value`` of the previous row of the key in ``order``.

    ``bucket_col`` cuts a key's rows into ordered buckets (for example an hour of
    the first order column); a lag inside each (key, bucket) covers most rows
    and a table of each bucket's last value covers the first row of a bucket.
    """
    ord_struct = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    rows = df.withColumn("_lag", F.lag(value).over(w)).withColumn("_pos", F.row_number().over(w))
    wb = Window.partitionBy(*keys).orderBy(bucket_col)
    # Aggregating the windowed rows (already partitioned by key and bucket)
    # lets both branches share one shuffle of the input.
    lasts = (rows.groupBy(*keys, bucket_col).agg(F.max_by(F.col(value), ord_struct).alias("_lastv"))
             .withColumn("_carry", F.lag("_lastv").over(wb)).select(*keys, bucket_col, "_carry"))
    return (join_on(rows, lasts, [*keys, bucket_col], "left")
            .withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_lag", "_pos", "_carry"))


def next_value(df: DataFrame, keys: list[str], order: list[str], value: str,
               bucket_col: str, out: str = "next") -> DataFrame:
    """Add ``out``, ``value`` of the next row of the key in ``order`` (null for the last).

    The mirror image of :func:`previous_value`: a lead inside each (key, bucket)
    and, for the last row of a bucket, the first value of the next bucket.
    """
    ord_struct = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*keys, bucket_col).orderBy(*order)
    wd = Window.partitionBy(*keys, bucket_col).orderBy(*[F.col(c).desc() for c in order])
    rows = df.withColumn("_lead", F.lead(value).over(w)).withColumn("_rpos", F.row_number().over(wd))
    wb = Window.partitionBy(*keys).orderBy(bucket_col)
    firsts = (rows.groupBy(*keys, bucket_col).agg(F.min_by(F.col(value), ord_struct).alias("_firstv"))
              .withColumn("_carry", F.lead("_firstv").over(wb)).select(*keys, bucket_col, "_carry"))
    return (join_on(rows, firsts, [*keys, bucket_col], "left")
            .withColumn(out, F.when(F.col("_rpos") == 1, F.col("_carry")).otherwise(F.col("_lead")))
            .drop("_lead", "_rpos", "_carry"))
