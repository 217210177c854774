"""Backward as-of join that stays parallel when one key holds most rows.

For each left row, attach the columns of the right row with the same key that is
latest by (right time, tie-break columns) among those with right time <= left
time; nulls when there is none.

Both sides are ordered together and the last right row is carried forward to the
left rows after it, so no left row is ever compared with several right rows.  Keys with
few rows are ordered whole.  A key with many rows would fill one task, so its time is
cut into slices, finer where it has more rows, and the pass runs inside (key, slice).
What a slice begins with comes from a table with one row per slice of these keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on
from tidewatch.session import ensure_checkpoint_dir

#: Up to so many keys with many rows are broadcast; more are joined with a shuffle.
BROADCAST_LIMIT = 100_000


def asof_latest(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str, right_order: list[str],
                carry: list[str], bucket: int = 3_600_000, slice_rows: int = 500_000, whole_rows: int = 1_000) -> DataFrame:
    """``left`` plus ``carry`` columns of its as-of right row.

    ``left_ts`` and ``right_ts`` are long columns in one unit (for example epoch
    milliseconds).  A key with more than ``whole_rows`` rows is cut into time slices of
    width ``bucket`` in that unit, or finer ones if any of them has more than ``slice_rows``.
    Right rows tie-break on ``right_order`` ascending after time, and a right row whose
    time equals the left time applies to it.  Rows with a null key or time match nothing.
    """
    of_bucket = F.floor(F.col("_t") / F.lit(bucket))
    events = left.withColumns({"_t": F.col(left_ts), "_side": F.lit(1)})
    updates = right.select(*keys, F.col(right_ts).alias("_t"), F.lit(0).alias("_side"), F.struct(*right_order).alias("_tie"),
                           F.struct(*carry).alias("_value"))
    updates = updates.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, "_t"]]))
    both = events.unionByName(updates, allowMissingColumns=True)

    # Found beforehand: a join that waits for this table would shuffle all rows before Spark sees how small it is.
    ensure_checkpoint_dir(left.sparkSession)
    sizes = both.groupBy(*keys, of_bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    large = (sizes.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.ceil(F.max("_n") / slice_rows).alias("_slices"))
             .filter(F.col("_n") > whole_rows).drop("_n").checkpoint())
    large = F.broadcast(large) if large.count() <= BROADCAST_LIMIT else large
    slices = F.least("_slices", F.lit(bucket))
    part_of_bucket = F.floor((F.col("_t") - of_bucket * bucket) * slices / bucket)
    # Null where a key is ordered whole.
    rows = (join_on(both, large, keys, "left", null_safe=True)
            .withColumn("_b", F.when(F.col("_slices").isNotNull(), of_bucket * slices + part_of_bucket)).drop("_slices"))

    so_far = Window.partitionBy(*keys, "_b").orderBy("_t", "_side", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_last", F.last("_value", ignorenulls=True).over(so_far))
    # Rows are partitioned by key and slice already, so neither this table nor its join moves them again.
    place = F.when(F.col("_side") == 0, F.struct("_t", "_tie"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.filter("_b IS NOT NULL").groupBy(*keys, "_b").agg(F.max_by("_value", place).alias("_value"))
              .select(*keys, "_b", F.last("_value", ignorenulls=True).over(earlier).alias("_before")))
    found = F.coalesce("_last", "_before")
    return (join_on(rows.filter("_side = 1"), before, [*keys, "_b"], "left")
            .select(*left.columns, *[found[c].alias(c) for c in carry]))
