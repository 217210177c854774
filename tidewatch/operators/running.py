"""Running totals and maxima per key that stay parallel when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on
from tidewatch.session import ensure_checkpoint_dir


def running(df: DataFrame, keys: list[str], order: list[str], columns: list[str], combine: str = "sum") -> DataFrame:
    """Replace each of ``columns`` by its ``sum`` or ``max`` over the key's rows up to this one.

    Rows are range-partitioned by key and ``order`` (which should be a total order
    within a key), so a large key spans several partitions.  Each part is totalled
    on its own, and a table with one row per key and part carries the totals of
    earlier parts.  The parts are checkpointed, as a retried task could otherwise
    cut them at other places.
    """
    fold = {"sum": F.sum, "max": F.max}[combine]
    ensure_checkpoint_dir(df.sparkSession)
    parts = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy("_part", *keys).agg(*[fold(c).alias(c) for c in columns])
               .select("_part", *keys, *[fold(c).over(earlier).alias(f"_carried_{c}") for c in columns]))

    so_far = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = join_on(parts.withColumns({c: fold(c).over(so_far) for c in columns}), carried, ["_part", *keys])
    for c in columns:
        before = F.col(f"_carried_{c}")
        total = F.coalesce(before, F.lit(0)) + F.col(c) if combine == "sum" else F.greatest(before, F.col(c))
        rows = rows.withColumn(c, total).drop(f"_carried_{c}")
    return rows.drop("_part")
