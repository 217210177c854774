"""Exact order statistics per group without collecting a group into one task."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.keyed import join_on
from tidewatch.operators.running import running


def target_rank(q: float, n: str = "n") -> Column:
    """ceil(q * n) computed in exact decimal arithmetic, at least 1."""
    return F.greatest(F.lit(1), F.ceil(F.lit(Decimal(str(q))) * F.col(n)).cast("long"))


def exact_quantiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group: ``group``, n and one column per entry of ``qs``.

    The q-quantile of n values is the value at rank ceil(q * n) in ascending order.
    Equal values are counted before anything is sorted, and the counts are added up
    over ranges of values, so neither a large group nor a frequent value lands in
    one task.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_upto"))
    ranked = running(counts, group, [value], ["_upto"])
    sizes = ranked.groupBy(*group).agg(F.max("_upto").alias("n"))
    picks = [F.min(F.when(F.col("_upto") >= target_rank(q), F.col(value))).alias(name) for name, q in qs.items()]
    return join_on(ranked, sizes, group).groupBy(*group, "n").agg(*picks)
