"""Small helpers for joining on key columns that may hold nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner",
            null_safe: bool = False) -> DataFrame:
    """Equi-join on ``cols``; the right copies are dropped.

    With plain equality the join keys are the columns themselves, so a side
    already hash-partitioned by them (after a window or aggregation on the same
    keys) is not shuffled again.  ``null_safe`` makes null equal null, at the
    price of join keys that no existing partitioning matches.
    """
    r = right.select(*[F.col(c).alias(f"_rj_{c}") for c in cols],
                     *[F.col(c) for c in right.columns if c not in cols])
    eq = (lambda c: F.col(c).eqNullSafe(F.col(f"_rj_{c}"))) if null_safe else (lambda c: F.col(c) == F.col(f"_rj_{c}"))
    cond = reduce(lambda a, b: a & b, [eq(c) for c in cols])
    return left.join(r, cond, how).drop(*[f"_rj_{c}" for c in cols])
