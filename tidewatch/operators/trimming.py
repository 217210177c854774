"""Iterative k-sigma trimming per key.

Keys with at most ``local_limit`` values are trimmed in one pass, each key's
values sorted in a single pandas task (the kept set is a contiguous slice of
the sorted values, so a round is a mean and deviation over a slice).  Larger
keys take the distributed path below, so no task ever holds more than
``local_limit`` values of one key.


Each round computes the mean m and population standard deviation s of a key's
kept values and drops every kept value with |v - m| > k*s, until a round drops
nothing.  The kept set is always a contiguous range of the key's sorted values,
so a round is one distributed aggregation over the values inside the key's
current [min, max] that pass the round's test; the per-key state is one row per
key.  Values are checkpointed once and every round's state is checkpointed, so
the driver loop never grows the lineage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import ensure_checkpoint_dir

BROADCAST_LIMIT = 2_000_000
LOCAL_LIMIT = 1_000_000

BANDS = "{key} string, rounds int, kept bigint, mean double, std double, lower double, upper double"


def _trim_sorted(values: np.ndarray, k: float) -> tuple[int, int, float, float]:
    """(rounds, kept, mean, std) of trimming one key's values."""
    v = np.sort(values)
    lo, hi, rounds = 0, len(v), 0
    while True:
        rounds += 1
        kept = v[lo:hi]
        m, s = float(kept.mean()), float(kept.std())
        if kept[0] == kept[-1]:
            return rounds, len(kept), m, s
        ok = np.nonzero(np.abs(kept - m) <= k * s)[0]
        if len(ok) == len(kept) or len(ok) == 0:
            return rounds, len(kept), m, s
        lo, hi = lo + int(ok[0]), lo + int(ok[-1]) + 1


def _trim_frame(key: str, value: str, k: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rounds, kept, m, s = _trim_sorted(pdf[value].to_numpy(dtype=float), k)
        return pd.DataFrame({key: [pdf[key].iloc[0]], "rounds": [rounds], "kept": [kept], "mean": [m],
                             "std": [s], "lower": [m - k * s], "upper": [m + k * s]})
    return run


def _stats(values: DataFrame, key: str, value: str) -> list:
    v = F.col(value)
    return [F.count(v).alias("n"), F.avg(v).alias("m"), F.stddev_pop(v).alias("s"),
            F.min(v).alias("lo"), F.max(v).alias("hi")]


def trimmed_bands(values: DataFrame, key: str, value: str, k: float = 3.0,
                  local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """One row per key with at least 2 values: key, rounds, kept, mean, std,
    lower = mean - k*std and upper = mean + k*std of the final kept set."""
    from tidewatch.session import ship_package

    ensure_checkpoint_dir(values.sparkSession)
    ship_package(values.sparkSession)
    vals = values.select(key, value).checkpoint()
    sizes = vals.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).checkpoint()
    small = sizes.filter(F.col("_n") <= local_limit).select(key)
    local = (vals.join(small, key).groupBy(key)
             .applyInPandas(_trim_frame(key, value, k), BANDS.format(key=key)))
    large = sizes.filter(F.col("_n") > local_limit).select(key)
    if large.isEmpty():
        return local
    return local.unionByName(_trim_distributed(vals.join(large, key), key, value, k))


def _trim_distributed(vals: DataFrame, key: str, value: str, k: float) -> DataFrame:
    vals = vals.checkpoint()
    state = (vals.groupBy(key).agg(*_stats(vals, key, value))
             .withColumn("rounds", F.lit(1)).checkpoint())
    # Each round reads only the checkpointed values and the previous step.
    finished = []
    active = state.count()
    while active:
        # Keys whose kept values are all equal cannot drop anything.
        done_now = state.filter(F.col("lo") == F.col("hi"))
        live = state.filter(F.col("lo") != F.col("hi"))
        side = F.broadcast(live) if active <= BROADCAST_LIMIT else live
        v = F.col(value)
        passed = (vals.join(side.select(key, F.col("m").alias("_m"), F.col("s").alias("_s"),
                                        F.col("lo").alias("_lo"), F.col("hi").alias("_hi")), key)
                  .filter((v >= F.col("_lo")) & (v <= F.col("_hi"))
                          & (F.abs(v - F.col("_m")) <= F.lit(k) * F.col("_s"))))
        nxt = passed.groupBy(key).agg(*_stats(passed, key, value))
        step = (live.join(nxt.select(key, *[F.col(c).alias(f"new_{c}") for c in ("n", "m", "s", "lo", "hi")]),
                          key, "left")
                .withColumn("stable", F.coalesce(F.col("new_n"), F.lit(0)) == F.col("n"))
                .checkpoint())
        finished.append(done_now.select(key, "rounds", "n", "m", "s"))
        finished.append(step.filter("stable").select(key, "rounds", "n", "m", "s"))
        # ``step`` is checkpointed, so the next state is one projection away from stored data.
        state = (step.filter(~F.col("stable"))
                 .select(key, F.col("new_n").alias("n"), F.col("new_m").alias("m"), F.col("new_s").alias("s"),
                         F.col("new_lo").alias("lo"), F.col("new_hi").alias("hi"),
                         (F.col("rounds") + 1).alias("rounds")))
        active = state.count()
    out = finished[0]
    for f in finished[1:]:
        out = out.unionByName(f)
    return out.select(key, F.col("rounds").cast("int").alias("rounds"), F.col("n").alias("kept"),
                      F.col("m").alias("mean"), F.col("s").alias("std"),
                      (F.col("m") - F.lit(k) * F.col("s")).alias("lower"),
                      (F.col("m") + F.lit(k) * F.col("s")).alias("upper"))
