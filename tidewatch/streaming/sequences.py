"""Continuous detection of the humid -> large sub -> end sequence per station.

A match (A, B, C) is certain once the watermark has passed C: then no row can still
come between its parts.  Per station, the state keeps the rows of the last two time
bounds, with what was reported about them, and reports a match when it is certain,
or takes it back when a late row turns out to lie inside it.

Rows later than one time bound are left to a path of their own.  They can only change
matches that began shortly before them, so each batch looks up the stored rows of
those stations and times, matches them again and replaces what was reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tidewatch.operators.patterns import match_alerts, match_sequence
from tidewatch.plans.stations import ALERT_TEXT, is_humid, is_large_sub
from tidewatch.session import ship_package
from tidewatch.streaming.clock import CLOCK, with_clock
from tidewatch.streaming.engine import read_batches, start, write_batch

HUMID, LARGE_SUB, END = 1, 2, 4

#: Rows as stored: id, time in microseconds and role flags.
ROW = {"event_id": "long", "t_us": "long", "flags": "int"}
#: What was found for a humid row: its match, or nulls where an earlier one no longer holds.
FINDING = {"a_event_id": "long", "b_event_id": "long", "c_event_id": "long", "a_us": "long", "c_us": "long"}
#: ``late`` marks rows that the state no longer looks at.
OUTPUT = ", ".join(f"{n} {k}" for n, k in ({"station_id": "string"} | ROW | {"late": "boolean"} | FINDING).items())
STATE = "event_id array<long>, t_us array<long>, flags array<int>, reported array<long>, ends array<long>"


def _schema(columns: dict[str, str]) -> T.StructType:
    kinds = {"long": T.LongType(), "int": T.IntegerType()}
    return T.StructType([T.StructField("station_id", T.StringType()), *[T.StructField(n, kinds[k]) for n, k in columns.items()]])


def role_rows(events: DataFrame, delay: str) -> DataFrame:
    """station_id, event_id, time and role flags of each row, under a watermark that drops none."""
    flag = lambda condition, value: F.when(condition, value).otherwise(0)
    flags = (flag(is_humid(), HUMID) + flag(is_large_sub(F.col("kind"), F.col("volume")), LARGE_SUB) + flag(F.col("name") == "end", END))
    rows = events.select("station_id", "ts", "event_id", F.unix_micros("ts").alias("t_us"), flags.cast("int").alias("flags"))
    rows = with_clock(rows, F.col("ts"), delay, use=F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    return rows.select("station_id", CLOCK, *ROW)


def sequence_matches(events: DataFrame, delay: str, within: str = "1 hour") -> DataFrame:
    """Every row once, late ones marked, and the findings about humid rows as they become certain."""
    ship_package(events.sparkSession)
    within_us = _interval_us(within)

    def advance(key, batches, state):
        return _advance(key[0], batches, state, within_us)
    return role_rows(events, delay).groupBy("station_id").applyInPandasWithState(advance, OUTPUT, STATE, "append", "EventTimeTimeout")


def _advance(station: str, batches: Iterator[pd.DataFrame], state: GroupState, within_us: int) -> Iterator[pd.DataFrame]:
    # Plain arrays: this runs for every station, most of which have few rows, where pandas takes longer than the work itself.
    passed = state.getCurrentWatermarkMs() * 1000
    held = state.get if state.exists else ([], [], [], [], [])
    rows = [np.array(values, dtype="int64") for values in held[:3]]
    reported = dict(zip(held[3], held[4]))
    new = [] if state.hasTimedOut else list(batches)
    if new:
        fresh = [np.concatenate([b[c].to_numpy() for b in new]) for c in ROW]
        times = fresh[1]
        yield _output(station, len(times), late=times < passed - within_us, **dict(zip(ROW, fresh)))
        recent = times >= passed - 2 * within_us
        rows = [np.concatenate([old, values[recent]]) for old, values in zip(rows, fresh)]
    order = np.lexsort(rows[:2])  # by time, then id
    ids, t, flags = (values[order] for values in rows)
    a, b, c = matches(t, flags, within_us)
    certain = t[c] < passed
    found = {ids[i]: (ids[j], ids[k], t[i], t[k]) for i, j, k in zip(a[certain], b[certain], c[certain])}
    # The end of a match tells it apart from another one of the same humid row: the row after that can change only with it.
    news = [(i, *f) for i, f in found.items() if reported.get(i) != _mark(f)]
    gone = [(i, None, None, None, None) for i in reported if i not in found]
    if news or gone:
        yield _output(station, len(news) + len(gone), **dict(zip(FINDING, zip(*news, *gone))))

    keep = t >= passed - 2 * within_us
    kept = set(ids[keep].tolist())
    reported = {int(i): int(_mark(f)) for i, f in found.items() if i in kept}
    if not len(kept):
        state.remove()
        return
    state.update((ids[keep].tolist(), t[keep].tolist(), flags[keep].tolist(), list(reported), list(reported.values())))
    waiting = t[c][~certain]
    wake = waiting.min() if len(waiting) else t[keep].min() + 2 * within_us
    state.setTimeoutTimestamp(int(max(wake, passed) // 1000 + 1))


def _mark(finding: tuple) -> int:
    """One number for the other two rows of a match."""
    return hash((int(finding[0]), int(finding[1])))


def _output(station: str, n: int, **columns: Sequence) -> pd.DataFrame:
    """``n`` output rows of a station, null in all columns but these."""
    null = np.ones(n, dtype=bool)
    nothing = {"Int64": pd.arrays.IntegerArray(np.zeros(n, dtype="int64"), null), "boolean": pd.arrays.BooleanArray(~null, null)}
    kinds = dict.fromkeys(ROW, "Int64") | {"late": "boolean"} | dict.fromkeys(FINDING, "Int64")
    return pd.DataFrame({"station_id": [station] * n} | {
        c: pd.array(columns[c], dtype=kind) if c in columns else nothing[kind] for c, kind in kinds.items()}, copy=False)


def matches(t: np.ndarray, flags: np.ndarray, within_us: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the three parts of every match in rows sorted by time."""
    ends = np.flatnonzero(flags & END)
    a = np.flatnonzero((flags[:-1] & HUMID != 0) & (flags[1:] & LARGE_SUB != 0))
    after = np.searchsorted(ends, a + 1, side="right")
    a, after = a[after < len(ends)], after[after < len(ends)]
    c = ends[after]
    near = t[c] - t[a] <= within_us
    return a[near], a[near] + 1, c[near]


def _interval_us(text: str) -> int:
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}[unit.removesuffix("s")]
    return int(float(amount) * scale * 1_000_000)


def sequence_matches_job(events: DataFrame, rows_out: str, found_out: str, checkpoint: str, trigger: dict | None = None,
                         delay: str = "1 minute", within: str = "1 hour") -> StreamingQuery:
    """Report sequences whose end comes at most ``within`` after the humid row, ``delay`` after they are complete.

    Rows may arrive in any order.  Those more than ``delay`` late may take back or change a match
    that was reported before; :func:`sequence_matches_result` gives the last word on each.
    """
    span = _interval_us(within)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("event_id IS NOT NULL").select("station_id", *ROW), rows_out, batch_id)
            found = batch.filter("a_event_id IS NOT NULL").select("station_id", *FINDING)
            late = batch.filter("late").select("station_id", F.floor(F.col("t_us") / span).alias("at"), "t_us")
            first, last = late.agg(F.min("t_us"), F.max("t_us")).first()
            if first is not None:
                # A late row may change matches that begin in its own span of time or the one before.
                stored = read_batches(batch.sparkSession, rows_out, _schema(ROW), before=batch_id + 1).filter(
                    F.col("t_us").between(first - 2 * span, last + 2 * span)).withColumn("at", F.floor(F.col("t_us") / span))
                spans = lambda *steps: late.select("station_id", F.explode(F.array(*[F.col("at") + s for s in steps])).alias("at")).distinct()
                near = stored.join(spans(-1, 0, 1), ["station_id", "at"], "left_semi")
                begun = near.join(spans(-1, 0), ["station_id", "at"], "left_semi").filter(_has(HUMID))
                again = begun.select("station_id", F.col("event_id").alias("a_event_id")).join(
                    _matched(near, span).drop("station_id"), "a_event_id", "left")
                found = found.unionByName(again.select("station_id", *FINDING))
            write_batch(found, found_out, batch_id)
        finally:
            batch.unpersist()
    return start(sequence_matches(events, delay, within), handle, checkpoint, trigger)


def _has(role: int) -> F.Column:
    return F.col("flags").bitwiseAND(F.lit(role)) != 0


def _matched(rows: DataFrame, within_us: int) -> DataFrame:
    found = match_sequence(rows, "station_id", "t_us", "event_id", a=_has(HUMID), b=_has(LARGE_SUB), c=_has(END))
    return found.filter(F.col("c_ts") - F.col("a_ts") <= within_us).select(
        "station_id", F.col("a_id").alias("a_event_id"), F.col("b_id").alias("b_event_id"), F.col("c_id").alias("c_event_id"),
        F.col("a_ts").alias("a_us"), F.col("c_ts").alias("c_us"))


def sequence_matches_result(spark: SparkSession, found_out: str) -> DataFrame:
    """Every match that holds, as last reported."""
    rows = read_batches(spark, found_out, _schema(FINDING), keep_batch=True)
    last = F.max_by(F.struct("station_id", *FINDING), "batch")
    found = rows.groupBy("a_event_id").agg(last.alias("f")).select("f.*").filter("b_event_id IS NOT NULL")
    named = found.select("station_id", *[F.col(f"{x}_event_id").alias(f"{x}_id") for x in "abc"], "a_us", "c_us")
    return match_alerts(named, ALERT_TEXT, "station_id").select(
        "station_id", F.col("a_id").alias("a_event_id"), F.col("b_id").alias("b_event_id"), F.col("c_id").alias("c_event_id"),
        F.timestamp_micros("a_us").alias("a_ts"), F.timestamp_micros("c_us").alias("c_ts"), "message")
