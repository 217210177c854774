"""The threshold monitor as a continuous job over both topics.

An event is judged by the bounds that its metric had when the broker received it.  The
two topics are read side by side, so bounds may arrive after events that they govern.
The state keeps the bounds of every metric, without expiry, and holds each event until the
watermark has passed its broker time.  Then the event is judged and leaves the state.
Metrics share a fixed number of state groups, as a call per metric costs far more than its rows.

Bounds that arrive even later than the watermark allows are reported as revisions: the
span of time that they govern.  Only events already judged in such a span are read again,
and their corrected alerts carry the ids of those that they replace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tidewatch.operators import messages as msg
from tidewatch.operators import thresholds as th
from tidewatch.plans.monitor import alert_messages, monitor_rows
from tidewatch.session import ship_package
from tidewatch.sources import topics
from tidewatch.streaming.clock import with_clock
from tidewatch.streaming.engine import read_batches, start, write_batch

#: Groups of the keyed state, each with the rows of many metrics.  A checkpoint holds for one number of groups.
GROUPS = 512
#: Groups that the events of one metric are dealt to; each keeps the metric's bounds.
SALT = 8
FOREVER = np.iinfo(np.int64).max

EVENT = {"partition": "int", "offset": "long", "event_id": "string", "event_ts": "long", "value": "double", "broker_ms": "long"}
BOUND = {"bound_ms": "long", "bound_ts": "long", "bound_id": "string", "lower": "double", "upper": "double"}
#: Waiting events and known bounds, each packed by :func:`_packed`.
STATE = "waiting binary, bounds binary"
#: A judged event, or with ``until_ms`` a revision: bounds for the time from ``broker_ms`` until then.
OUTPUT = ", ".join(f"{n} {k}" for n, k in ({"name": "string"} | EVENT | {"until_ms": "long", "lower": "double", "upper": "double"}).items())
_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
_ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
_WAITING, _BOUNDS = (pa.schema([(n, _ARROW[k]) for n, k in ({"name": "string"} | columns).items()]) for columns in (EVENT, BOUND))
STORED = T.StructType([T.StructField(n, _TYPES[k]) for n, k in ({"name": "string"} | EVENT | {"lower": "double", "upper": "double"}).items()])


def monitor_input(log: DataFrame, delay: str) -> DataFrame:
    """Decoded events and valid bounds of both topics, by state group.

    ``leads`` marks one copy of each of the bounds, which are dealt to all groups of their metric."""
    decoded = msg.decode_messages(log).withColumns(
        {"value": th.payload_number(th.VALUE_KEY), "lower": th.payload_number(th.LOWER_KEY), "upper": th.payload_number(th.UPPER_KEY)})
    is_event = (F.col("kind") == "event") & (F.col("topic") == topics.EVENT_TOPIC)
    is_bound = ((F.col("kind") == "threshold") & (F.col("topic") == topics.THRESHOLD_TOPIC)
                & F.col("lower").isNotNull() & F.col("upper").isNotNull())
    rows = with_clock(decoded, F.col("broker_ts"), delay, use=F.coalesce(is_event | is_bound, F.lit(False)))
    def group(part: Column) -> Column:
        return F.pmod(F.xxhash64("name", part), F.lit(GROUPS)).cast("int")

    own = group(F.pmod(F.xxhash64("partition", "offset"), F.lit(SALT)).cast("int"))
    groups = F.when(F.col("kind") == "event", F.array(own)).otherwise(F.array_distinct(F.array(*[group(F.lit(i)) for i in range(SALT)])))
    return rows.select("clock", "name", F.explode(groups).alias("group"), "kind", "partition", "offset", F.col("id").alias("event_id"),
                       "event_ts", "value", F.unix_millis("broker_ts").alias("broker_ms"), "lower", "upper").withColumn(
                           "leads", F.col("group") == group(F.lit(0)))


def judged_stream(log: DataFrame, delay: str) -> DataFrame:
    """Events with the bounds in force at their broker time, and revisions (see :data:`OUTPUT`)."""
    ship_package(log.sparkSession)
    return (monitor_input(log, delay).groupBy("group")
            .applyInPandasWithState(_advance, OUTPUT, STATE, "append", "EventTimeTimeout"))


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new rows of one group, and give out what the watermark has passed."""
    held = state.get if state.exists else (None, None)
    waiting, bounds = _unpacked(held[0], _WAITING), _unpacked(held[1], _BOUNDS)
    passed = state.getCurrentWatermarkMs()
    new = [] if state.hasTimedOut else list(batches)
    revisions = bounds[:0]
    if new:
        rows = pd.concat(new, ignore_index=True)
        is_event = rows["kind"] == "event"
        waiting = _stack(waiting, rows[is_event][_WAITING.names])
        fresh = rows[~is_event][["name", "broker_ms", "event_ts", "event_id", "lower", "upper", "leads"]].set_axis([*_BOUNDS.names, "leads"], axis=1)
        if len(fresh):
            # Of bounds that the broker received at the same time, the latest by time and id holds.
            bounds = (_stack(bounds.assign(leads=False), fresh).sort_values(["bound_ms", "bound_ts", "bound_id"])
                      .drop_duplicates(["name", "bound_ms"], keep="last"))
            until = bounds.groupby("name")["bound_ms"].shift(-1, fill_value=FOREVER)
            revisions = bounds.assign(until_ms=until)[bounds["leads"].astype(bool) & (bounds["bound_ms"] < passed)]
            bounds = bounds[_BOUNDS.names]

    done = waiting["broker_ms"] < passed
    if done.any():
        yield _output(pd.merge_asof(waiting[done].sort_values("broker_ms"), bounds[["name", "bound_ms", "lower", "upper"]],
                                    left_on="broker_ms", right_on="bound_ms", by="name"))
        waiting = waiting[~done]
    if len(revisions):
        yield _output(revisions.assign(broker_ms=revisions["bound_ms"]))
    state.update((_packed(waiting, _WAITING), _packed(bounds, _BOUNDS)))
    if len(waiting):
        state.setTimeoutTimestamp(max(int(waiting["broker_ms"].min()), passed) + 1)


def _output(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.reindex(columns=["name", *EVENT, "until_ms", "lower", "upper"])


def _stack(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([old, new], ignore_index=True) if len(old) else new.reset_index(drop=True)


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> bytes | None:
    """Rows as a compressed Arrow stream, which the state store keeps as it is."""
    if not len(rows):
        return None
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return out.getvalue().to_pybytes()


def _unpacked(packed: bytes | None, schema: pa.Schema) -> pd.DataFrame:
    return (pa.ipc.open_stream(packed).read_all() if packed else schema.empty_table()).to_pandas()


def threshold_monitor_job(log: DataFrame, events_out: str, alerts_out: str, checkpoint: str, trigger: dict | None = None,
                          delay: str = "1 minute") -> StreamingQuery:
    """Judge every event once its broker time lies ``delay`` behind the latest, and publish one framed alert for it.

    No event is lost or repeated, however late it comes.  ``delay`` is how far the topics may be
    apart before alerts have to be corrected.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            judged = batch.filter("until_ms IS NULL").select(*STORED.names)
            revisions = batch.filter("until_ms IS NOT NULL").select(
                F.col("name").alias("_name"), F.col("broker_ms").alias("_from"), F.col("until_ms").alias("_until"),
                F.col("lower").alias("_lower"), F.col("upper").alias("_upper"))
            first = revisions.agg(F.min("_from")).first()[0]
            if first is not None:
                earlier = read_batches(spark, events_out, STORED, before=batch_id).filter(F.col("broker_ms") >= first)
                inside = (F.col("name") == F.col("_name")) & (F.col("broker_ms") >= F.col("_from")) & (F.col("broker_ms") < F.col("_until"))
                revised = (earlier.join(revisions, inside).withColumns({"lower": F.col("_lower"), "upper": F.col("_upper")})
                           .select(*STORED.names).dropDuplicates(["partition", "offset"]))
                judged = judged.unionByName(revised)
            write_batch(judged, events_out, batch_id)
        finally:
            batch.unpersist()
        stored = spark.read.schema(STORED).parquet(f"{events_out}/batch={batch_id}")
        alerts = topics.as_topic_rows(alert_messages(th.judge(stored)), topics.ALERT_TOPIC)
        write_batch(topics.with_positions(alerts, batch_id), alerts_out, batch_id)
    return start(judged_stream(log, delay), handle, checkpoint, trigger or {"processingTime": "1 second"})


def threshold_monitor_result(spark: SparkSession, events_out: str) -> DataFrame:
    """Every judged event once, as last judged."""
    rows = read_batches(spark, events_out, STORED, keep_batch=True)
    last = F.max_by(F.struct(*STORED.names), "batch")
    return monitor_rows(th.judge(rows.groupBy("partition", "offset").agg(last.alias("e")).select("e.*")))
