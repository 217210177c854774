"""Threshold monitoring: bounds from updates, the bounds in force per event, and
the breach status of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.numeric import nan_to_null, parse_number
from tidewatch.operators.asof import asof_latest

ABOVE = "ABOVE_THRESHOLD"
BELOW = "BELOW_THRESHOLD"
LOWER_KEY = "LOWER_BOUND"
UPPER_KEY = "UPPER_BOUND"
VALUE_KEY = "VALUE"
STATUS_KEY = "STATUS"


def payload_number(key: str) -> Column:
    """A payload entry parsed as a number; null when missing or not a number."""
    return parse_number(F.try_element_at(F.col("data"), F.lit(key)))


def bound_updates(updates: DataFrame) -> DataFrame:
    """Decoded threshold updates -> partition, offset, id, name, ts, lower, upper, valid.

    An update is valid when both bounds parse (NaN and Infinity included); an
    inverted pair is still valid.
    """
    return (updates
            .select("partition", "offset", "id", "name", F.col("event_ts").alias("ts"),
                    payload_number(LOWER_KEY).alias("lower"), payload_number(UPPER_KEY).alias("upper"))
            .withColumn("valid", F.col("lower").isNotNull() & F.col("upper").isNotNull()))


def valid_bounds(updates: DataFrame) -> DataFrame:
    """Valid updates only, one row per distinct (name, ts, id) — producer retries collapse."""
    return (bound_updates(updates).filter("valid")
            .select("name", "ts", "id", "lower", "upper")
            .dropDuplicates(["name", "ts", "id"]))


def with_latest_bounds(events: DataFrame, bounds: DataFrame, ts: str = "event_ts",
                       bucket_ms: int = 3_600_000) -> DataFrame:
    """Attach ``lower`` and ``upper`` of the bounds in force at each event's time.

    ``bounds`` has name, ts, id, lower, upper; the latest by (ts, id) with
    ts <= the event's wins, so an update wins a tie with an event.  Updates never
    expire.  Events keep their own columns and appear exactly once.
    """
    return asof_latest(events, bounds, keys=["name"], left_ts=ts, right_ts="ts",
                       right_order=["id"], carry=["lower", "upper"], bucket=bucket_ms)


def classify(value: Column, lower: Column, upper: Column) -> Column:
    """BELOW when value <= lower, else ABOVE when value >= upper (both inclusive).

    NaN values or bounds never fire; a missing value or bound gives no status.
    """
    v, lo, hi = nan_to_null(value), nan_to_null(lower), nan_to_null(upper)
    return F.when(v <= lo, F.lit(BELOW)).when(v >= hi, F.lit(ABOVE))


def judge(events_with_bounds: DataFrame) -> DataFrame:
    """Add ``status`` to events carrying value, lower and upper."""
    return events_with_bounds.withColumn("status", classify(F.col("value"), F.col("lower"), F.col("upper")))


def alert_id(*cols: str) -> Column:
    """A stable alert id: reruns over the same input give the same id."""
    h = F.sha2(F.concat_ws("/", *[F.col(c).cast("string") for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def alert_data(status: Column) -> Column:
    """{STATUS: status} for a breach, the empty map otherwise."""
    return F.when(status.isNotNull(), F.create_map(F.lit(STATUS_KEY), status)).otherwise(
        F.create_map().cast("map<string,string>"))


def to_alerts(judged: DataFrame, breaches_only: bool = False, id_cols: tuple[str, ...] = ("partition", "offset"),
              ts: str = "event_ts") -> DataFrame:
    """One alert envelope per judged event (id, name, timestamp, data): a stable
    id, the event's name and time, and {STATUS} for a breach or an empty map."""
    rows = judged.filter(F.col("status").isNotNull()) if breaches_only else judged
    return rows.select(alert_id(*id_cols).alias("id"), "name", F.col(ts).alias("timestamp"),
                       alert_data(F.col("status")).alias("data"))
