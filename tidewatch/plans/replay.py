"""Metric files turned into metric-event envelopes: headed CSV loads and timed
replay files, their quarantines, their Avro encoding, and judging replayed
events against the published bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.functions import fields as fl
from tidewatch.functions.numeric import parse_number
from tidewatch.functions.times import wall_clock_instant
from tidewatch.operators import thresholds as th
from tidewatch.operators.keyed import join_on
from tidewatch.operators.ordering import global_sequence
from tidewatch.plans.monitor import threshold_updates, topic_log
from tidewatch.sources import tables, topics

CSV_LINES = "metric_csv_lines"
TIMED_LINES = "timed_metric_lines"


# ------------------------------------------------------------ headed CSV loads

def without_return(line: Column) -> Column:
    """The line without the carriage return that belongs to its line break."""
    return F.regexp_replace(line, r"\r\z", "")


def classify_csv_lines(lines: DataFrame) -> DataFrame:
    """Metric CSV lines with ``line`` (trailing CR removed), ``fields`` and ``role``:
    'skipped' (empty or the file's first non-empty line), 'accepted' (at least
    four fields after unquoting) or 'rejected'."""
    clean = lines.withColumn("line", without_return(F.col("value")))
    first = (clean.filter(F.col("line") != "").groupBy("file").agg(F.min("line_no").alias("_hdr")))
    tagged = join_on(clean, first, ["file"], "left").withColumn("fields", fl.split_quoted(F.col("line")))
    role = (F.when((F.col("line") == "") | (F.col("line_no") == F.col("_hdr")), "skipped")
            .when(F.size("fields") >= 4, "accepted").otherwise("rejected"))
    return tagged.withColumn("role", role).drop("_hdr")


def load_stamp() -> Column:
    return F.unix_millis(F.current_timestamp())


def csv_envelopes(classified: DataFrame, loaded_ms: Column | None = None) -> DataFrame:
    """Accepted CSV lines as envelopes: a fresh id per row (the CSV id is dropped),
    the load time, and data {VALUE, STATUS} with empty cells as ""."""
    loaded_ms = load_stamp() if loaded_ms is None else loaded_ms
    ok = fl.rows_where(classified, F.col("role") == "accepted").withColumn("timestamp", loaded_ms)
    uid = F.sha2(F.concat_ws("#", F.col("file"), F.col("line_no").cast("string"),
                             F.col("timestamp").cast("string")), 256)
    data = F.create_map(F.lit(th.VALUE_KEY), fl.field(F.col("fields"), 2),
                        F.lit(th.STATUS_KEY), fl.field(F.col("fields"), 3))
    return ok.select("file", "line_no", F.substring(uid, 1, 32).alias("id"),
                     fl.field(F.col("fields"), 1).alias("name"), "timestamp", data.alias("data"))


def event_messages(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes as framed Avro metric events (schema 11) keyed by name; ``keep`` names further columns."""
    value = avro.encode_envelope(avro.EVENT_SCHEMA_ID, F.col("id"), F.col("name"), F.col("timestamp"), F.col("data"))
    return envelopes.select("file", "line_no", F.encode("name", "UTF-8").alias("key"), value.alias("value"), *keep)


def run_metric_csv_load(spark: SparkSession, lines: DataFrame, topic_path: str, quarantine_path: str,
                        loaded_ms: int) -> None:
    """Publish the accepted lines of headed metric files and quarantine the others.

    Event ids follow from the line and the load time, so a failed load can run
    again with the same ``loaded_ms`` without publishing anything twice.
    """
    classified = classify_csv_lines(lines)
    rejected = fl.rows_where(classified, F.col("role") == "rejected").select("file", "line_no", "value")
    tables.append_new(rejected, quarantine_path, ["file", "line_no"])
    topics.write_topic(event_messages(csv_envelopes(classified, F.lit(loaded_ms))), topic_path, topics.EVENT_TOPIC,
                       key="key", once=("value",))


def metric_csv_publish_query(spark: SparkSession, base: str) -> DataFrame:
    """Headed metric CSV lines loaded as metric-event envelopes."""
    return csv_envelopes(classify_csv_lines(tables.read_table(spark, base, CSV_LINES, spread_out=True)))


def metric_csv_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """Metric CSV data lines that cannot become events, unchanged."""
    c = classify_csv_lines(tables.read_table(spark, base, CSV_LINES, spread_out=True))
    return fl.rows_where(c, F.col("role") == "rejected").select("file", "line_no", "value")


# ------------------------------------------------------------ timed replay files

def classify_timed_lines(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Timed lines with fields (trailing empty fields dropped), timestamp (epoch
    ms of the local time read in ``zone``) and reason ('fields', 'time' or null
    when accepted)."""
    fields = fl.split_plain(F.regexp_replace("value", r",+\z", ""))
    t = wall_clock_instant(fl.field(F.col("fields"), 2), zone, millis=True, sep="T")
    return (lines.withColumn("fields", fields)
            .withColumn("timestamp", F.when(F.size("fields") >= 4, F.unix_millis(t)))
            .withColumn("reason", F.when((F.size("fields") < 4) | (F.col("value") == ""), "fields")
                        .when(F.col("timestamp").isNull(), "time")))


def timed_events(classified: DataFrame) -> DataFrame:
    ok = fl.rows_where(classified, F.col("reason").isNull())
    return ok.select("file", "line_no", fl.field(F.col("fields"), 0).alias("id"),
                     fl.field(F.col("fields"), 1).alias("name"), "timestamp",
                     fl.field(F.col("fields"), 3).alias("value"))


def timed_metric_replay_query(spark: SparkSession, base: str) -> DataFrame:
    """Accepted timed lines as envelopes numbered in replay order (seq)."""
    ev = timed_events(classify_timed_lines(tables.read_table(spark, base, TIMED_LINES, spread_out=True)))
    return global_sequence(ev, ["timestamp", "id", "file", "line_no"], "seq")


def timed_metric_rejects_query(spark: SparkSession, base: str) -> DataFrame:
    """Timed lines that cannot be replayed, with the reason."""
    c = classify_timed_lines(tables.read_table(spark, base, TIMED_LINES, spread_out=True))
    return fl.rows_where(c, F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")


def replay_envelope_data() -> Column:
    return F.create_map(F.lit(th.VALUE_KEY), F.col("value"))


def encode_replayed_events_query(spark: SparkSession, base: str) -> DataFrame:
    """Replayed events as framed Avro metric events keyed by name."""
    ev = timed_events(classify_timed_lines(tables.read_table(spark, base, TIMED_LINES, spread_out=True)))
    return event_messages(ev.withColumn("data", replay_envelope_data()))


def run_timed_replay(spark: SparkSession, lines: DataFrame, topic_path: str, quarantine_path: str) -> None:
    """Publish timed lines as metric events in the order of their times and quarantine
    lines that cannot be replayed.  A rerun publishes only lines that are new, even if they
    repeat earlier ones."""
    classified = classify_timed_lines(lines)
    rejected = fl.rows_where(classified, F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")
    tables.append_new(rejected, quarantine_path, ["file", "line_no"])
    events = timed_events(classified).withColumn("data", replay_envelope_data())
    topics.write_topic(event_messages(events, ("timestamp", "id")).withColumnRenamed("timestamp", "at"), topic_path,
                       topics.EVENT_TOPIC, key="key", once=("file", "line_no"), order=("at", "id", "file", "line_no"))


def replayed_metric_monitor_query(spark: SparkSession, base: str) -> DataFrame:
    """Replayed events judged against the bounds published on the threshold topic."""
    ev = (timed_events(classify_timed_lines(tables.read_table(spark, base, TIMED_LINES, spread_out=True)))
          .select("file", "line_no", "name", F.col("timestamp").alias("event_ts"),
                  parse_number(F.col("value")).alias("value")))
    bounds = th.valid_bounds(threshold_updates(topic_log(spark, base)))
    judged = th.judge(th.with_latest_bounds(ev, bounds))
    return judged.select("file", "line_no", "name", "event_ts", *[
        c.alias(n) for c, n in [(F.when(~F.isnan("value"), F.col("value")), "value"),
                                (F.when(~F.isnan("lower"), F.col("lower")), "lower_bound"),
                                (F.when(~F.isnan("upper"), F.col("upper")), "upper_bound")]], "status")


# Expected results in DuckDB SQL (used by the tests).
_TIMED_SQL = r"""
WITH s AS (
  SELECT file, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM timed_metric_lines),
p AS (
  SELECT *, CASE WHEN len(f) >= 4 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                 THEN try_strptime(f[3], '%Y-%m-%dT%H:%M:%S.%g') END AS t
  FROM s)
"""

TIMED_METRIC_REJECTS_SQL = _TIMED_SQL + """
SELECT file, line_no, value, CASE WHEN len(f) < 4 OR value = '' THEN 'fields' ELSE 'time' END AS reason
FROM p WHERE len(f) < 4 OR value = '' OR t IS NULL
"""

TIMED_METRIC_REPLAY_SQL = _TIMED_SQL + """
SELECT file, line_no, f[1] AS id, f[2] AS name, epoch_ms(t) AS "timestamp", f[4] AS value,
       row_number() OVER (ORDER BY epoch_ms(t), f[1], file, line_no) AS seq
FROM p WHERE len(f) >= 4 AND value <> '' AND t IS NOT NULL
"""
