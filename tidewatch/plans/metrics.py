"""Analytics over the metric topic log: windowed statistics, breach analysis,
sessions, data quality, ordering and learned bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.functions.numeric import is_finite, parse_number, trimmed
from tidewatch.functions.times import day_start_ms, ms_to_ts, utc_day
from tidewatch.operators import messages as msg
from tidewatch.operators import thresholds as th
from tidewatch.operators.keyed import join_on
from tidewatch.operators.merge import fold_batches, keep_latest, replace_by_key
from tidewatch.operators.ordering import global_sequence, next_value, previous_value
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.operators.sessions import session_starts
from tidewatch.operators.trimming import trimmed_bands
from tidewatch.plans.monitor import judged_events, metric_events, monitor_rows, threshold_updates, topic_log
from tidewatch.session import ensure_checkpoint_dir, scratch_path
from tidewatch.sources import topics

HOUR_MS = 3_600_000


def _events(spark: SparkSession, base: str) -> DataFrame:
    return metric_events(topic_log(spark, base))


def _finite_values(spark: SparkSession, base: str) -> DataFrame:
    """(name, event_ts, value) of every event whose VALUE is a finite number."""
    return _events(spark, base).filter(is_finite(F.col("value"))).select("name", "event_ts", "value")


def _hour(ms_col: str) -> F.Column:
    return F.window(ms_to_ts(F.col(ms_col)), "1 hour")


# ----------------------------------------------------------- window statistics

def metric_value_window_stats_query(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count, sum, mean, min and max of each metric's finite values."""
    ev = _events(spark, base)
    usable = F.when(is_finite(F.col("value")), F.col("value"))
    return (ev.groupBy("name", _hour("event_ts").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.count(usable).alias("usable"),
                 F.sum(usable).alias("sum"), F.avg(usable).alias("mean"),
                 F.min(usable).alias("min"), F.max(usable).alias("max"))
            .select("name", F.col("w.start").alias("window_start"), "events", "usable",
                    "sum", "mean", "min", "max"))


def categorical_status_ratio_query(spark: SparkSession, base: str) -> DataFrame:
    """Hourly hit and miss counts and hit ratio of categorical metrics."""
    status = F.try_element_at(F.col("data"), F.lit(th.STATUS_KEY))
    ev = _events(spark, base).filter(status.isin("hit", "miss")).withColumn("_s", status)
    return (ev.groupBy("name", _hour("event_ts").alias("w"))
            .agg(F.count_if(F.col("_s") == "hit").alias("hits"), F.count_if(F.col("_s") == "miss").alias("misses"))
            .select("name", F.col("w.start").alias("window_start"), "hits", "misses",
                    (F.col("hits") / (F.col("hits") + F.col("misses"))).alias("hit_ratio")))


def metric_value_quality_query(spark: SparkSession, base: str) -> DataFrame:
    """Per metric, how many VALUE payloads are numeric, missing, empty, NaN, infinite or text."""
    raw = F.try_element_at(F.col("data"), F.lit(th.VALUE_KEY))
    t = trimmed(raw)
    num = parse_number(raw)
    cls = (F.when(raw.isNull(), "missing").when(t == "", "empty").when(F.isnan(num), "nan")
           .when(F.abs(num) == F.lit(float("inf")), "infinite").when(num.isNotNull(), "numeric")
           .otherwise("text"))
    ev = _events(spark, base).withColumn("_c", cls)
    counts = [F.count_if(F.col("_c") == c).alias(c) for c in ("numeric", "missing", "empty", "nan", "infinite", "text")]
    return ev.groupBy("name").agg(F.count(F.lit(1)).alias("events"), *counts)


def approx_metric_quantiles_query(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly median, 95th and 99th percentile of each metric's finite values."""
    v = _finite_values(spark, base)
    return (v.groupBy("name", _hour("event_ts").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_p"))
            .select("name", F.col("w.start").alias("window_start"), "n",
                    F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def approx_distinct_names_hourly_query(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct metrics reporting per hour of broker arrival."""
    ev = _events(spark, base)
    return (ev.groupBy(F.window("broker_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("name", 0.01).alias("distinct_names"))
            .select(F.col("w.start").alias("window_start"), "events", "distinct_names"))


# ------------------------------------------------------------- breach analysis

def breach_counts_hourly_query(spark: SparkSession, base: str) -> DataFrame:
    """Per metric and hour, events judged and how many broke each bound."""
    j = judged_events(topic_log(spark, base))
    return (j.groupBy("name", _hour("event_ts").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("status") == th.ABOVE).alias("above"),
                 F.count_if(F.col("status") == th.BELOW).alias("below"))
            .select("name", F.col("w.start").alias("window_start"), "events", "above", "below"))


def breach_bursts_query(spark: SparkSession, base: str, more_than: int = 4) -> DataFrame:
    """Metrics with more than four breaches within one tumbling minute."""
    j = judged_events(topic_log(spark, base)).filter(F.col("status").isNotNull())
    return (j.groupBy("name", F.window(ms_to_ts(F.col("event_ts")), "1 minute").alias("w"))
            .agg(F.min("event_ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > more_than)
            .select("name", F.col("w.start").alias("window_start"), "first_ts", "n"))


def breach_incidents_query(spark: SparkSession, base: str, gap_ms: int = 300_000) -> DataFrame:
    """Each metric's breaches grouped into incidents separated by quiet gaps."""
    j = judged_events(topic_log(spark, base)).filter(F.col("status").isNotNull())
    s = session_starts(j.select("name", "event_ts", "status"), ["name"], "event_ts", gap_ms)
    return (s.groupBy("name", F.col("session_start").alias("start_ts"))
            .agg(F.max("event_ts").alias("last_ts"), F.count(F.lit(1)).alias("breaches"),
                 F.count_if(F.col("status") == th.ABOVE).alias("above"),
                 F.count_if(F.col("status") == th.BELOW).alias("below")))


def alert_status_transitions_query(spark: SparkSession, base: str) -> DataFrame:
    """Points where a metric's alert state (OK, ABOVE_THRESHOLD, BELOW_THRESHOLD) changes."""
    j = (judged_events(topic_log(spark, base))
         .select("name", "partition", "offset", "event_ts", "event_id",
                 F.coalesce(F.col("status"), F.lit("OK")).alias("state"))
         .withColumn("_b", F.floor(F.col("event_ts") / F.lit(HOUR_MS))))
    p = previous_value(j, ["name"], ["event_ts", "event_id", "partition", "offset"], "state", "_b", "from_state")
    return (p.filter(F.col("from_state").isNull() | (F.col("from_state") != F.col("state")))
            .select("name", "partition", "offset", "event_ts", "from_state", F.col("state").alias("to_state")))


# ---------------------------------------------------------------- sessions

def metric_event_sessions_query(spark: SparkSession, base: str, gap_ms: int = 5_000) -> DataFrame:
    """Metric events per metric per burst of activity with a five-second gap."""
    ev = _events(spark, base).select("name", "event_ts")
    s = session_starts(ev, ["name"], "event_ts", gap_ms)
    return (s.groupBy("name", "session_start")
            .agg(F.max("event_ts").alias("_last"), F.count(F.lit(1)).alias("n"))
            .select("name", ms_to_ts(F.col("session_start")).alias("session_start"),
                    ms_to_ts(F.col("_last") + gap_ms).alias("session_end"), "n"))


# ------------------------------------------------------- copies, lateness, order

def dedupe_metric_events_query(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries collapsed: one row per distinct event message body."""
    ev = msg.decodable(msg.decode_messages(topic_log(spark, base), keep_value=True, topic=topics.EVENT_TOPIC),
                       "event")
    first = F.min_by(F.struct("partition", "offset", "id", "name", "event_ts"),
                     F.struct("broker_ts", "partition", "offset"))
    return (ev.groupBy("value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select("f.partition", "f.offset", "f.id", "f.name", "f.event_ts", "copies"))


def late_metric_events_query(spark: SparkSession, base: str, lateness_ms: int = 60_000) -> DataFrame:
    """Metric events that reached the topic more than ``lateness_ms`` after their envelope time."""
    ev = _events(spark, base).withColumn("lag_ms", F.try_subtract(F.unix_millis("broker_ts"), F.col("event_ts")))
    return (ev.filter(F.col("lag_ms") > lateness_ms)
            .select("partition", "offset", "name", "event_ts", "broker_ts", "lag_ms"))


def chronological_metric_events_query(spark: SparkSession, base: str) -> DataFrame:
    """All metric events in one total order by envelope time; ``seq`` numbers it."""
    ev = _events(spark, base).select("partition", "offset", "id", "name", "event_ts")
    return global_sequence(ev, ["event_ts", "id", "partition", "offset"], "seq")


def write_chronological(df: DataFrame, path: str) -> None:
    """Write rows sorted by seq so that reading the files in order follows seq."""
    df.orderBy("seq").write.mode("overwrite").parquet(path)


def topic_partition_summary_query(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, broker time range and content health."""
    d = msg.decode_messages(topic_log(spark, base), keep_value=True)
    return (d.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.min("broker_ts").alias("first_time"),
                 F.max("broker_ts").alias("last_time"), F.count_if(F.col("key").isNull()).alias("null_keys"),
                 F.count_if(F.col("value").isNull()).alias("tombstones"),
                 F.count_if(F.col("reason").isNotNull()).alias("undecodable")))


# ---------------------------------------------------------------- bounds

def _valid_updates(spark: SparkSession, base: str) -> DataFrame:
    return th.bound_updates(threshold_updates(topic_log(spark, base))).filter("valid")


def threshold_bound_history_query(spark: SparkSession, base: str) -> DataFrame:
    """Validity interval of every valid update: valid from its time until the next update of its metric."""
    u = (_valid_updates(spark, base).dropDuplicates(["name", "id"])
         .withColumn("_b", F.floor(F.col("ts") / F.lit(24 * HOUR_MS))))
    n = next_value(u, ["name"], ["ts", "id"], "ts", "_b", "valid_to")
    return n.select("name", F.col("id").alias("update_id"), F.col("ts").alias("valid_from"),
                    "valid_to", "lower", "upper")


def merge_current_bounds(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge valid updates into a table of the bounds in force per metric."""
    rows = batch.select("name", "lower", "upper", F.col("ts").alias("updated_ts"), F.col("id").alias("update_id"))
    return keep_latest(stored, rows, ["name"], ["updated_ts", "update_id"])


def upsert_current_bounds_query(spark: SparkSession, base: str) -> DataFrame:
    """Bounds in force per metric, from all valid updates;
    later increments go through :func:`merge_current_bounds` with the stored table."""
    return merge_current_bounds(None, _valid_updates(spark, base))


def merge_alert_rows(stored: DataFrame | None, run: DataFrame) -> DataFrame:
    """Merge one monitor run into the alerts table; a row of a later run replaces the stored one."""
    return replace_by_key(stored, run, ["partition", "offset"])


def merge_alerts_table_query(spark: SparkSession, base: str, runs: int = 3) -> DataFrame:
    """Alerts table with one row per event, built from overlapping monitor runs.

    Runs cover growing prefixes of each event partition's offsets (the way a
    monitor restarted from an old checkpoint re-reads), the last run being a
    full rerun; every run reads the threshold topic from its earliest offset.
    """
    ensure_checkpoint_dir(spark)
    rows = monitor_rows(judged_events(topic_log(spark, base))).checkpoint()
    top = rows.groupBy("partition").agg(F.max("offset").alias("_top"))
    rows = join_on(rows, top, ["partition"])
    batches = [rows.filter(F.col("offset") <= F.col("_top") * (i + 1) / runs).drop("_top") for i in range(runs)]
    return fold_batches(spark, scratch_path(spark, "alerts"), batches, merge_alert_rows)


# ------------------------------------------------------- learned bounds

def robust_bounds_by_trimming_query(spark: SparkSession, base: str) -> DataFrame:
    """Each metric's normal band from repeated three-sigma trimming."""
    return trimmed_bands(_finite_values(spark, base), "name", "value", k=3.0)


def daily_values(spark: SparkSession, base: str) -> DataFrame:
    return _finite_values(spark, base).withColumn("day", utc_day(F.col("event_ts")))


def derived_threshold_updates_query(spark: SparkSession, base: str, min_values: int = 10) -> DataFrame:
    """Daily bounds per metric: the 1st and 99th percentile (by rank) of the previous day's values."""
    q = exact_quantiles(daily_values(spark, base), ["name", "day"], "value", {"lower": 0.01, "upper": 0.99})
    return (q.filter(F.col("n") >= min_values)
            .select("name", F.date_add("day", 1).alias("day"), "lower", "upper", "n")
            .withColumn("valid_from", day_start_ms(F.col("day")))
            .select("name", "day", "valid_from", "lower", "upper", "n"))


def threshold_update_messages(derived: DataFrame) -> DataFrame:
    """Derived bounds as framed Avro threshold updates (schema 12) keyed by name."""
    data = F.create_map(F.lit(th.LOWER_KEY), F.col("lower").cast("string"),
                        F.lit(th.UPPER_KEY), F.col("upper").cast("string"))
    uid = F.sha2(F.concat_ws("/", F.col("name"), F.col("day").cast("string")), 256).substr(1, 32)
    value = avro.encode_envelope(avro.THRESHOLD_SCHEMA_ID, uid, F.col("name"), F.col("valid_from"), data)
    return derived.select(F.encode("name", "UTF-8").alias("key"), value.alias("value"))


def run_threshold_derivation(spark: SparkSession, base: str, topic_path: str) -> None:
    """Publish the bounds derived from each day's values, for the monitor to apply on
    the next day.  A rerun publishes only bounds that are new or have changed."""
    topics.write_topic(threshold_update_messages(derived_threshold_updates_query(spark, base)), topic_path,
                       topics.THRESHOLD_TOPIC, key="key", once=("value",))


def metric_mean_shift_query(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day shift of each metric's mean in units of the previous day's standard deviation."""
    d = (daily_values(spark, base).groupBy("name", "day")
         .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")))
    prev = d.select("name", F.date_add("day", 1).alias("day"), F.col("n").alias("_pn"),
                    F.col("mean").alias("_pm"), F.col("std").alias("_ps"))
    return (join_on(d, prev, ["name", "day"], "left")
            .withColumn("shift", F.when((F.col("_pn") >= 2) & (F.col("_ps") != 0),
                                        (F.col("mean") - F.col("_pm")) / F.col("_ps")))
            .select("name", "day", "n", "mean", "std", "shift"))


def learned_history(values: DataFrame) -> DataFrame:
    """What is known of each metric before each of its days, from all finite values of earlier days.

    Takes name, day and value; returns name, day, history (how many values),
    expected (their mean), spread (population standard deviation), least and
    largest.  Days are summed up first, so only one row per metric and day is
    windowed.  Means are taken relative to the metric's first one, which keeps
    small spreads of large values exact.
    """
    usable = F.when(is_finite(F.col("value")), F.col("value"))
    daily = values.groupBy("name", "day").agg(
        F.count(usable).alias("n"), F.avg(usable).alias("mean"), F.var_pop(usable).alias("var"),
        F.min(usable).alias("least"), F.max(usable).alias("largest"))
    by_day = Window.partitionBy("name").orderBy("day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    n, off = F.col("n"), F.col("mean") - F.col("first")
    return (daily.withColumn("first", F.first("mean", ignorenulls=True).over(whole))
            .select("name", "day", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("history"),
                    F.sum(n * off).over(earlier).alias("_off"),
                    F.sum(n * (F.col("var") + off * off)).over(earlier).alias("_square"),
                    F.min("least").over(earlier).alias("least"), F.max("largest").over(earlier).alias("largest"))
            .withColumn("_off", F.when(F.col("history") > 0, F.col("_off") / F.col("history")))
            .withColumn("_square", F.when(F.col("history") > 0, F.col("_square") / F.col("history")))
            .select("name", "day", "history", (F.col("first") + F.col("_off")).alias("expected"),
                    F.sqrt(F.greatest(F.lit(0.0), F.col("_square") - F.col("_off") * F.col("_off"))).alias("spread"),
                    "least", "largest"))


def learned_metric_baseline_query(spark: SparkSession, base: str, k: float = 3.0,
                                  min_history: int = 30) -> DataFrame:
    """Score every event against a baseline learned from its metric's earlier days.

    The baseline of a metric on a day is the mean and population standard
    deviation of all its finite values on earlier days.  Each event gets expected =
    that mean, the band expected +- k*std, its z-score and whether it falls outside
    the band; days with fewer than ``min_history`` earlier values have no baseline.
    """
    ensure_checkpoint_dir(spark)
    ev = (_events(spark, base).filter(is_finite(F.col("value")))
          .withColumn("day", utc_day(F.col("event_ts")))
          .select("partition", "offset", "name", "event_ts", "day", "value")
          .checkpoint())
    hist = (learned_history(ev).filter(F.col("history") >= min_history)
            .select("name", "day", "expected", "spread"))
    z = F.when(F.col("spread") > 0, (F.col("value") - F.col("expected")) / F.col("spread"))
    return (join_on(ev, hist, ["name", "day"], "left")
            .select("partition", "offset", "name", "event_ts", "value", "expected",
                    (F.col("expected") - F.lit(k) * F.col("spread")).alias("lower"),
                    (F.col("expected") + F.lit(k) * F.col("spread")).alias("upper"),
                    z.alias("z"),
                    F.when(F.col("expected").isNotNull(), F.coalesce(F.abs(z) > k, F.col("value") != F.col("expected")))
                    .alias("anomalous")))


def baseline_threshold_agreement_query(spark: SparkSession, base: str) -> DataFrame:
    """How the learned baseline and the published thresholds agree, per metric.

    Over events that both judge (a finite value, bounds in force and a learned
    baseline for the day): events, threshold breaches, baseline anomalies, and
    how many were flagged by both, by the thresholds only and by the baseline
    only.  Both inputs are keyed by (partition, offset), so the comparison is
    one equi-join.
    """
    judged = (judged_events(topic_log(spark, base))
              .filter(is_finite(F.col("value")) & F.col("lower").isNotNull())
              .select("partition", "offset", "name", F.col("status").isNotNull().alias("_t")))
    learned = (learned_metric_baseline_query(spark, base).filter(F.col("anomalous").isNotNull())
               .select("partition", "offset", F.col("anomalous").alias("_b")))
    both = join_on(judged, learned, ["partition", "offset"])
    t, b = F.col("_t"), F.col("_b")
    return both.groupBy("name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(t).alias("threshold_breaches"),
        F.count_if(b).alias("baseline_anomalies"), F.count_if(t & b).alias("both"),
        F.count_if(t & ~b).alias("threshold_only"), F.count_if(~t & b).alias("baseline_only"))
