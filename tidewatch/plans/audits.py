"""Audits of the metric log: what the monitor cannot see, how soon new bounds take
effect, and how metrics drift away from their past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.numeric import is_finite, nan_to_null
from tidewatch.functions.times import ms_to_ts, utc_day
from tidewatch.operators.asof import asof_latest
from tidewatch.operators.keyed import join_on
from tidewatch.operators.ordering import next_value
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.operators.running import running
from tidewatch.operators.thresholds import valid_bounds
from tidewatch.plans.metrics import HOUR_MS, daily_values, derived_threshold_updates_query, learned_history
from tidewatch.plans.monitor import judged_events, metric_events, threshold_updates, topic_log
from tidewatch.session import ensure_checkpoint_dir

_LONGEST = (1 << 63) - 1


def _time_between(start: Column, end: Column) -> Column:
    """``end - start``; a difference that no long can hold counts as the largest long."""
    return F.when(start.isNotNull() & end.isNotNull(), F.coalesce(F.try_subtract(end, start), F.lit(_LONGEST)))


def monitor_blind_spots_query(spark: SparkSession, base: str) -> DataFrame:
    """Per metric, how many events the threshold monitor cannot judge soundly.

    Each event counts once, for the first reason that applies: no bounds in force,
    no numeric value, a bound that is NaN and never fires, or bounds in the wrong
    order, which fire for every value.
    """
    lower, upper = F.col("lower"), F.col("upper")
    reason = (F.when(lower.isNull(), "no_bounds").when(nan_to_null(F.col("value")).isNull(), "no_value")
              .when(F.isnan(lower) | F.isnan(upper), "nan_bound").when(lower >= upper, "inverted").otherwise("sound"))
    counts = [F.count_if(F.col("_reason") == r).alias(r)
              for r in ("no_bounds", "no_value", "nan_bound", "inverted", "sound")]
    return (judged_events(topic_log(spark, base)).withColumn("_reason", reason)
            .groupBy("name").agg(F.count(F.lit(1)).alias("events"), *counts))


def metric_silences_query(spark: SparkSession, base: str, factor: int = 10, min_gaps: int = 10) -> DataFrame:
    """Times in which a metric reported nothing for over ``factor`` times its median gap.

    A monitor that reacts to events cannot notice these.  A metric that has not
    resumed is compared with the newest event of all metrics.  Metrics with fewer
    than ``min_gaps`` gaps have no usual gap and are left out.
    """
    ensure_checkpoint_dir(spark)
    times = (metric_events(topic_log(spark, base)).select("name", "event_ts").distinct()
             .withColumn("_hour", F.floor(F.col("event_ts") / F.lit(HOUR_MS))))
    gaps = (next_value(times, ["name"], ["event_ts"], "event_ts", "_hour", "resumed_at")
            .withColumn("gap", _time_between(F.col("event_ts"), F.col("resumed_at")))
            .select("name", "event_ts", "resumed_at", "gap").checkpoint())
    usual = (exact_quantiles(gaps.filter("gap IS NOT NULL"), ["name"], "gap", {"usual_gap_ms": 0.5})
             .filter(F.col("n") >= min_gaps).select("name", "usual_gap_ms"))
    newest = F.lit(gaps.agg(F.max("event_ts")).first()[0]).cast("long")
    silence = F.coalesce(F.col("gap"), _time_between(F.col("event_ts"), newest))
    return (join_on(gaps, usual, ["name"])
            .withColumn("silence_ms", silence)
            .filter(F.col("silence_ms").cast("decimal(20,0)") > F.col("usual_gap_ms").cast("decimal(20,0)") * factor)
            .select("name", F.col("event_ts").alias("silent_from"), "resumed_at", "silence_ms", "usual_gap_ms"))


def event_disorder_by_partition_query(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition, how far event time runs backwards in offset order.

    An event's delay is the time by which it trails the newest event before it;
    the high percentiles say which lateness a streaming job has to allow.
    """
    ensure_checkpoint_dir(spark)
    events = (metric_events(topic_log(spark, base))
              .select("partition", "offset", "event_ts", F.col("event_ts").alias("_newest")))
    delays = (running(events, ["partition"], ["offset"], ["_newest"], combine="max")
              .select("partition", _time_between(F.col("event_ts"), F.col("_newest")).alias("delay")).checkpoint())
    ranks = exact_quantiles(delays, ["partition"], "delay", {"delay_99_ms": 0.99, "delay_999_ms": 0.999})
    totals = delays.groupBy("partition").agg(F.count_if(F.col("delay") > 0).alias("behind"),
                                             F.max("delay").alias("max_delay_ms"))
    return join_on(ranks, totals, ["partition"]).select(
        "partition", F.col("n").alias("events"), "behind", "delay_99_ms", "delay_999_ms", "max_delay_ms")


def threshold_update_lag_query(spark: SparkSession, base: str) -> DataFrame:
    """For each derived daily threshold, the first event it judges and how long that took.

    Derived thresholds stand beside the published ones and win ties in time.  One
    that another update replaced before any event came has no first event.
    """
    ensure_checkpoint_dir(spark)
    log = topic_log(spark, base)
    derived = derived_threshold_updates_query(spark, base).select("name", "day", "valid_from").checkpoint()
    published = valid_bounds(threshold_updates(log)).select("name", "ts", F.lit(0).alias("derived")).distinct()
    updates = (published.unionByName(derived.select("name", F.col("valid_from").alias("ts"), F.lit(1).alias("derived")))
               .withColumn("valid_from", F.col("ts")).checkpoint())
    events = metric_events(log).select("name", "event_ts").distinct().checkpoint()
    judged = asof_latest(events, updates, ["name"], "event_ts", "ts", ["derived"], ["valid_from", "derived"])
    first = (judged.filter(F.col("derived") == 1).groupBy("name", "valid_from")
             .agg(F.min("event_ts").alias("first_event_ts")))
    return (join_on(derived, first, ["name", "valid_from"], "left")
            .withColumn("lag_ms", F.col("first_event_ts") - F.col("valid_from")))


def metric_band_violations_hourly_query(spark: SparkSession, base: str, k: float = 3.0,
                                        min_history: int = 10) -> DataFrame:
    """Per metric and hour, events outside the learned band next to threshold breaches.

    The band is ``k`` standard deviations around the mean of all finite values of
    earlier days.  Where these values are all equal, or too large for their mean to
    be a number, it is their range.
    """
    ensure_checkpoint_dir(spark)
    events = (judged_events(topic_log(spark, base)).select("name", "event_ts", "value", "status")
              .withColumn("day", utc_day(F.col("event_ts"))).checkpoint())
    low, high = (F.col("expected") + F.lit(s * k) * F.col("spread") for s in (-1, 1))
    usable = is_finite(low) & is_finite(high) & (F.col("least") < F.col("largest"))
    bands = (learned_history(events).filter(F.col("history") >= min_history)
             .select("name", "day", F.when(usable, low).otherwise(F.col("least")).alias("band_lower"),
                     F.when(usable, high).otherwise(F.col("largest")).alias("band_upper")))
    value = nan_to_null(F.col("value"))
    outside = F.coalesce((value < F.col("band_lower")) | (value > F.col("band_upper")), F.lit(False))
    return (join_on(events, bands, ["name", "day"], "left").withColumn("_outside", outside)
            .groupBy("name", F.window(ms_to_ts(F.col("event_ts")), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.count("status").alias("breaches"),
                 F.max("band_lower").alias("band_lower"), F.max("band_upper").alias("band_upper"),
                 F.count_if("_outside").alias("_n"))
            .select("name", F.col("w.start").alias("window_start"), "events", "breaches", "band_lower", "band_upper",
                    F.when(F.col("band_lower").isNotNull(), F.col("_n")).alias("outside")))


def metric_distribution_shift_query(spark: SparkSession, base: str) -> DataFrame:
    """Per metric and day, the Kolmogorov-Smirnov distance to the previous day's values.

    That is the largest difference between the shares of both days' values up to
    any number, which also shows changes that leave the mean where it was.  Values
    are counted first, so only distinct values are sorted.
    """
    counts = (daily_values(spark, base).filter(F.col("day").isNotNull())
              .groupBy("name", "day", "value").agg(F.count(F.lit(1)).alias("c")))
    none = F.lit(0).cast("long")
    both = (counts.select("name", "day", "value", F.col("c").alias("now"), none.alias("before"))
            .unionByName(counts.select("name", F.date_add("day", 1).alias("day"), "value", none.alias("now"),
                                       F.col("c").alias("before")))
            .groupBy("name", "day", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    upto = running(both, ["name", "day"], ["value"], ["now", "before"])
    sizes = (upto.groupBy("name", "day").agg(F.max("now").alias("n"), F.max("before").alias("previous_n"))
             .filter(F.col("n") > 0))
    apart = F.when(F.col("previous_n") > 0,
                   F.abs(F.col("now") / F.col("n") - F.col("before") / F.col("previous_n")))
    return (join_on(upto, sizes, ["name", "day"]).groupBy("name", "day", "n", "previous_n")
            .agg(F.max(apart).alias("distance")))
