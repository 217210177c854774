"""Experiment observations: per-variant windowed averages and the gap between
treatment and control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.numeric import is_finite
from tidewatch.operators.windows import windowed_mean
from tidewatch.sources import tables

OBSERVATIONS = "variant_observations"


def usable(measure: Column) -> Column:
    return measure.isNotNull() & ~F.isnan(measure)


def variant_average_query(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum and mean of cev per variant per one-second window."""
    return windowed_mean(tables.read_table(spark, base, OBSERVATIONS), "variant", "cev", "ts", "1 second")


def variant_mean_gap_query(spark: SparkSession, base: str, control: str = "control",
                           treatment: str = "treatment") -> DataFrame:
    """Hourly treatment mean minus control mean, for hours where both have data."""
    obs = (tables.read_table(spark, base, OBSERVATIONS)
           .filter(usable(F.col("cev")) & F.col("variant").isin(control, treatment)))
    c = F.col("variant") == control
    t = F.col("variant") == treatment
    return (obs.groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count_if(c).alias("control_n"), F.count_if(t).alias("treatment_n"),
                 F.avg(F.when(c, F.col("cev"))).alias("control_mean"),
                 F.avg(F.when(t, F.col("cev"))).alias("treatment_mean"))
            .filter((F.col("control_n") > 0) & (F.col("treatment_n") > 0))
            .select(F.col("w.start").alias("window_start"), "control_n", "treatment_n", "control_mean",
                    "treatment_mean", (F.col("treatment_mean") - F.col("control_mean")).alias("gap")))


def variant_effect_by_product_query(spark: SparkSession, base: str, control: str = "control",
                                    treatment: str = "treatment") -> DataFrame:
    """Per product, treatment mean minus control mean, and that effect in units of its standard error.

    Products with fewer than two finite measures in either variant show no noise and are left out.
    """
    obs = (tables.read_table(spark, base, OBSERVATIONS)
           .filter(is_finite(F.col("cev")) & F.col("variant").isin(control, treatment)))
    c = F.when(F.col("variant") == control, F.col("cev"))
    t = F.when(F.col("variant") == treatment, F.col("cev"))
    return (obs.groupBy("product")
            .agg(F.count(c).alias("control_n"), F.count(t).alias("treatment_n"),
                 F.avg(c).alias("control_mean"), F.avg(t).alias("treatment_mean"),
                 F.var_samp(c).alias("_c"), F.var_samp(t).alias("_t"))
            .filter((F.col("control_n") >= 2) & (F.col("treatment_n") >= 2))
            .withColumn("effect", F.col("treatment_mean") - F.col("control_mean"))
            .withColumn("std_error", F.sqrt(F.col("_c") / F.col("control_n") + F.col("_t") / F.col("treatment_n")))
            .withColumn("t", F.when(F.col("std_error") > 0, F.col("effect") / F.col("std_error")))
            .drop("_c", "_t"))


# Expected results in DuckDB SQL (used by the tests).  DuckDB does not treat every
# NaN bit pattern read from Parquet as NaN, so NaN is recognised by its text form.
VARIANT_AVERAGE_SQL = """
SELECT variant,
       make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start,
       make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS window_end,
       count(*) AS "count", sum(cev) AS "sum", sum(cev) / count(*) AS mean
FROM variant_observations WHERE cev IS NOT NULL AND CAST(cev AS VARCHAR) NOT ILIKE '%nan%'
GROUP BY variant, epoch_us(ts) // 1000000
"""

VARIANT_MEAN_GAP_SQL = """
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       count(*) FILTER (WHERE variant = 'control') AS control_n,
       count(*) FILTER (WHERE variant = 'treatment') AS treatment_n,
       avg(cev) FILTER (WHERE variant = 'control') AS control_mean,
       avg(cev) FILTER (WHERE variant = 'treatment') AS treatment_mean,
       avg(cev) FILTER (WHERE variant = 'treatment') - avg(cev) FILTER (WHERE variant = 'control') AS gap
FROM variant_observations
WHERE cev IS NOT NULL AND CAST(cev AS VARCHAR) NOT ILIKE '%nan%' AND variant IN ('control', 'treatment')
GROUP BY epoch_us(ts) // 3600000000
HAVING count(*) FILTER (WHERE variant = 'control') > 0 AND count(*) FILTER (WHERE variant = 'treatment') > 0
"""

VARIANT_EFFECT_BY_PRODUCT_SQL = """
WITH per_product AS (
    SELECT product, count(*) FILTER (WHERE variant = 'control') AS control_n,
           count(*) FILTER (WHERE variant = 'treatment') AS treatment_n,
           avg(cev) FILTER (WHERE variant = 'control') AS control_mean,
           avg(cev) FILTER (WHERE variant = 'treatment') AS treatment_mean,
           var_samp(cev) FILTER (WHERE variant = 'control') AS c,
           var_samp(cev) FILTER (WHERE variant = 'treatment') AS t
    FROM (SELECT * FROM variant_observations
          WHERE variant IN ('control', 'treatment') AND cev IS NOT NULL
            AND NOT regexp_matches(CAST(cev AS VARCHAR), '(?i)nan|inf'))
    GROUP BY product)
SELECT product, control_n, treatment_n, control_mean, treatment_mean, treatment_mean - control_mean AS effect,
       sqrt(c / control_n + t / treatment_n) AS std_error,
       (treatment_mean - control_mean) / nullif(sqrt(c / control_n + t / treatment_n), 0) AS t
FROM per_product WHERE control_n >= 2 AND treatment_n >= 2
"""
