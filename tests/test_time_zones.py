"""Results are instants and dates that do not depend on the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.plans import metrics, sensors, text
from tidewatch.streaming import runs
from tests.conftest import sf_dir


def as_numbers(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.unix_date(f.name).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
            for f in df.schema.fields]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("query", [text.windowed_word_count_query,
                                   sensors.device_minute_hot_counts_query, metrics.metric_mean_shift_query,
                                   runs.sequence_matches_stream_query])
def test_same_result_in_another_session_zone(spark, query):
    base = sf_dir("sf0.01")
    utc = as_numbers(query(spark, base))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = as_numbers(query(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
