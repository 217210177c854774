"""A final line terminator is part of the text, not its end (made-up damaged lines)."""

from pyspark.sql import functions as F

from tidewatch.functions import fields
import pyarrow as pa
from tidewatch.functions.numeric import parse_number
from tidewatch.functions.text import space_tokens
from tidewatch.plans.sensors import merge_latest_readings


def test_patterns_end_at_the_very_end(spark):
    row = spark.range(1).select(
        space_tokens(F.lit("abc  \r")).alias("words"), space_tokens(F.lit("abc  ")).alias("trimmed"),
        fields.as_int(F.lit("4\r"))[0].alias("damaged"), fields.as_int(F.lit("4"))[0].alias("whole")).first()
    assert row["words"] == ["abc", "", "\r"] and row["trimmed"] == ["abc"]
    assert row["damaged"] is None and row["whole"] == 4
    assert spark.range(1).select(parse_number(F.lit("1.5"))).first()[0] == 1.5


def test_readings_out_of_range_are_kept(spark):
    rows = [(1, 50.0, 2**62), (1, 60.0, 1000), (2, 70.0, -(2**62))]
    got = merge_latest_readings(None, spark.createDataFrame(rows, "device_id int, temp double, timestamp long"))
    assert sorted(map(tuple, got.collect())) == [(1, 50.0, 2**62, 2), (2, 70.0, -(2**62), 1)]
