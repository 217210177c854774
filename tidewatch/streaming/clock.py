"""A watermark that tells how far a stream has come without dropping what arrives behind it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.streaming.engine import file_stream

CLOCK = "clock"
#: A time past everything that a closing row lets go.
END_OF_TIME = "9000-01-01 00:00:00"


def with_clock(rows: DataFrame, ts: Column, delay: str, use: Column | None = None) -> DataFrame:
    """``rows`` under a watermark ``delay`` behind the latest ``ts``, none of them ever late.

    Spark drops rows that lie behind the watermark before stateful operators see them.  So
    each row here yields a clock row, which only moves the watermark, and the row itself,
    whose event-time column ``clock`` is null and therefore never late.  ``use`` selects the
    rows to keep while all move the clock; a filter after this call would instead be pushed
    below the watermark and hold the clock back.
    """
    ts = F.coalesce(ts, F.timestamp_seconds(F.lit(0)))
    both, tick = F.array(ts, F.lit(None).cast("timestamp")), F.array(ts)
    clock = both if use is None else F.when(use, both).otherwise(tick)
    return rows.withColumn(CLOCK, F.explode(clock)).withWatermark(CLOCK, delay).filter(F.col(CLOCK).isNull())


def closable(stream: DataFrame, folder: str) -> DataFrame:
    """``stream`` and whatever :func:`close` puts into ``folder``, which may still be empty."""
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("append").parquet(folder)
    return stream.unionByName(file_stream(spark, folder, stream.schema))


def close(spark: SparkSession, folder: str, schema: StructType, **values: Column) -> None:
    """Add a row that is null but for ``values``.  Carrying :data:`END_OF_TIME`, it moves the watermark
    past everything, so that a stream without further input gives out what it still holds."""
    row = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    spark.range(1).select(*row).write.mode("append").parquet(folder)
