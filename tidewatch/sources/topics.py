"""Topic sources and sinks.

A topic row has the shape a Kafka source returns: ``key binary, value binary,
topic string, partition int, offset bigint, timestamp timestamp``.  With the
Kafka connector on the class path, :func:`read_topic_stream` and
:func:`write_topic` talk to brokers; otherwise a topic is a folder (or table)
of Parquet files with the same row shape, which executors scan in parallel and
which a stream can replay from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.sources.tables import read_if_there

TOPIC_ROW = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

#: Column of a topic folder that identifies the source of a message (see :func:`write_topic`).
ORIGIN = "origin"

EVENT_TOPIC = "metric.events"
THRESHOLD_TOPIC = "metric.thresholds"
ALERT_TOPIC = "alerts.topic"
TELEMETRY_TOPIC = "system-events"


def messages_of(log: DataFrame, topic: str | None) -> DataFrame:
    """Rows of one topic of a topic log (all rows when ``topic`` is None)."""
    return log if topic is None else log.filter(F.col("topic") == topic)


def read_topic(spark: SparkSession, path: str, topic: str | None = None,
               kafka_options: dict | None = None) -> DataFrame:
    """Batch scan of a topic from its earliest offset.

    ``kafka_options`` (``kafka.bootstrap.servers`` and friends) selects the
    Kafka connector; otherwise ``path`` holds topic rows as Parquet.
    """
    if kafka_options:
        reader = spark.read.format("kafka").options(**kafka_options)
        if topic:
            reader = reader.option("subscribe", topic)
        return reader.option("startingOffsets", "earliest").load()
    return messages_of(spark.read.schema(TOPIC_ROW).parquet(path), topic)


def read_topic_stream(spark: SparkSession, path: str, topic: str | None = None,
                      kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a topic from its earliest offset."""
    if kafka_options:
        reader = spark.readStream.format("kafka").options(**kafka_options)
        if topic:
            reader = reader.option("subscribe", topic)
        return reader.option("startingOffsets", "earliest").load()
    reader = spark.readStream.schema(TOPIC_ROW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return messages_of(reader.parquet(path), topic)


def as_topic_rows(df: DataFrame, topic: str, key: str | None = None, value: str = "value",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape ``df`` as (key, value, topic) rows ready for a topic sink; ``keep`` names further columns."""
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.col(value).cast("binary").alias("value"), F.lit(topic).alias("topic"),
                     *keep)


def with_positions(rows: DataFrame, append: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Topic rows with the partition, offset and timestamp that a broker would add; ``keep`` names further columns.

    Each task writes a partition of its own, and the offsets of the n-th append
    follow those of all earlier ones; like a broker's they may have gaps.
    """
    place = F.monotonically_increasing_id()  # the task in the upper bits, its row count in the lower 33
    return rows.select("key", "value", "topic", F.shiftright(place, 33).cast("int").alias("partition"),
                       (place % (1 << 33) + (append << 33)).alias("offset"),
                       F.current_timestamp().alias("timestamp"), *keep)


def write_topic(df: DataFrame, path: str, topic: str, key: str | None = None, value: str = "value",
                kafka_options: dict | None = None, once: tuple[str, ...] = (), order: tuple[str, ...] = ()) -> None:
    """Append messages to a topic (batch).

    ``order`` names columns of ``df`` (other than key, value and topic) that sort
    the messages: read by partition and offset, a topic folder returns that order.
    ``once`` names columns of ``df`` that tell messages apart, such as the file and
    line that they come from.  Messages that the topic folder already holds are then
    left out, so that a job can run again, while equal messages from different lines
    are all kept.  The folder stores a digest of these columns as ``origin``.
    """
    if once:
        df = df.withColumn(ORIGIN, F.unhex(F.sha2(F.to_json(F.struct(*once)), 256)))
    rows = as_topic_rows(df, topic, key, value, (*order, ORIGIN) if once else order)
    if kafka_options:
        (rows.orderBy(*order) if order else rows).drop(*order, ORIGIN).write.format("kafka").options(**kafka_options).save()
        return
    there = read_if_there(df.sparkSession, path, T.StructType([*TOPIC_ROW.fields]).add(ORIGIN, T.BinaryType()))
    if once:
        rows = rows.join(there.filter(F.col("topic") == topic).select(ORIGIN), ORIGIN, "left_anti")
    if order:
        rows = rows.orderBy(*order)
    last = there.agg(F.max("offset")).first()[0]
    with_positions(rows, 0 if last is None else (last >> 33) + 1, (ORIGIN,) if once else ()).write.mode("append").parquet(path)
