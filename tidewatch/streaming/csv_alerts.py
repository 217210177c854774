"""Metric CSV files followed from their arrival in a folder to an alert.

Files are found as they land.  Every accepted line is published as a metric event and
judged by the bounds that its metric has at that moment, which are read from a stored
table, so bounds merged into it later hold for the files that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewatch.functions import avro
from tidewatch.functions import fields as fl
from tidewatch.functions.numeric import nan_to_null
from tidewatch.operators import thresholds as th
from tidewatch.operators.keyed import join_on
from tidewatch.plans import replay
from tidewatch.sources import topics
from tidewatch.sources.files import number_lines
from tidewatch.streaming.engine import read_batches, start, write_batch

JUDGED = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType()), T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("timestamp", T.LongType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())), T.StructField("value", T.DoubleType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()), T.StructField("status", T.StringType())])


def csv_alerts_job(lines: DataFrame, bounds: str, out: str, events_out: str, alerts_out: str, quarantine: str,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish and judge the lines of metric CSV files as they arrive.

    ``lines`` is a stream of :func:`tidewatch.sources.files.read_file_lines`, and ``bounds`` the
    path of a table with one row (name, lower, upper) per metric.  Each batch writes its judged
    events to ``out``, framed Avro events and alerts to the two topic folders, and rejected lines
    to ``quarantine``.  Event ids and times follow from the file, so a batch that is run again
    after a failure writes the same messages in place of its earlier ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            classified = replay.classify_csv_lines(number_lines(batch))
            events = replay.csv_envelopes(classified, F.unix_millis("modified")).withColumn("value", th.payload_number(th.VALUE_KEY))
            known = spark.read.parquet(bounds).select("name", "lower", "upper")
            write_batch(th.judge(join_on(events, known, ["name"], "left")).select(*JUDGED.names), out, batch_id)
            rejected = fl.rows_where(classified, F.col("role") == "rejected").select("file", "line_no", "value")
            write_batch(rejected, quarantine, batch_id)
        finally:
            batch.unpersist()
        judged = spark.read.schema(JUDGED).parquet(f"{out}/batch={batch_id}")
        messages = topics.as_topic_rows(replay.event_messages(judged), topics.EVENT_TOPIC, key="key")
        write_batch(topics.with_positions(messages, batch_id), events_out, batch_id)
        alerts = th.to_alerts(judged, id_cols=("file", "line_no"), ts="timestamp").select(avro.encode_envelope(
            avro.ALERT_SCHEMA_ID, F.col("id"), F.col("name"), F.col("timestamp"), F.col("data")).alias("value"))
        write_batch(topics.with_positions(topics.as_topic_rows(alerts, topics.ALERT_TOPIC), batch_id), alerts_out, batch_id)
    return start(lines, handle, checkpoint, trigger)


def csv_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    """Every accepted line with its value, the bounds that it was judged by, and its status; NaN shows as null."""
    return read_batches(spark, out, JUDGED).select(
        "file", "line_no", "name", nan_to_null(F.col("value")).alias("value"), nan_to_null(F.col("lower")).alias("lower_bound"),
        nan_to_null(F.col("upper")).alias("upper_bound"), "status")
