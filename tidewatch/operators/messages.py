"""Decoding topic messages into envelopes, and sorting out the ones that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions import avro

KIND_BY_SCHEMA = {avro.EVENT_SCHEMA_ID: "event", avro.THRESHOLD_SCHEMA_ID: "threshold"}


def decode_messages(log: DataFrame, keep_value: bool = False, topic: str | None = None) -> DataFrame:
    """Topic rows -> one row per message with the decoded envelope.

    Columns: topic, partition, offset, key, broker_ts (and value when
    ``keep_value``), reason (null when the message decodes), kind ('event' for
    schema 11, 'threshold' for 12), id, name, event_ts (envelope epoch ms), data.
    The value column is only shipped to Python once, inside the decoder.
    ``topic`` restricts the log before decoding, so that filter reaches the scan.
    """
    if topic is not None:
        log = log.filter(F.col("topic") == topic)
    d = avro.decode_envelope(F.col("value"))
    sid = F.col("_d.schema_id")
    kind = F.when(sid == avro.EVENT_SCHEMA_ID, "event").when(sid == avro.THRESHOLD_SCHEMA_ID, "threshold")
    cols = [F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"),
            F.col("timestamp").alias("broker_ts")]
    if keep_value:
        cols.append(F.col("value"))
    return (log.withColumn("_d", d)
            .select(*cols, F.col("_d.reason").alias("reason"),
                    F.when(F.col("_d.reason").isNull(), kind).alias("kind"),
                    F.col("_d.id").alias("id"), F.col("_d.name").alias("name"),
                    F.col("_d.timestamp").alias("event_ts"), F.col("_d.data").alias("data")))


def decodable(decoded: DataFrame, kind: str | None = None, topic: str | None = None) -> DataFrame:
    out = decoded.filter(F.col("reason").isNull())
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    if topic is not None:
        out = out.filter(F.col("topic") == topic)
    return out


def undecodable(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNotNull())


def to_json_messages(df: DataFrame, key: str | None = None, options: dict | None = None) -> DataFrame:
    """One JSON message per row (all columns), nulls written as null; a null
    record gives a null value.  Returns (key, value) ready for a topic sink."""
    opts = {"ignoreNullFields": "false", **(options or {})}
    k = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), F.to_json(F.struct(*df.columns), opts).cast("binary").alias("value"))


def from_json_messages(messages: DataFrame, schema, value: str = "value", options: dict | None = None) -> DataFrame:
    """JSON message values -> typed rows with ``schema``; a null value gives a null record."""
    return messages.select(F.from_json(F.col(value).cast("string"), schema, options or {}).alias("_r")).select("_r.*")


def to_avro_messages(envelopes: DataFrame, schema_id: int, key: str | None = None) -> DataFrame:
    """Envelope rows (id, name, timestamp, data) -> framed Avro (key, value)."""
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    value = avro.encode_envelope(schema_id, F.col("id"), F.col("name"), F.col("timestamp"), F.col("data"))
    return envelopes.select(k.alias("key"), value.alias("value"))
