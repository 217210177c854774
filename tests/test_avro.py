"""Avro framing: known bytes, round trips through the decoder, damaged input."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewatch.functions import avro
from tidewatch.operators import messages as msg
from tidewatch.plans import monitor, replay
from tests.conftest import sf_dir
from tests.envelopes import decode
from tests.test_monitor import expected_monitor

# The envelope ("e1", "ocr", 1704067200000, {"VALUE": "23"}) under schema id 1.
KNOWN_BODY = bytes.fromhex("04 65 31 06 6f 63 72 80 d0 8f a5 98 63 02 0a 56 41 4c 55 45 04 32 33 00")


def test_encoder_matches_known_bytes(spark):
    df = spark.createDataFrame([("e1", "ocr", 1704067200000)], "id string, name string, ts long")
    row = df.select(avro.encode_envelope(1, F.col("id"), F.col("name"), F.col("ts"),
                                         F.create_map(F.lit("VALUE"), F.lit("23"))).alias("v")).first()
    assert bytes(row.v) == bytes.fromhex("0000000001") + KNOWN_BODY


def test_decoder_classifies_damage(spark):
    good = bytes.fromhex("000000000b") + KNOWN_BODY
    # Damaged messages made up for the test.
    cases = [
        (1, good, None), (2, None, "null_value"), (3, b"\x01" + good[1:], "bad_magic"), (4, b"\x00\x00", "bad_magic"),
        (5, bytes.fromhex("0000000063") + KNOWN_BODY, "unknown_schema"), (6, good[:-3], "bad_body"),
        (7, good + b"\x00", "bad_body"),
        (8, bytes.fromhex("000000000c") + KNOWN_BODY[:3] + b"\x04\xff\xfe" + KNOWN_BODY[7:], "bad_body"),
    ]
    df = spark.createDataFrame([(b if b is None else bytearray(b), i) for i, b, _ in cases], "value binary, offset long")
    log = df.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                    F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"))
    got = {r.offset: r.reason for r in msg.decode_messages(log).collect()}
    assert got == {i: want for i, _, want in cases}
    assert decode(good)[0] is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alert_messages_decode_back(spark, scale):
    base = sf_dir(scale)
    mon = expected_monitor(base)
    rows = monitor.encode_alert_messages_query(spark, base).collect()
    assert len(rows) == len(mon)
    ids = set()
    for r in rows:
        reason, sid, id_, name, ts, data = decode_alert(bytes(r.value))
        _, ename, ets, _, _, _, status = mon[(r.source_partition, r.source_offset)]
        assert (reason, sid, name, ts) == (None, 13, ename, ets)
        assert data == ({"STATUS": status} if status else {})
        assert r.key is None
        ids.add(id_)
    assert len(ids) == len(rows)
    again = {(r.source_partition, r.source_offset): bytes(r.value)
             for r in monitor.encode_alert_messages_query(spark, base).collect()}
    assert again == {(r.source_partition, r.source_offset): bytes(r.value) for r in rows}


def decode_alert(v):
    # Re-label the alert schema id so the two-id test decoder accepts the body.
    out = decode(v[:1] + bytes.fromhex("0000000b") + v[5:])
    return (out[0], 13 if v[1:5] == bytes.fromhex("0000000d") else None) + out[2:]


def test_replayed_events_encode(spark):
    base = sf_dir("sf0.01")
    rows = {(r.file, r.line_no): r for r in replay.timed_metric_replay_query(spark, base).collect()}
    enc = replay.encode_replayed_events_query(spark, base).collect()
    assert len(enc) == len(rows)
    for e in enc:
        r = rows[(e.file, e.line_no)]
        assert bytes(e.key) == r.name.encode("utf-8")
        assert decode(bytes(e.value)) == (None, 11, r.id, r.name, r.timestamp, {"VALUE": r.value})
