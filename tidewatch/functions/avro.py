"""Registry-framed Avro envelopes.

A framed message is byte 0x00, a four-byte big-endian schema id, then one Avro
binary record.  Every record this library reads or writes has the same layout::

    id string, name string, timestamp long (epoch ms), data map<string,string>

Encoding is written with built-in expressions (zigzag varints unrolled into at
most ten bytes), so it runs inside whole-stage codegen.  Decoding works on whole
Arrow batches on the executors (see :mod:`tidewatch.functions.avro_columns`).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.avro_columns import decode_frames

EVENT_SCHEMA_ID = 11
THRESHOLD_SCHEMA_ID = 12
ALERT_SCHEMA_ID = 13

# ---------------------------------------------------------------- encoding


def _hex_byte(c: Column) -> Column:
    return F.lpad(F.hex(c), 2, "0")


def avro_long(n: Column) -> Column:
    """Zigzag varint encoding of a long, as binary."""
    n = n.cast("long")
    zz = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    chunks = []
    for i in range(10):
        rest = F.shiftrightunsigned(zz, 7 * i)
        # Shift counts wrap at 64 on the JVM, so the tenth byte never continues.
        more = (F.shiftrightunsigned(zz, 7 * (i + 1)) != 0) if 7 * (i + 1) < 64 else F.lit(False)
        byte = rest.bitwiseAND(0x7F).bitwiseOR(F.when(more, 0x80).otherwise(0))
        present = F.lit(True) if i == 0 else (rest != 0)
        chunks.append(F.when(present, _hex_byte(byte)).otherwise(F.lit("")))
    return F.unhex(F.concat(*chunks))


def avro_string(s: Column) -> Column:
    """Length-prefixed UTF-8 string."""
    return F.concat(avro_long(F.octet_length(s)), F.encode(s, "UTF-8"))


def avro_string_map(m: Column) -> Column:
    """A map<string,string> as one block (entries in key order) and the end marker.

    The empty map is the single end byte.
    """
    entries = F.array_sort(F.map_entries(m))
    body = F.aggregate(entries, F.unhex(F.lit("")),
                       lambda acc, e: F.concat(acc, avro_string(e["key"]), avro_string(e["value"])))
    return F.when(F.size(m) == 0, F.unhex(F.lit("00"))).otherwise(
        F.concat(avro_long(F.size(m)), body, F.unhex(F.lit("00"))))


def envelope_body(id_: Column, name: Column, ts_ms: Column, data: Column) -> Column:
    return F.concat(avro_string(id_), avro_string(name), avro_long(ts_ms), avro_string_map(data))


def frame(schema_id: int, body: Column) -> Column:
    """Prefix a record with the magic byte and the big-endian schema id."""
    return F.concat(F.unhex(F.lit(f"00{schema_id:08x}")), body)


def encode_envelope(schema_id: int, id_: Column, name: Column, ts_ms: Column, data: Column) -> Column:
    return frame(schema_id, envelope_body(id_, name, ts_ms, data))


# ---------------------------------------------------------------- decoding

DECODED_TYPE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("data", T.MapType(T.StringType(), T.StringType())),
])


def decode_envelope(value: Column, schema_ids: tuple[int, ...] = (EVENT_SCHEMA_ID, THRESHOLD_SCHEMA_ID)) -> Column:
    """Decode framed messages to a :data:`DECODED_TYPE` struct (whole Arrow batches at once)."""
    from tidewatch.session import ship_package

    ship_package()
    ids = tuple(schema_ids)

    def decode(values: pa.Array) -> pa.Array:
        return decode_frames(values, ids)

    # Nondeterministic keeps Catalyst from copying the call into pushed-down
    # filters, so each message is decoded exactly once per scan.
    return F.arrow_udf(decode, DECODED_TYPE).asNondeterministic()(value)
