"""Plain-Python decoding of framed Avro envelopes, written independently of the
library so tests can check it against a second implementation."""

import pyarrow.parquet as pq


def _varint(b, i):
    shift = acc = 0
    while True:
        if i >= len(b) or shift > 63:
            raise ValueError
        x = b[i]
        i += 1
        acc |= (x & 0x7F) << shift
        shift += 7
        if x < 0x80:
            return (acc >> 1) ^ -(acc & 1), i


def _text(b, i):
    n, i = _varint(b, i)
    if n < 0 or i + n > len(b):
        raise ValueError
    return b[i:i + n].decode("utf-8"), i + n


def decode(v):
    """-> (reason, schema_id, id, name, timestamp, data)"""
    if v is None:
        return ("null_value",) + (None,) * 5
    if len(v) < 5 or v[0] != 0:
        return ("bad_magic",) + (None,) * 5
    sid = int.from_bytes(v[1:5], "big")
    if sid not in (11, 12):
        return ("unknown_schema", sid) + (None,) * 4
    b = v[5:]
    try:
        id_, i = _text(b, 0)
        name, i = _text(b, i)
        ts, i = _varint(b, i)
        data = {}
        while True:
            n, i = _varint(b, i)
            if n == 0:
                break
            if n < 0:
                n = -n
                _, i = _varint(b, i)
            for _ in range(n):
                k, i = _text(b, i)
                val, i = _text(b, i)
                data[k] = val
        if i != len(b):
            raise ValueError
    except (ValueError, UnicodeDecodeError):
        return ("bad_body", sid) + (None,) * 4
    return (None, sid, id_, name, ts, data)


def load_messages(path):
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        r["decoded"] = decode(r["value"])
    return rows


def parse_number(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    import re
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    if t == "NaN":
        return float("nan")
    if re.fullmatch(r"[+-]?Infinity", t):
        return float("-inf") if t.startswith("-") else float("inf")
    return None
