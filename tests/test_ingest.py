"""File ingest checked against plain-Python parsers of the same rules."""

import math
import re
import struct
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from tidewatch.plans import replay
from tests.conftest import sf_dir

NY = ZoneInfo("America/New_York")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Reject(Exception):
    pass


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def p_int(t, bits=32):
    if t is None or t == "":
        return None
    if not INT.fullmatch(t):
        raise Reject
    v = int(t)
    if not -(1 << (bits - 1)) <= v < (1 << (bits - 1)):
        raise Reject
    return v


def p_dec(t, single=False):
    if t is None or t == "":
        return None
    if not DEC.fullmatch(t):
        raise Reject
    return f32(float(t)) if single else float(t)


def p_size(t):
    if t is None or t == "":
        return None
    if INT.fullmatch(t):
        return int(t)
    m = re.fullmatch(r"([0-9]+\.?[0-9]*|\.[0-9]+)g", t)
    if not m:
        raise Reject
    return int(Decimal(m.group(1)) * (1 << 30))


def p_ny(t):
    m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d)", t or "")
    if not m:
        raise Reject
    try:
        d = datetime(*map(int, m.groups()), tzinfo=NY)
    except ValueError:
        raise Reject
    return datetime.fromtimestamp(d.timestamp(), tz=timezone.utc).replace(tzinfo=None)


def getter(fields):
    def get(i):
        return fields[i] if i < len(fields) else None
    return get


def utc_ms(d):
    return int(d.replace(tzinfo=timezone.utc).timestamp() * 1000)


def rows_of(base, table):
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def expected_process(base):
    out = {}
    for r in rows_of(base, "process_lines"):
        f = r["value"].split(",")
        get = getter(f)
        try:
            if len(f) > 12:
                raise Reject
            vals = (p_ny(get(0)), p_int(get(1)), get(2), p_int(get(3)), p_int(get(4)), p_size(get(5)),
                    p_size(get(6)), p_size(get(7)), get(8), p_dec(get(9), True), p_dec(get(10), True), get(11))
            out[(r["file"], r["line_no"])] = vals + (False,)
        except Reject:
            out[(r["file"], r["line_no"])] = (None,) * 12 + (True,)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_metric_csv_and_timed(spark, scale):
    import csv
    base = sf_dir(scale)
    lines = rows_of(base, "metric_csv_lines")
    hdr = {}
    for r in lines:
        if r["value"].rstrip("\r") != "":
            hdr[r["file"]] = min(hdr.get(r["file"], r["line_no"]), r["line_no"])
    acc, rej = {}, set()
    for r in lines:
        line = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        if line == "" or r["line_no"] == hdr[r["file"]]:
            continue
        f = next(csv.reader([line]))
        if len(f) >= 4:
            acc[(r["file"], r["line_no"])] = (f[1], {"VALUE": f[2], "STATUS": f[3]})
        else:
            rej.add((r["file"], r["line_no"], r["value"]))
    pub = ingest_rows = replay.metric_csv_publish_query(spark, base).collect()
    assert {(r.file, r.line_no): (r.name, r.data) for r in pub} == acc
    assert len({r.id for r in ingest_rows}) == len(ingest_rows)
    assert {tuple(r) for r in replay.metric_csv_rejects_query(spark, base).collect()} == rej

    ok, bad = [], {}
    for r in rows_of(base, "timed_metric_lines"):
        f = r["value"].split(",")
        while f and f[-1] == "":
            f.pop()
        if len(f) < 4:
            bad[(r["file"], r["line_no"])] = "fields"
            continue
        m = re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)\.(\d{3})", f[2])
        try:
            if not m:
                raise ValueError
            g = list(map(int, m.groups()))
            d = datetime(*g[:6], g[6] * 1000, tzinfo=timezone.utc)
        except ValueError:
            bad[(r["file"], r["line_no"])] = "time"
            continue
        ok.append((int(d.timestamp() * 1000), f[0], r["file"], r["line_no"], f[1], f[3]))
    ok.sort()
    want = {(fi, ln): (i, n, ts, v, k + 1) for k, (ts, i, fi, ln, n, v) in enumerate(ok)}
    got = {(r.file, r.line_no): (r.id, r.name, r.timestamp, r.value, r.seq)
           for r in replay.timed_metric_replay_query(spark, base).collect()}
    assert got == want
    got = {(r.file, r.line_no): r.reason for r in replay.timed_metric_rejects_query(spark, base).collect()}
    assert got == bad
