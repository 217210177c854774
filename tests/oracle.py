"""Run DuckDB SQL over the Parquet tables and compare with a Spark result."""

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, base: str, sql: str) -> int:
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck(base, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(got.values())
