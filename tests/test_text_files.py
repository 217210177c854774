"""Text files read from folders: line numbers of files that Spark splits, and the CSV alert stream."""

import os

import pytest

from tests.envelopes import decode
from tidewatch.sources.files import number_lines, read_file_lines
from tidewatch.streaming import csv_alerts
from tidewatch.streaming.engine import drain, start


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture
def small_blocks(spark):
    """Let Spark cut files of a few hundred bytes."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "300")
    yield
    spark.conf.set(key, before)


def test_lines_of_split_files_are_numbered(spark, scratch, small_blocks):
    texts = {"a b+c%20/é.csv": "".join(f"line {i % 7}\n" for i in range(500)), "long.txt": "x" * 2000 + "\n\n" + "y\r\nz",
             "empty.txt": "", "deep/er/one.txt": "only"}
    for name, text in texts.items():
        put(scratch, name, text)
    lines = read_file_lines(spark, scratch).persist()
    assert lines.select("file", "block").distinct().count() > 10
    got = sorted((r.file, r.line_no, r.value) for r in number_lines(lines).collect())
    want = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert got == sorted(want)


def test_many_small_files_share_a_batch(spark, scratch):
    for i in range(120):
        put(scratch, f"land/{i}.csv", f"line {i}\n" * 10)

    def batches(most):
        seen = []
        lines = read_file_lines(spark, f"{scratch}/land", stream=True, max_bytes_per_trigger=most)
        drain(start(lines, lambda batch, _: seen.append(batch.count()), f"{scratch}/check-{most}", {"availableNow": True}))
        return seen

    assert batches(1_000_000) == [1200]
    several = batches(5_000)
    assert 1 < len(several) < 10 and sum(several) == 1200


def test_csv_files_become_alerts(spark, scratch, small_blocks):
    """Made-up files that land one after the other, the job starting anew each time."""
    land, bounds = os.path.join(scratch, "land"), os.path.join(scratch, "bounds")
    os.makedirs(land)
    nan = float("nan")
    spark.createDataFrame([("cpu", 10.0, 90.0), ("disk", nan, 5.0), ("idle", 1.0, 2.0)],
                          "name string, lower double, upper double").write.parquet(bounds)
    header = "id,name,value,status\r\n"
    files = {"2/b.csv": "\n" + header + "1,cpu,5,\n1,cpu,5,\n2,cpu,50,hit\n3,cpu\n",
             "1/a.csv": header + "1,cpu,90,\r\n4,disk,1,\n4,disk, 7 ,\n5,new,3,\n5,cpu,NaN,\n5,cpu,,miss\n",
             "3/c.csv": header + "".join(f"{i},cpu,{i},\n" for i in range(200))}
    out, events, alerts, rejected, check = (os.path.join(scratch, n) for n in ("out", "events", "alerts", "rejected", "check"))
    for name, text in files.items():
        put(land, name, text)
        drain(csv_alerts.csv_alerts_job(read_file_lines(spark, land, stream=True), bounds, out, events, alerts, rejected, check,
                                        {"availableNow": True}))
    below, above = "BELOW_THRESHOLD", "ABOVE_THRESHOLD"
    want = [("2/b.csv", 3, "cpu", 5.0, 10.0, 90.0, below), ("2/b.csv", 4, "cpu", 5.0, 10.0, 90.0, below),
            ("2/b.csv", 5, "cpu", 50.0, 10.0, 90.0, None), ("1/a.csv", 2, "cpu", 90.0, 10.0, 90.0, above),
            ("1/a.csv", 3, "disk", 1.0, None, 5.0, None), ("1/a.csv", 4, "disk", 7.0, None, 5.0, above),
            ("1/a.csv", 5, "new", 3.0, None, None, None), ("1/a.csv", 6, "cpu", None, 10.0, 90.0, None),
            ("1/a.csv", 7, "cpu", None, 10.0, 90.0, None)]
    want += [("3/c.csv", i + 2, "cpu", float(i), 10.0, 90.0, below if i <= 10 else above if i >= 90 else None) for i in range(200)]
    got = [tuple(r) for r in csv_alerts.csv_alerts_result(spark, out).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])
    assert [tuple(r)[:3] for r in spark.read.parquet(rejected).collect()] == [("2/b.csv", 6, "3,cpu")]

    sent = [decode(bytes(r.value)) for r in spark.read.parquet(events).collect()]
    assert sorted((m[3], m[5]["VALUE"]) for m in sent if m[3] != "cpu") == [("disk", " 7 "), ("disk", "1"), ("new", "3")]
    told = [decode(b"\0\0\0\0\x0b" + bytes(r.value)[5:]) for r in spark.read.parquet(alerts).collect()]
    assert len({m[2] for m in sent}) == len({m[2] for m in told}) == len(want)
    assert sorted(m[5].get("STATUS", "") for m in told) == sorted(r[-1] or "" for r in want)
