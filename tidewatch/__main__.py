"""Command line: run one job over a folder of tables and write its result.

    python -m tidewatch list
    python -m tidewatch run threshold_monitor --tables /data/tables --out /data/out/monitor

Batch jobs write Parquet; ``--sorted-by`` keeps the written files in one order
(for example ``seq`` for the chronological job).
"""

from __future__ import annotations

import argparse
import inspect

from tidewatch.plans import ingest, metrics, monitor, replay, sensors, stations, text, variants
from tidewatch.session import build_session
from tidewatch.streaming import runs

MODULES = [monitor, metrics, sensors, variants, text, stations, ingest, replay, runs]


def jobs() -> dict:
    """Every ``*_query(spark, base)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_query") and fn.__module__ == module.__name__:
                found[name[: -len("_query")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder (Parquet)")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    run.add_argument("--sorted-by", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master) if args.master else build_session()
    df = registry[args.job](spark, args.tables)
    if args.sorted_by:
        df = df.orderBy(args.sorted_by)
    df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
