"""Run one job over a data-set folder and show its result.

    python -m pitlane race_speed_profile /data/telemetry --rows 20
    python -m pitlane --list

The job is looked up by name in the ``pitlane.plans`` modules; the session
is created with a UTC time zone and takes every other setting from the
environment (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = (
    "profile",
    "catalog",
    "chunks",
    "samples",
    "analytics",
    "laps",
    "pace",
    "fetch_log",
    "store_checks",
    "profiling",
    "ingest",
    "streams",
)


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"pitlane.plans.{name}")
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[attr] = fn
    return found


def main() -> None:
    ap = argparse.ArgumentParser(prog="python -m pitlane", description=__doc__.split("\n")[0])
    ap.add_argument("job", nargs="?")
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("--rows", type=int, default=20, help="rows to show")
    ap.add_argument("--list", action="store_true", help="list the jobs")
    args = ap.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in available or not args.data_dir:
        ap.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"pitlane {args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
