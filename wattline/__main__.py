"""Run one job from the command line.

    python -m wattline cleaning.clean_hourly_series /data/tables --out /data/out/clean
    python -m wattline evaluation.dashboard_summary /data/tables --show 20

The job is named as ``<module>.<function>`` of :mod:`wattline.plans` (or
``streaming.<function>`` for :mod:`wattline.streaming.jobs`); it is called with the
session and the tables folder, and its result is written as Parquet or shown.
"""

from __future__ import annotations

import argparse
import importlib

from wattline.session import build_session


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"name a job as <module>.<function>, not {name!r}")
    path = "wattline.streaming.jobs" if module == "streaming" else f"wattline.plans.{module}"
    return getattr(importlib.import_module(path), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wattline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. cleaning.clean_hourly_series")
    parser.add_argument("root", help="folder holding the stored tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--checkpoint-dir", help="shared folder for state (spark.checkpoint.dir)")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(shuffle_partitions=args.shuffle_partitions, checkpoint_dir=args.checkpoint_dir)
    result = resolve(args.job)(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
