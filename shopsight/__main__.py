"""Run one job from the command line: ``python -m shopsight JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import sys

from shopsight.plans import pipelines, reports


def jobs() -> dict:
    """Every runnable job ``job(spark, data_dir)`` of the report and pipeline modules."""
    found = {}
    for module in (reports, pipelines):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopsight", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    from shopsight.runtime import build_session

    spark = build_session(f"shopsight-{args.job}", master=args.master)
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
