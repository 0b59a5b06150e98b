"""Run one job from the command line and store its result as Parquet.

    python -m rivulet --list
    python -m rivulet <job> <tables_dir> <output_dir>

Jobs are the functions of :mod:`rivulet.plans` that take a Spark session and
the folder holding the tables. The session comes from the usual Spark
configuration (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import actions, daily, documents, feeds, folder, streams, ticks, topics, users

MODULES = (folder, documents, actions, daily, ticks, topics, feeds, users, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description="Run one rivulet job.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    session = spark or SparkSession.builder.appName(f"rivulet-{args.job}").getOrCreate()
    available[args.job](session, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
