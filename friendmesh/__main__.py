"""Run one job from the command line.

    python -m friendmesh <job> <tables_dir> [--out FOLDER] [--set NAME=VALUE ...]
    python -m friendmesh <job> --friends TEXT --profiles TEXT [--pair A B ...]

``tables_dir`` holds the raw inputs as Parquet tables.  Plain-text exports are named with
``--friends`` and ``--profiles`` instead, and pairs of users to ask about with ``--pair``.  The result is written
as Parquet, or shown without ``--out``.  ``--set`` gives the job's own parameters, such as
``--set user_a=3 --set user_b=5`` or ``--set as_of_year=2020``.  ``python -m friendmesh --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from friendmesh.plans import jobs
from friendmesh.sources.text_exports import pairs_typed, tables_from_text


def available_jobs() -> dict:
    """Public job functions of :mod:`friendmesh.plans.jobs` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="friendmesh", description="Run a friendship-graph job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--friends", help="adjacency export as text: a file, folder or pattern")
    parser.add_argument("--profiles", help="profile export as text")
    parser.add_argument("--pair", nargs=2, action="append", metavar=("A", "B"), help="two users to ask about, with text exports")
    parser.add_argument("--out", help="folder for the result (Parquet); shown when absent")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; whole numbers are read as such")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from_text = args.friends or args.profiles
    if args.job not in registry or bool(args.tables_dir) == bool(from_text):
        parser.error(f"unknown job {args.job!r}, or not one of tables_dir and text exports; see --list")
    options = dict(item.split("=", 1) for item in args.set if "=" in item)
    if len(options) < len(args.set) or not options.keys() <= inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} has no such parameter, or no value is given: {args.set}")
    options = {name: int(value) if value.lstrip("-").isdigit() else value for name, value in options.items()}
    spark = SparkSession.builder.appName(f"friendmesh-{args.job}").getOrCreate()
    tables_dir = tables_from_text(spark, args.friends, args.profiles, pairs_typed(spark, args.pair or [])) if from_text else args.tables_dir
    result = registry[args.job](spark, tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
