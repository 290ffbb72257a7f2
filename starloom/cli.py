"""Command line: list the jobs, or run one and store or show its result.

    python -m starloom list
    python -m starloom run JOB TABLES_DIR [--output PATH] [--show N]

Jobs are the functions of the job modules whose first two parameters are
``spark`` and ``tables_dir``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import immigration_jobs, listeners, log_jobs, music_jobs, visitors
from starloom.streaming import dashboard

JOB_MODULES = (music_jobs, listeners, immigration_jobs, visitors, log_jobs, dashboard)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Job name -> function, found by signature in the job modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'starloom list'")
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
