"""Run a named job over a folder of Parquet tables and store its result.

    spark-submit tablekit/cli.py revenue_by_agency --data /warehouse --output /out/revenue
    python -m tablekit.cli --list

Jobs are the ``run_*`` functions of the ``tablekit.plans`` modules, named without the
prefix. The result is written by the executors (Parquet by default); nothing is
collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans import (catalog, deliveries, embeddings, fleet, flights, heart, logs, movies,
                            ratings, rentals, sensors, specimens, text)
from tablekit.session import build_session

PLAN_MODULES = (rentals, fleet, flights, logs, text, movies, catalog, sensors, deliveries, heart,
                specimens, embeddings, ratings)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plans modules by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn: Callable) -> str:
    """First docstring line of the job, or of the step it runs."""
    module = sys.modules[fn.__module__]
    for candidate in (fn, getattr(module, name, None)):
        doc = (inspect.getdoc(candidate) or "").strip() if candidate else ""
        if doc:
            return doc.splitlines()[0]
    return ""


def run(spark: SparkSession, job: str, data: str, output: str, fmt: str = "parquet",
        mode: str = "errorifexists") -> None:
    """Run ``job`` over the tables in ``data`` and write the result to ``output``."""
    registry = jobs()
    if job not in registry:
        raise SystemExit(f"unknown job {job!r}; see --list")
    registry[job](spark, data).write.mode(mode).format(fmt).save(output)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry: list the jobs, or run one and write its result."""
    parser = argparse.ArgumentParser(prog="tablekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--data", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in jobs().items():
            print(f"{name}\t{describe(name, fn)}")
        return 0
    if not args.data or not args.output:
        parser.error("--data and --output are required to run a job")
    run(spark or build_session(), args.job, args.data, args.output, args.format, args.mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
