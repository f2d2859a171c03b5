"""Run one job from the command line.

    spark-submit --py-files ledgerlake.zip ledgerlake/__main__.py discount_report /data/erp --out /data/out/report
    python -m ledgerlake --list

The job name is the part after ``run_`` of a job function in ``ledgerlake.plans``
or ``ledgerlake.streaming``; it receives the folder of stored tables.  The
result is written as Parquet to ``--out``, or its first rows are shown.  The
session is the one ``spark-submit`` configures; run directly, a local session
with the recommended settings is used.
"""

from __future__ import annotations

import argparse
import importlib
import os
import pkgutil
import sys

from pyspark.sql import SparkSession

import ledgerlake.plans
import ledgerlake.streaming


def jobs() -> dict:
    """Every ``run_<name>`` function of the plan and streaming modules, by name."""
    found = {}
    for package in (ledgerlake.plans, ledgerlake.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                if attr.startswith("run_") and callable(getattr(module, attr)):
                    found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. discount_report")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, e.g. run_date=2020-05-12 or as_of=2020-07-01")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    if os.environ.get("PYSPARK_GATEWAY_PORT"):
        # started by spark-submit: use the session it configured
        spark = SparkSession.builder.getOrCreate()
    else:
        from ledgerlake.session import local_session
        spark = local_session()
    result = available[args.job](spark, args.tables_dir, **dict(s.split("=", 1) for s in args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
