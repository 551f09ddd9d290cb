"""Run one job from the command line.

    python -m keytally.cli city_rollup /data/tables --out /data/out/city_rollup
    python -m keytally.cli year_on_year_by_state /data/tables --show 20
    python -m keytally.cli rollup_text_folder /data/collector --root /data/out/rollup
    python -m keytally.cli --list

A job is any ``<name>_job(spark, data_dir)`` function of the plan and streaming
modules.  The session comes from ``SparkSession.builder`` (use ``spark-submit`` to
point it at a cluster); without ``--out`` the result is shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keytally.plans import (
    activity_periods,
    counter_sales,
    daily_merge,
    ingest,
    learners,
    lines,
    records,
    resends,
    sales,
    sql_jobs,
    user_functions,
)
from keytally.streaming import jobs as streams
from keytally.streaming import resends as resend_stream

MODULES = (lines, activity_periods, resends, records, learners, sales, counter_sales, sql_jobs, user_functions,
           ingest, daily_merge, streams, resend_stream)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name: the functions named ``<name>_job`` in the job modules."""
    found = {}
    for module in MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module.__name__:
                found[attr[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keytally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example city_rollup")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--root", help="folder for what the job itself writes and resumes from")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")

    spark = SparkSession.builder.appName(f"keytally-{args.job}").getOrCreate()
    job = jobs[args.job]
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes nothing of its own; use --out")
    result = job(spark, args.data_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
