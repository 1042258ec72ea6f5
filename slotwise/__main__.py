"""Run one job from the command line and write its result as Parquet.

    python -m slotwise JOB FOLDER OUTPUT

JOB is a function of ``slotwise.jobs`` (for example
``forecast_summary_by_station``), FOLDER holds the input tables and OUTPUT is
a new folder for the result; an existing OUTPUT is never overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from slotwise import jobs


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m slotwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding forecasts.parquet, stations.parquet, ...")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"slotwise {args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
