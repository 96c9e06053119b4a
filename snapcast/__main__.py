"""Run one job from the command line.

    python -m snapcast <job> <tables_folder> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. ``python -m snapcast --list`` names the jobs. The session comes from the
usual Spark configuration (spark-submit, spark-defaults.conf), so ``spark.checkpoint.dir``
should name a shared folder there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from snapcast import jobs


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if not n.startswith("_") and callable(f) and getattr(f, "__module__", "") == jobs.__name__
        and inspect.isfunction(f)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m snapcast", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables:
        parser.error("the tables folder is required")
    spark = SparkSession.builder.appName(f"snapcast-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
