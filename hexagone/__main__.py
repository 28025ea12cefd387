"""Run one named job: ``python -m hexagone QUERY SOURCE_DIR [--output PATH] [--show N]``.

The job reads the source tables under SOURCE_DIR.  With ``--output`` the result
is written there as Parquet (the folder must not exist yet); otherwise the
first rows are printed.  Dashboard reports take ``--period``, ``--region`` and ``--year``,
and with ``--star FOLDER`` read the star stored there, which the first run builds.
Session settings come from the environment or ``spark-submit``; nothing is changed here.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hexagone import jobs


def job_names():
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and name != "warehouse"
    )


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m hexagone", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="job name; omit with --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--star", help="folder of the stored star that dashboard reports read and a refresh publishes to")
    parser.add_argument("--period", nargs=2, metavar=("FROM", "TO"), help="first and last day of a report, as yyyy-mm-dd")
    parser.add_argument("--region", help="region of a report")
    parser.add_argument("--year", type=int, help="year of a death report")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.query not in job_names() or not args.source_dir:
        parser.error(f"give a job name (one of --list) and a source folder, not {args.query!r}")
    job = getattr(jobs, args.query)
    chosen = {name: getattr(args, name) for name in ("star", "period", "region", "year") if getattr(args, name) is not None}
    unknown = chosen.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.query} takes no --{' or --'.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"hexagone {args.query}").getOrCreate()
    result = job(spark, args.source_dir, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
