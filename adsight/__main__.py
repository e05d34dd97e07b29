"""Run one job from the command line, e.g. under ``spark-submit``::

    spark-submit --py-files adsight.zip adsight/__main__.py errors_by_owner_account_label \\
        --source s3://warehouse/extract --as-of 2024-06-30 --output s3://reports/errors --format parquet

    python -m adsight review_report --source /data/extract --output /data/reports/review --format json

Without ``--output`` the first rows are printed. Parameters other than the source are passed to
the job as keywords (``--as-of``, ``--days``, ``--ad-id``, ``--account-id``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from adsight import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and "source" in inspect.signature(fn).parameters
    )


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="adsight", description="Run an ad-review report job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet for each input")
    parser.add_argument("--as-of", dest="as_of", help="report date (default: newest ad creation date)")
    parser.add_argument("--days", type=int, help="look-back in days (default 90)")
    parser.add_argument("--ad-id", dest="ad_id", help="ad id for lookups and refreshes")
    parser.add_argument("--account-id", dest="account_id", help="raw account id for lookups and refreshes")
    parser.add_argument("--output", help="where to write the result; prints rows when absent")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode of the output (default errorifexists)")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {
        key: value
        for key, value in (("as_of", args.as_of), ("days", args.days), ("ad_id", args.ad_id), ("account_id", args.account_id))
        if value is not None and key in accepted
    }
    result = job(spark, args.source, **options)
    if args.output:
        result.write.mode(args.mode).format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"adsight-{args.job}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
