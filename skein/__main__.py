"""Run one job and write its result.

    python -m skein JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--master local[*]]

DATA_DIR holds the tables as ``<name>.parquet``.  Jobs with several outputs
(branches, side outputs, quarantine) are written in one pass, one sub-folder
per output.  ``python -m skein --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf

from skein.plans.catalog import BRANCH_COLUMNS, jobs
from skein.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skein", description="Run one job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(catalog)))
        return 0
    if args.job not in catalog or not (args.data_dir and args.output):
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(catalog))}")
    master = args.master
    if master is None and not SparkConf().contains("spark.master"):
        master = "local[*]"  # run outside spark-submit
    spark = build_session(master)
    result = catalog[args.job](spark, args.data_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    if args.job in BRANCH_COLUMNS:
        writer = writer.partitionBy(BRANCH_COLUMNS[args.job])
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
