"""Run one query over a folder of shop tables.

    python -m ordergate guard_line_inserts /data/shop --show 20
    python -m ordergate insert_order_lines /data/shop --out /shared/result
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from ordergate.plans.registry import QUERIES


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordergate", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--as-of", help="the clock of a job that takes one, such as '2026-07-01 09:30:00', or 'now'")
    parser.add_argument("--job-dir", help="folder for the tables that a job writes; the same job can go on there after a stop")
    args = parser.parse_args(argv)
    given = {"as_of": args.as_of, "out_dir": args.job_dir}
    if args.as_of == "now":
        given["as_of"] = dt.datetime.now().replace(microsecond=0)
    options = {name: value for name, value in given.items() if value is not None}
    unknown = options.keys() - inspect.signature(QUERIES[args.query]).parameters.keys()
    if unknown:
        parser.error(f"{args.query} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"ordergate-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
