"""Command line: list the jobs, or run one over a folder of tables.

    python -m casaflow list
    python -m casaflow run area_summary_filtered /data/listings --show 30
    python -m casaflow run listing_latest_state /data/listings --out /data/out/latest
    python -m casaflow month /data/listings --as-of 2025-02-03T06:00 --logs /data/logs \\
        --portal https://www.example.org/rent --municipality some-town

``--out`` writes the result as Parquet (overwriting); otherwise the first
rows are shown.  Spark settings come from the usual ``spark-submit`` /
``SPARK_CONF`` mechanisms; a local session is created when none is given.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from casaflow.plans import analytics, crawl, ingest, reporting, snapshots, streams, upkeep

MODULES = (reporting, snapshots, ingest, crawl, analytics, streams, upkeep)


def jobs() -> dict:
    """Every public ``job(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="casaflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    month = sub.add_parser("month", help="ingest one month's captured pages into the logs")
    month.add_argument("data_dir")
    month.add_argument("--as-of", type=dt.datetime.fromisoformat, required=True)
    month.add_argument("--portal", required=True, help="address that all search pages begin with")
    month.add_argument("--municipality", required=True)
    month.add_argument("--logs", required=True, help="folder of both logs; created if absent")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.command == "month":
        spark = SparkSession.builder.appName("casaflow-month").getOrCreate()
        report = upkeep.scheduled_monthly_run(
            spark, args.data_dir, args.as_of, args.portal, args.municipality, args.logs
        )
        report.orderBy("slug").show(1000, truncate=False)
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m casaflow list'")
    spark = SparkSession.builder.appName(f"casaflow-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
