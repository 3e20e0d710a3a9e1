"""Command line: run the nightly job or any single report on a delivery folder.

    spark-submit salesmart/__main__.py build --data-dir DIR [--warehouse DIR] [--compat] [--order-buckets N] [--salt-buckets N]
    spark-submit salesmart/__main__.py report NAME --data-dir DIR [--out DIR]
    python -m salesmart list

``build`` writes the raw views, the store and publish layers and both answers,
then shows the two answers. ``report`` runs one function of
``salesmart.plans.queries`` and either shows its first rows or writes the
whole result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _reports() -> dict:
    from salesmart.plans import queries

    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="run the whole nightly job")
    build.add_argument("--data-dir", required=True, help="delivery folder with the three extracts")
    build.add_argument("--warehouse", help="folder for the persisted tables (default: under spark.checkpoint.dir)")
    build.add_argument("--compat", action="store_true", help="publish lead times as the older approximation")
    build.add_argument("--order-buckets", type=int, help="bucket store headers and lines on SalesOrderID")
    build.add_argument("--salt-buckets", type=int, help="salt the header join over this many keys per order")
    report = commands.add_parser("report", help="run one report")
    report.add_argument("name", help="report name; see 'list'")
    report.add_argument("--data-dir", required=True, help="delivery folder with the three extracts")
    report.add_argument("--out", help="write the whole result as Parquet here instead of showing rows")
    commands.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_reports().items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:42s} {summary}")
        return 0

    spark = SparkSession.builder.appName("salesmart").getOrCreate()
    if args.command == "build":
        from salesmart.plans import jobs

        tables = jobs.build(
            spark,
            args.data_dir,
            args.warehouse,
            compat=args.compat,
            order_buckets=args.order_buckets,
            salt_buckets=args.salt_buckets,
        )
        suffix = "_compat" if args.compat else ""
        tables["answer_top_color_per_year"].orderBy("Year").show(truncate=False)
        tables[f"answer_avg_lead_time_by_category{suffix}"].show(truncate=False)
        return 0

    reports = _reports()
    if args.name not in reports:
        parser.error(f"unknown report {args.name!r}; run 'list'")
    result = reports[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
