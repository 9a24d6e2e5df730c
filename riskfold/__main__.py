"""Command-line runner: ``python -m riskfold list`` or ``python -m riskfold run NAME ...``."""

from __future__ import annotations

import argparse
import json

from riskfold.plans.catalog import jobs
from riskfold.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskfold")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding NAME.parquet tables")
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        print("\n".join(sorted(catalog)))
        return
    spark = build_session("riskfold-" + args.name)
    result = catalog[args.name](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    print(json.dumps({"job": args.name, "output": args.output,
                      "rows": spark.read.format(args.format).option("header", "true")
                      .load(args.output).count()}))


if __name__ == "__main__":
    main()
