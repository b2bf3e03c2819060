"""Command line for the daily jobs and reports.

    python -m depotally details   --tables DIR --out DIR --from D [--to D] [--log DIR]
    python -m depotally summary   --details DIR --date D --out DIR --quarantine DIR [--log DIR]
    python -m depotally dimension customer|product --tables DIR --date D
                                  --current DIR --history DIR --log DIR [--history-mode before]
    python -m depotally ingest    --tables DIR --staging DIR --quarantine DIR
    python -m depotally report    NAME --tables DIR --out DIR

`report` runs any query by name (for example deposit_summary_asof,
missing_upstreams, check_deposit_details) and writes its rows as Parquet.
The session comes from `spark-submit` or, when run directly, a default one.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from depotally.session import build_session

_QUERY_MODULES = ["deposits", "dimensions", "quality", "audit", "reports", "ingest", "approx",
                  "incremental", "load_log"]


def find_query(name: str):
    for mod in _QUERY_MODULES:
        fn = getattr(importlib.import_module(f"depotally.plans.{mod}"), f"query_{name}", None)
        if fn is not None:
            return fn
    fn = getattr(importlib.import_module("depotally.streaming.jobs"), f"query_{name}", None)
    if fn is None:
        raise SystemExit(f"unknown query {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="depotally")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("details")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--from", dest="first", required=True)
    p.add_argument("--to", dest="last")
    p.add_argument("--log")
    p = sub.add_parser("summary")
    p.add_argument("--details", required=True)
    p.add_argument("--date", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--log")
    p = sub.add_parser("dimension")
    p.add_argument("entity", choices=["customer", "product"])
    p.add_argument("--tables", required=True)
    p.add_argument("--date", required=True)
    p.add_argument("--current", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--log", required=True)
    p.add_argument("--history-mode", choices=["after", "before"], default="after")
    p = sub.add_parser("ingest")
    p.add_argument("--tables", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--log")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    from depotally.sources.catalog import read_table
    if args.command == "details":
        from depotally.plans.jobs import load_deposit_details
        load_deposit_details(read_table(spark, args.tables, "deposit_daily"),
                             read_table(spark, args.tables, "dda_transfers"),
                             args.first, args.last, args.out, args.log)
    elif args.command == "summary":
        from depotally.plans.jobs import load_deposit_summary
        load_deposit_summary(spark, args.details, args.date, args.out, args.quarantine, args.log)
    elif args.command == "dimension":
        from depotally.plans import dimensions as d
        if args.entity == "customer":
            snaps, dim, table, job = d.customer_snapshots(read_table(spark, args.tables, "cif_daily")), \
                d.CUSTOMER, "crt_cif", 1
        else:
            snaps, dim, table, job = d.product_snapshots(read_table(spark, args.tables, "product_daily")), \
                d.PRODUCT, "crt_product", 2
        print(d.load_dimension(spark, snaps, args.date, dim, args.current, args.history, args.log,
                               table, job, args.history_mode))
    elif args.command == "ingest":
        from depotally.plans.ingest import ingest_extract
        ingest_extract(read_table(spark, args.tables, "extract_lines"), args.staging, args.quarantine, args.log)
    else:
        find_query(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main(sys.argv[1:])
