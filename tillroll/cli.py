"""Command-line entry points: one subcommand per job, paths as parameters.

    python -m tillroll.cli prepare-customers --input raw/customers_data.parquet --output prepared/customers
    python -m tillroll.cli prepare-sales --input raw/sales_data.parquet --output prepared/sales --quarantine q/sales
    python -m tillroll.cli load-warehouse --customers ... --products ... --sales ... --stores ... --campaigns ... --warehouse wh/
    python -m tillroll.cli enrich --table sales_data --input raw/sales_data.parquet --output enriched/sales --seed 42
    python -m tillroll.cli restore --table sales_data --input enriched/sales --output restored/sales
    python -m tillroll.cli ingest --source landing/ --pattern 'sales_*.parquet' --sale-table wh/sale_stream \\
        --quarantine wh/sale_rejects --checkpoints ckpt/ingest

Run it with ``spark-submit`` on a cluster; ``spark.checkpoint.dir`` must name a
shared folder, as the jobs materialise intermediate tables there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tillroll-{name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return its exit code."""
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)

    for name in ("prepare-customers", "prepare-products", "prepare-sales"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        if name == "prepare-sales":
            p.add_argument("--quarantine")

    p = sub.add_parser("load-warehouse")
    for arg in ("customers", "products", "sales", "stores", "campaigns", "warehouse"):
        p.add_argument(f"--{arg}", required=True)
    p.add_argument("--randomize-dates-seed", type=int)

    p = sub.add_parser("enrich")
    p.add_argument("--table", required=True, choices=["customers_data", "products_data", "sales_data"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--seed", type=int, default=42)

    p = sub.add_parser("restore")
    p.add_argument("--table", required=True, choices=["customers_data", "products_data", "sales_data"])
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("ingest")
    p.add_argument("--source", required=True)
    p.add_argument("--pattern", default="*.parquet")
    p.add_argument("--sale-table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--store-totals")
    p.add_argument("--stores")
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    args = parser.parse_args(argv)
    spark = _session(args.command)

    if args.command == "prepare-customers":
        from tillroll.plans.customers import prepare_customers

        prepare_customers(spark, args.input, args.output)
    elif args.command == "prepare-products":
        from tillroll.plans.products import prepare_products

        prepare_products(spark, args.input, args.output)
    elif args.command == "prepare-sales":
        from tillroll.plans.sales import prepare_sales

        prepare_sales(spark, args.input, args.output, args.quarantine)
    elif args.command == "load-warehouse":
        from tillroll.plans.warehouse_load import load_star_warehouse
        from tillroll.sources.feeds import CAMPAIGNS, STORES, read_dimension
        from tillroll.sources.warehouse import Warehouse

        load_star_warehouse(
            Warehouse(spark, args.warehouse),
            spark.read.parquet(args.customers),
            spark.read.parquet(args.products),
            spark.read.parquet(args.sales),
            read_dimension(spark, args.stores, STORES),
            read_dimension(spark, args.campaigns, CAMPAIGNS),
            randomize_sale_dates_seed=args.randomize_dates_seed,
        )
    elif args.command == "enrich":
        from tillroll.plans.enrichment import enrich_feed

        enrich_feed(spark, args.input, args.table, args.seed, args.output)
    elif args.command == "restore":
        from tillroll.plans.enrichment import restore_feed

        restore_feed(spark, args.input, args.table, args.output)
    elif args.command == "ingest":
        from tillroll.sources.feeds import STORES, read_dimension
        from tillroll.streaming import ingest

        paths = ingest.IngestPaths(
            source=args.source,
            sale_table=args.sale_table,
            quarantine_table=args.quarantine,
            checkpoints=args.checkpoints,
            store_totals=args.store_totals,
            pattern=args.pattern,
        )
        stores = read_dimension(spark, args.stores, STORES) if args.store_totals and args.stores else None
        ingest.run_ingest(spark, paths, stores, available_now=not args.continuous)
    return 0


if __name__ == "__main__":
    sys.exit(main())
