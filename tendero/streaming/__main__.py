"""Keep one of the streams running from the command line.

    python -m tendero.streaming STREAM SOURCE_FOLDER ARRIVALS STATE [--every "1 minute"]

STREAM is ``sales`` (change feed of sales), ``directory`` (customers, suppliers,
branches) or ``terminal`` (terminal sales). SOURCE_FOLDER holds the history that the
model is migrated from, ARRIVALS is where the feed's Parquet files land, and STATE
keeps the stream's results and checkpoint. Without ``--every`` the command ends when
all files there are handled; a later one goes on from there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tendero.plans.model_cache import migrated_model
from tendero.streaming import directory, sale_audit, short_sales


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tendero.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("stream", choices=["sales", "directory", "terminal"])
    parser.add_argument("source")
    parser.add_argument("arrivals")
    parser.add_argument("state")
    parser.add_argument("--every", help='how often to look for new files, for example "1 minute"')
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tendero-{args.stream}").getOrCreate()
    model = migrated_model(spark, args.source)
    if args.stream == "sales":
        sale_audit.run(spark, model.sales, args.arrivals, args.state, every=args.every)
    elif args.stream == "directory":
        directory.run(spark, model, args.arrivals, args.state, every=args.every)
    else:
        short_sales.run(spark, model, args.arrivals, args.state, every=args.every)


if __name__ == "__main__":
    main()
