"""Run one job from the command line and write its result.

    python -m tendero JOB SOURCE_FOLDER OUTPUT [--format parquet|csv|json] [--show N] [--updated]
    spark-submit --py-files tendero.zip -m tendero ...   (or a wrapper script)

SOURCE_FOLDER holds the source tables as ``<name>.parquet``. OUTPUT is a new
folder; the job's result is written there. With ``--updated``, reports read the
living model that ``update_model_from_feeds`` keeps. Without a master in the
environment the run is local.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tendero import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tendero", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--updated", action="store_true", help="report on the model that the feeds keep up to date")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.updated and "updated" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} is not a report")

    builder = SparkSession.builder.appName(f"tendero-{args.job}")
    spark = builder.getOrCreate()
    result = job(spark, args.source, **({"updated": True} if args.updated else {}))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    if args.show:
        spark.read.format(args.format).option("header", "true").load(args.output).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
