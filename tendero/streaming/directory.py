"""Customers, suppliers, branches and cities kept current from the directory feed.

Each batch folds the whole history of the customers, suppliers and branch names
that it names, and writes these folds. Readers take, per key, the latest batch,
and derive the tables from all of them: generated ids count every accepted insert
in ``change_id`` order, so a late one lands in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero import schema
from tendero.plans import directory
from tendero.plans.normalize import Model
from tendero.sources import fs
from tendero.streaming.batches import latest_per_key, run_keyed_stream, write_batch

FOLDS = ("customers", "suppliers", "branches")


def run(
    spark: SparkSession, model: Model, source: str, state: str, files_per_batch: int = 1, every: str | None = None
) -> None:
    def handle(history: DataFrame, batch_id: int) -> None:
        for name, folded in directory.fold_feed(model, history.drop("is_new")).items():
            write_batch(folded, state, name, batch_id)

    run_keyed_stream(
        spark,
        source,
        schema.DIRECTORY_CHANGES,
        ["entity", "entity_key"],
        f"{state}/checkpoint",
        handle,
        files_per_batch,
        every,
    )


def current(spark: SparkSession, model: Model, state: str) -> directory.FeedResult:
    """The dimensions and rejected changes as of the latest batch."""
    if not fs.exists(spark, f"{state}/{FOLDS[0]}"):
        raise FileNotFoundError(f"no completed batch under {state}")
    folds = {name: latest_per_key(spark.read.parquet(f"{state}/{name}"), ["entity_key"]) for name in FOLDS}
    return directory.result_of(model, folds)
