"""Per-batch output folders and the readers that merge them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tendero.session import fresh_folder
from tendero.sources import fs

BATCH = "batch"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Write one batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, shape: T.StructType) -> DataFrame:
    """All batches of a table, with the ``batch`` column; empty when none exist."""
    folder = f"{root.rstrip('/')}/{table}"
    full = T.StructType(shape.fields + [T.StructField(BATCH, T.LongType(), True)])
    if not fs.exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch that wrote each key."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_last", F.max(BATCH).over(w)).where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)


def _once_each(kept: DataFrame) -> DataFrame:
    """The rows kept for each key, exact copies once, with ``is_new`` for those that no earlier batch brought.

    Every key here has a row of the present batch, so its latest arrival is this batch's.
    In order, copies stand together and the earliest comes first.
    """
    latest = F.array_max(F.transform("rows", lambda kept_row: kept_row["arrived"]))
    ordered = kept.select(F.sort_array("rows").alias("rows"), latest.alias("latest"))
    is_first = lambda kept_row, i: (i == 0) | ~kept_row["row"].eqNullSafe(F.get("rows", i - 1)["row"])
    rows = ordered.select("latest", F.inline(F.filter("rows", is_first)))
    return rows.select("row.*", (F.col("arrived") == F.col("latest")).alias("is_new"))


def run_keyed_stream(
    spark: SparkSession,
    source: str,
    shape: T.StructType,
    keys: Sequence[str],
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_batch: int = 1,
    every: str | None = None,
) -> None:
    """Handle the files in ``source`` in micro-batches, each with the history of the keys it names.

    Spark's state store keeps the rows of every key. ``handle`` gets all rows
    that have arrived so far for the batch's keys, exact copies once, with
    ``is_new`` for those that came with this batch. What a batch costs thus
    depends on its own keys, not on all that came before.

    Without ``every`` the stream stops when all files are handled; with it, for
    example "1 minute", it goes on looking for new ones. A restart with the same
    checkpoint resumes after the last committed batch.
    """
    arrivals = spark.readStream.schema(shape).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    # Within a batch, the current time is the same for all rows.
    timed = arrivals.select(*keys, F.struct(*shape.fieldNames()).alias("row"), F.current_timestamp().alias("arrived"))
    kept = timed.groupBy(*keys).agg(F.collect_set(F.struct("row", "arrived")).alias("rows"))

    def handle_once(batch: DataFrame, batch_id: int) -> None:
        # ``handle`` reads the history several times; the state store gives it once. Plans on the
        # batch itself have a task for each partition of the state; those on its files fit its size.
        history = _once_each(batch.select("rows"))
        path = fresh_folder(spark, "batch-history")
        history.write.parquet(path)
        try:
            handle(spark.read.schema(history.schema).parquet(path), batch_id)
        finally:
            fs.delete(spark, path)

    writer = kept.writeStream.outputMode("update").foreachBatch(handle_once).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    writer.start().awaitTermination()
