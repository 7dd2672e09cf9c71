"""Relational building blocks over plain DataFrames.

Every block is declarative, so Catalyst prunes columns and pushes filters
into the scans. Picks of one row per group use ``row_number() == 1``,
which Spark plans as a window group limit: each map task keeps only its
best row per key *before* the shuffle, so a key holding a third of all
rows sends one row per task across the network, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import fresh_folder


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``; the order must be total."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The latest row of every non-NULL key (whole row, NULLs included)."""
    return top_per_group(df.where(F.col(key).isNotNull()), key, order)


def first_two_per_group(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first and second rows of every group, with ``_rank`` 1 or 2."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Target plus the rows whose key it lacks; existing rows never change.

    ``rows`` must hold one row per key.
    """
    keys = _cols(key)
    new = rows.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(new.select(*target.columns))


def number_in_order(df: DataFrame, order: Sequence[str], id_col: str, start: int | Column = 0) -> DataFrame:
    """Give rows consecutive ids ``start + 1, start + 2, ...`` in ``order``.

    The order must be total over the rows. Rows are range-partitioned on the
    order and sorted inside each partition; a checkpoint fixes that layout,
    one small count per partition gives each partition its offset, and each
    row adds its position inside the partition. No step gathers the rows in
    one task; the only broadcast holds one row per partition.
    """
    order = list(order)
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    laid = checkpoint_once(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pos", F.monotonically_increasing_id())
    )
    part = F.shiftrightunsigned(F.col("_pos"), 33)
    local = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    counts = laid.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = laid.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.withColumn(id_col, (base + F.col("_offset") + local + 1).cast("long")).drop(
        "_pos", "_part", "_offset"
    )


def scalar_or(df: DataFrame, expr: Column, default) -> object:
    """Evaluate a one-row aggregate on the cluster and return its value."""
    row = df.agg(expr.alias("v")).first()
    value = row["v"] if row is not None else None
    return default if value is None else value


def absent_from_large(rows: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in ``large``.

    The keys of ``rows`` first select the matching keys of ``large``, of which
    only the key column is read; the anti join then runs against these.
    """
    keys = rows.select(key).distinct()
    matched = large.select(key).join(keys, key, "left_semi").distinct()
    return rows.join(matched, key, "left_anti")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the work folder and read back.

    Spark then knows its true size before it plans a join with it, so a few keys
    found in a large table needn't make that table's rows cross the network.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_once(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` that computes it only once.

    An eager checkpoint of an unpersisted DataFrame runs its plan twice
    (once to count, once to write the checkpoint files). Persisting first
    makes the second pass read the cached blocks. The result keeps the
    plan's partitioning, so later joins and windows on the same keys need
    no new shuffle, and its lineage starts at the checkpoint files.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
