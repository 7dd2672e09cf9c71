"""Set-based constraint checks.

Columnar files enforce no keys or domains, so every rule of the legacy
tables becomes a bulk job that returns its violations as rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.functions.columns import legal_payment


def domain_violation(c: str = "payment_method") -> Column:
    """A non-NULL label outside the legal set."""
    return F.col(c).isNotNull() & ~legal_payment(c)


def payment_rule(c: str = "payment_method") -> Column:
    """Loading rule: the label is required and must be legal."""
    return F.col(c).isNull() | ~legal_payment(c)


def too_long_any(limits: Mapping[str, int], present: Sequence[str]) -> Column:
    """True when any text column is longer than its limit (NULL passes)."""
    conds = [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items() if c in present]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def length_violations(df: DataFrame, key: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per (key, column) whose text exceeds its limit: key, column_name, length."""
    present = [c for c in limits if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, length int")
    pairs = F.array(
        *[
            F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).alias("length")))
            for c, n in limits.items()
            if c in present
        ]
    )
    return (
        df.where(too_long_any(limits, present))
        .select(key, F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("v"))
        .select(key, "v.column_name", F.col("v.length").cast("int").alias("length"))
    )


def key_multiplicity(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: key, n_rows, n_distinct (distinct full rows).

    Rows are told apart by a hash of their values and of which are NULL, so
    only keys and hashes are shuffled, at most once per row and partition.
    """
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_row = df.select(key, row.alias("_row")).groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def with_key_conflicts(distinct_rows: DataFrame, key: str) -> DataFrame:
    """Add ``_conflict``: true when the key is on another, different row.

    ``distinct_rows`` must already hold each full row once.
    """
    w = Window.partitionBy(key)
    return distinct_rows.withColumn("_conflict", F.count(F.lit(1)).over(w) > 1)


def missing_parent(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    return child.where(F.col(fk).isNotNull()).join(
        parent.select(F.col(pk).alias(fk)).distinct(), on=fk, how="left_anti"
    )
