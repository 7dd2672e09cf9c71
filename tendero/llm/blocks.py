"""Spread the rows of large groups over tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, node: str, size: str, most: int) -> DataFrame:
    """Deal the rows of each group into blocks and pair the blocks.

    ``size`` holds the number of rows of the row's group. A group of up to
    ``most`` rows is one block. The result adds ``own_block`` and ``block_a`` <=
    ``block_b``; grouped by the group's key and these two, every two rows of a
    group meet in some task that holds about ``2 * most`` rows, however large
    the group is. Rows of different own blocks meet in one task only.
    """
    blocks = F.ceil(F.col(size) / most).cast("int")
    own = F.pmod(F.xxhash64(node, F.lit(7)), blocks).cast("int")
    dealt = rows.withColumn("own_block", own).withColumn("other_block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns(
        {"block_a": F.least("own_block", "other_block"), "block_b": F.greatest("own_block", "other_block")}
    ).drop("other_block")


# A key is hot if it holds more than this part of all rows, so there are never more hot keys.
HOT_PART = 200
SALTS = 64


def hot_keys(counts: DataFrame, key: str, n: str) -> list:
    """The keys with more than a ``HOT_PART``-th of all rows, of a table with one row per key."""
    total = counts.agg(F.sum(n)).first()[0] or 0
    return [row[0] for row in counts.where(F.col(n) * HOT_PART > F.lit(total)).select(key).collect()]


def join_spread(rows: DataFrame, facts: DataFrame, key: str, hot: list, place: Column, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``facts``, which has one row per key, dealing the rows of hot keys to ``SALTS`` groups."""
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    spread = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.withColumn("salt", F.when(is_hot, F.pmod(place, F.lit(SALTS)).cast("int")).otherwise(0))
    return dealt.join(facts.withColumn("salt", F.explode(spread)), [key, "salt"], how).drop("salt")
