"""Ordered per-key folds expressed as window scans.

Applying a feed of changes in order is a fold per key. When each change
either sets a value or leaves it alone, the state after a change is just
the *last value set so far*, which a running window computes in the JVM:
``last(when(sets, struct(value)), ignorenulls=True)`` over the rows up to
the current one. The struct wrapper keeps explicit NULL values: a change
that sets a column to NULL is a set, not a skip. ``chunked_last_set``
runs that scan in blocks of the order if a busy key has to span many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tendero.operators.relational import checkpoint_once


def ordered_window(key: str | Sequence[str], order: str | Column | Sequence[str | Column]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def before_current(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def has_busy_key(df: DataFrame, key: str, size: int) -> bool:
    """Whether a key has more than ``size`` rows, too many to fold in one task."""
    return df.count() > size and not df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > size).isEmpty()


def chunked_last_set(
    df: DataFrame,
    key: str,
    order: str,
    chunk: Column | None,
    specs: dict[str, tuple[Column, Column]],
) -> DataFrame:
    """Running "last value set" per key, split into chunks of the order.

    For every ``name -> (sets, value)`` adds ``<name>_before`` (last value set
    by earlier rows of the key) and ``<name>_after`` (including the current
    row). Rows are folded inside (key, chunk) partitions; each chunk is then
    summarized to its last set values, summaries of earlier chunks are
    carried forward with a window over the (few) chunks of each key, and
    joined back. A key holding a large share of all rows is thus spread
    over as many tasks as it has chunks. Rows with a NULL order sort first.

    Without ``chunk`` each key is folded in one piece: one shuffle then serves all
    scans of the same key and order, and nothing is written in between.
    """
    own = {name: F.when(sets, F.struct(value.alias("v"))) for name, (sets, value) in specs.items()}
    if chunk is None:
        whole = ordered_window(key, F.col(order).asc_nulls_first())
        earlier = {name: F.last(own[name], ignorenulls=True).over(before_current(whole)) for name in specs}
        scanned = df.select("*", *[column.alias(f"_lb_{name}") for name, column in earlier.items()])
        states = []
        for name in specs:
            states.append(F.col(f"_lb_{name}")["v"].alias(f"{name}_before"))
            states.append(F.coalesce(own[name], f"_lb_{name}")["v"].alias(f"{name}_after"))
        return scanned.select(*df.columns, *states)
    part = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(order).asc_nulls_first())
    running = [F.last(own[name], ignorenulls=True).over(before_current(w)).alias(f"_lb_{name}") for name in specs]
    # One select puts every running value in one window pass; the checkpoint
    # lets the block summaries and the rows read the pass once.
    part = checkpoint_once(part.select("*", *running))
    ordering = F.struct(F.col(order).isNotNull().alias("o0"), F.col(order).alias("o1"))
    summary = part.groupBy(key, "_chunk").agg(
        *[
            F.max_by(F.coalesce(own[name], f"_lb_{name}"), ordering).alias(f"_sum_{name}")
            for name in specs
        ]
    )
    carry_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        key,
        "_chunk",
        *[F.last(f"_sum_{name}", ignorenulls=True).over(carry_w).alias(f"_carry_{name}") for name in specs],
    )
    joined = part.join(carry, [key, "_chunk"], "left")
    settled = []
    for name in specs:
        settled.append(F.coalesce(f"_lb_{name}", f"_carry_{name}")["v"].alias(f"{name}_before"))
        settled.append(F.coalesce(own[name], f"_lb_{name}", f"_carry_{name}")["v"].alias(f"{name}_after"))
    return joined.select(*[c for c in df.columns], *settled)
