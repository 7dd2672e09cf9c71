"""Products that the same customers buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.operators.relational import checkpoint_once, number_in_order

# A pair counts if one in this many customers bought both products.
CUSTOMERS_PER_BUYER = 1000

# Pairs that a task holds before it passes their counts on.
PAIRS_IN_MEMORY = 4_000_000


def _counted(first: list[np.ndarray], second: list[np.ndarray]) -> pa.RecordBatch:
    codes, counts = np.unique(np.concatenate(first) << 32 | np.concatenate(second), return_counts=True)
    columns = {"a": codes >> 32, "b": codes & 0xFFFFFFFF, "n": counts.astype(np.int64)}
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the task's baskets hold both products, for pairs a < b of product numbers.

    Baskets are sorted lists. All baskets of a batch are paired at once: each
    product with the next one of its basket, then with the one after that, and so on.
    """
    first, second, held = [], [], 0
    for batch in batches:
        baskets = batch.column(0)
        items = baskets.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = baskets.value_lengths().to_numpy(zero_copy_only=False)
        ends = np.repeat(np.cumsum(sizes), sizes)
        places, distance = np.arange(len(items)), 1
        while len(places := places[places + distance < ends[places]]):
            first.append(items[places])
            second.append(items[places + distance])
            held += len(places)
            distance += 1
            if held >= PAIRS_IN_MEMORY:
                yield _counted(first, second)
                first, second, held = [], [], 0
    if held:
        yield _counted(first, second)


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that at least 0.1 % of all customers bought, in both directions.

    Repeat purchases count once, so even the walk-in customer is one basket with each
    product once. Products with too few buyers can't be in such a pair and are
    dropped first. What remains is at most a thousand times as many products as an
    average basket holds, however many customers there are: this bounds the
    baskets and the pairs. Each task counts the pairs of its own baskets before
    anything is shuffled.
    """
    bought = checkpoint_once(sales.select("customer_id", "product_id").dropna().distinct())
    customers = bought.select("customer_id").distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    frequent = checkpoint_once(
        number_in_order(buyers.where(F.col("buyers") * CUSTOMERS_PER_BUYER >= customers), ["product_id"], "number")
    )
    baskets = (
        bought.join(frequent.select("product_id", "number"), "product_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("number")).alias("basket"))
    )
    pairs = (
        baskets.select("basket")
        .mapInArrow(count_pairs, "a long, b long, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") * CUSTOMERS_PER_BUYER >= customers)
    )
    both = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    directed = pairs.select("n", F.inline(both))
    one = frequent.select(F.col("number").alias("a"), "product_id", "buyers")
    other = frequent.select(
        F.col("number").alias("b"), F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers")
    )
    # Multiplied in floating point, where no count overflows.
    by_chance = F.col("buyers").cast("double") * F.col("other_buyers")
    return (
        directed.join(one, "a")
        .join(other, "b")
        .select(
            "product_id",
            "other_product_id",
            F.col("n").alias("n_customers"),
            (F.col("n") / F.col("buyers")).alias("confidence"),
            (F.col("n").cast("double") * customers / by_chance).alias("lift"),
        )
    )
