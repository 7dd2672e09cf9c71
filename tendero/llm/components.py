"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it reaches, for every linked node.

    ``links`` has two columns of one type; their order and repeated links do
    not matter. Two steps alternate until the links stay as they are: every
    node's larger neighbours are linked to its smallest neighbour, then its
    smaller ones are. Links only ever decrease in number or move to smaller
    nodes, minima are taken before the shuffle, and no node's neighbours are
    gathered, so a node with very many links does no harm.
    """
    first, second = links.columns
    ordered = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    stars = stored(ordered.where("high <> low").distinct(), "links")
    state = None
    while (now := _summary(stars)) != state:
        state = now
        stars = stored(_to_smallest_below(_to_smallest_of_all(stars)), "links")
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)


def _summary(links: DataFrame) -> tuple:
    both = F.xxhash64("high", "low")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(both % 1_000_003), F.bit_xor(both)).first())


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("smallest"))
    return (
        both.where("low > high")
        .join(smallest, "high")
        .select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = links.join(smallest, "high").where("low <> smallest").select(F.col("low").alias("high"), "smallest")
    return smallest.unionByName(moved).withColumnRenamed("smallest", "low").distinct()
