"""Link near-equal vectors through an index of pivot permutations.

A bounded sample of the vectors serves as pivots, thinned until no two of them
are close: a large group of near-equal vectors would otherwise supply many
pivots, and its members would each see different ones. The sample's mean is taken off
before vectors and pivots are compared, so vectors that all point roughly one way are
told apart too. Every vector is described by its nearest pivots and enters the
inverted lists of all but the last ``SHARED - 1`` of them. Two vectors with ``SHARED``
pivots in common always meet in the list of the lowest one, and only there the pair is
taken up, so no pair counts twice. A pair with enough shared pivots is verified by its
cosine in double precision. How many pivots describe a vector is measured: as many as
it takes for vectors at just the cosine asked for to share enough of them.

Equal vectors are one node with a count, and a list's tasks report only sums
and the links that hold a group together, never all pairs. Long lists are
compared in blocks, so a dense group costs time but no memory. The number of
pivots grows with the square root of the vectors, which keeps lists short.

Defined results: vectors that :func:`tendero.llm.vectors.cleared` clears have no
links and are their own component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.blocks import block_pairs
from tendero.llm.components import components
from tendero.llm.frames import read, stored
from tendero.llm.vectors import cleared, directions, sample
from tendero.session import ship_package

NEAREST = (12, 16, 24, 32, 48, 64)
SHARED = 3
TRIED_PAIRS = 4000
MISSED_SHARE = 0.0005
LEAST_PIVOTS, MOST_PIVOTS = 16, 4096
PIVOT_COSINE = 0.5
BLOCK = 800


def spread_out(rows: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` rows whose cosine with every row taken before is below ``PIVOT_COSINE``."""
    taken, free = [], np.ones(len(rows), dtype=bool)
    while free.any() and len(taken) < most:
        taken.append(int(free.argmax()))
        free &= rows @ rows[taken[-1]] < PIVOT_COSINE
        free[taken[-1]] = False
    return rows[taken]


@dataclass
class Pivots:
    """Pivot directions as seen from ``centre``, and how many of them describe a vector."""

    centre: np.ndarray
    directions: np.ndarray
    nearest: int

    def seen(self, rows: np.ndarray) -> np.ndarray:
        """Numbers of the nearest pivots of each row, in rising order; one list for all rows if pivots are few."""
        if len(self.directions) <= self.nearest:
            return np.zeros((len(rows), 1), dtype=np.int64)
        near = np.argpartition(-((rows - self.centre) @ self.directions.T), self.nearest, axis=1)
        return np.sort(near[:, : self.nearest], axis=1)


def fitted_pivots(rows: np.ndarray, most: int, cosine: float) -> Pivots:
    """Pivots among sampled directions, nearest enough for pairs at ``cosine`` to share ``SHARED`` of them."""
    centre = rows.mean(axis=0) if len(rows) else np.zeros(1)
    turned = rows - centre
    turned = turned / np.maximum(np.sqrt((turned * turned).sum(axis=1, keepdims=True)), 1e-12)
    pivots = Pivots(centre, spread_out(turned, most), NEAREST[0])
    one = rows[np.arange(TRIED_PAIRS if len(rows) else 0) % max(1, len(rows))]
    aside = np.random.default_rng(5).normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = cosine * one + np.sqrt(1 - cosine**2) * aside / np.maximum(np.sqrt((aside * aside).sum(axis=1, keepdims=True)), 1e-12)
    for pivots.nearest in NEAREST:
        both = np.sort(np.concatenate([pivots.seen(one), pivots.seen(other)], axis=1), axis=1)
        shared = (both[:, 1:] == both[:, :-1]).sum(axis=1)
        if len(pivots.directions) <= pivots.nearest or (shared < SHARED).mean() <= MISSED_SHARE:
            break
    return pivots


def described(nodes: DataFrame, pivots: Pivots) -> DataFrame:
    """``nodes`` with the numbers of their nearest pivots in ``seen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                seen = pivots.seen(directions(batch.column("embedding"))).tolist()
                yield batch.append_column("seen", pa.array(seen, pa.list_(pa.int32())))

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
    return nodes.mapInArrow(run, f"{kinds}, seen array<int>")


def linked(rows: np.ndarray, seen: np.ndarray, pivot: int, cosine: float) -> np.ndarray:
    """Which pairs of rows to link in the list of ``pivot``."""
    numbers, place = np.unique(seen, return_inverse=True)
    sees = np.zeros((len(rows), len(numbers)), dtype=np.float32)
    np.put_along_axis(sees, place.reshape(seen.shape), 1, axis=1)
    before = sees[:, numbers < pivot]
    meets_here = (before @ before.T) == 0
    return meets_here & (sees @ sees.T >= min(SHARED, seen.shape[1])) & (rows @ rows.T >= cosine)


def roots(links: np.ndarray) -> np.ndarray:
    """The first row that each row reaches."""
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root, len(root)).min(axis=1, initial=len(root)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def near_equal(vectors: DataFrame, cosine: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector."""
    ship_package(vectors.sparkSession)
    # The printed form of a vector tells it from every other one.
    named = F.md5(F.col("embedding").cast("string"))
    rows = cleared(vectors).withColumn("node", named)
    nodes = stored(
        rows.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count(F.lit(1)).alias("copies"),
            F.any_value("embedding").alias("embedding"),
        ),
        "vectors",
    )
    wanted = min(MOST_PIVOTS, max(LEAST_PIVOTS, int(4 * sqrt(nodes.count()))))
    pivots = fitted_pivots(sample(nodes, 2 * wanted), wanted, cosine)
    lists = stored(
        described(nodes.select("node", "copies", "embedding"), pivots).withColumn(
            "pivot", F.explode(F.slice("seen", 1, pivots.nearest - SHARED + 1))
        ),
        "pivot-lists",
    )
    sizes = lists.groupBy("pivot").agg(F.count(F.lit(1)).alias("size")).where("size > 1")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        pivot, block_a, block_b = (value.as_py() for value in key)
        own = table.column("own_block").to_numpy()
        seen = np.array(table.column("seen").to_pylist())
        links = linked(directions(table.column("embedding")), seen, pivot, cosine)
        if block_a != block_b:
            links &= own[:, None] != own
        np.fill_diagonal(links, False)
        linking = np.flatnonzero(links.any(axis=1))
        node = table.column("node").combine_chunks()
        sums = links[linking] @ table.column("copies").to_numpy()
        return pa.Table.from_arrays(
            [node.take(pa.array(linking)), pa.array(sums, pa.int64()), node.take(pa.array(roots(links)[linking]))],
            ["node", "n_links", "root"],
        )

    joined = stored(
        block_pairs(lists.join(sizes, "pivot"), "node", "size", BLOCK)
        .groupBy("pivot", "block_a", "block_b")
        .applyInArrow(compare, "node string, n_links long, root string"),
        "vector-links",
    )
    counts = joined.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups = components(joined.select("node", "root"))
    labelled = (
        nodes.select("node", "vec_id", "copies")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
    )
    smallest = labelled.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    found = labelled.join(smallest, "label").select("node", links.alias("n_links"), "component_id")
    return (
        rows.select("vec_id", "node")
        .join(found, "node", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the vectors with a cosine of 0.95 or more, and the one kept of each group."""
    found = near_equal(read(spark, folder, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
