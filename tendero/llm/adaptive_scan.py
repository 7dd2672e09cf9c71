"""Find the nearest vectors with an adaptive scan of their dimensions.

Vectors are dealt into lists by their nearest centre; a query probes the lists
with the nearest centres. Inside a list all vectors are turned by one random
rotation and compared block of columns by block of columns. After each block
the distance so far, scaled up to all dimensions, is tested against the
query's worst result: a vector that is farther than chance allows is
abandoned, and few are read to the end. Scores of the results are cosines of
the original vectors in double precision.

Centres, and the number of lists that a query probes, are fitted on a bounded
sample: it probes as many lists as the sample's queries need to find
``SAMPLE_RECALL`` of their true neighbours. All vectors are indexed. Long lists
and many queries on one list are split over tasks.

Defined results: vectors that :func:`tendero.llm.vectors.cleared` clears take no
part; equal scores are ranked by the smaller id; repeated query rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.frames import read, stored
from tendero.llm.vectors import cleared, directions, sample
from tendero.session import ship_package

SAMPLE = 10_000
SAMPLE_QUERIES = 300
SAMPLE_RECALL = 0.98
MOST_CENTRES = 1024
CENTRE_STEPS = 8
COLUMNS = 16
DOUBT = 2.1  # standard deviations allowed for before a vector is abandoned
MOST_MEMBERS, MOST_QUERIES = 8000, 500


def centres_of(rows: np.ndarray, n: int) -> np.ndarray:
    """``n`` directions that the rows gather around."""
    centres = rows[np.linspace(0, len(rows) - 1, n).astype(int)]
    for _ in range(CENTRE_STEPS):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def lists_to_probe(rows: np.ndarray, centres: np.ndarray, k: int) -> int:
    """Lists that must be probed to find ``SAMPLE_RECALL`` of the true neighbours."""
    queries = rows[:: max(1, len(rows) // SAMPLE_QUERIES)]
    own = np.arange(0, len(rows), max(1, len(rows) // SAMPLE_QUERIES))
    cosines = queries @ rows.T
    cosines[np.arange(len(own)), own] = -np.inf
    nearest = np.argsort(-cosines, axis=1)[:, : min(k, len(rows) - 1)]
    lists = (rows @ centres.T).argmax(axis=1)
    rank = np.argsort(np.argsort(-(queries @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(rank, lists[nearest], axis=1) + 1
    return int(np.quantile(needed, SAMPLE_RECALL, method="higher")) if needed.size else len(centres)


def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def scan(blocks: list[np.ndarray], query: np.ndarray, k: int) -> np.ndarray:
    """Rows that may be among the ``k`` nearest; ``blocks`` hold their columns in turn."""
    dimensions = len(query)
    first = sum(((block[: 8 * k] - query[i : i + COLUMNS]) ** 2).sum(axis=1) for i, block in _placed(blocks))
    worst = np.partition(first, k - 1)[k - 1] if len(first) > k else np.inf
    rows, distance = np.arange(len(blocks[0])), np.zeros(len(blocks[0]))
    for i, block in _placed(blocks):
        distance += ((block[rows] - query[i : i + COLUMNS]) ** 2).sum(axis=1)
        read_so_far = min(i + COLUMNS, dimensions)
        chance = 1 + DOUBT / sqrt(read_so_far) if read_so_far < dimensions else 1 + 1e-9
        stays = distance * dimensions / read_so_far <= worst * chance**2 + 1e-12
        rows, distance = rows[stays], distance[stays]
    return rows


def _placed(blocks: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    return ((i * COLUMNS, block) for i, block in enumerate(blocks))


def _probed(vectors: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """``vectors`` with one row for each of the ``probes`` nearest lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(directions(batch.column("embedding")) @ centres.T), axis=1, kind="stable")
                yield batch.append_column("list", pa.array(order[:, :probes].tolist(), pa.list_(pa.int32())))

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, list array<int>").withColumn("list", F.explode("list"))


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query."""
    ship_package(vectors.sparkSession)
    rows = stored(cleared(vectors).where(F.col("embedding").isNotNull()), "vectors")
    fitted = sample(rows, SAMPLE)
    if not len(fitted):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = centres_of(fitted, min(MOST_CENTRES, max(1, int(sqrt(rows.count()) / 2)), len(fitted)))
    probes = lists_to_probe(fitted, centres, k)
    turn = rotation(centres.shape[1])

    members = stored(_probed(rows, centres, 1), "members")
    queries = stored(_probed(rows.where(is_query).distinct(), centres, probes), "queries")
    in_list = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / MOST_MEMBERS).cast("int").alias("member_parts"))
    on_list = queries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / MOST_QUERIES).cast("int").alias("query_parts"))
    parts = in_list.join(on_list, "list")
    place = F.xxhash64("vec_id", "embedding")
    dealt_members = (
        members.join(parts, "list")
        .withColumn("member_part", F.pmod(place, "member_parts").cast("int"))
        .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)))
    )
    dealt_queries = (
        queries.join(parts.toDF(*parts.columns), "list")
        .withColumn("query_part", F.pmod(place, "query_parts").cast("int"))
        .withColumn("member_part", F.explode(F.sequence(F.lit(0), F.col("member_parts") - 1)))
    )

    def search(members: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if members.num_rows and queries.num_rows:
            ids, rows = members.column("vec_id").to_numpy(), directions(members.column("embedding"))
            turned = rows @ turn
            blocks = [np.ascontiguousarray(turned[:, i : i + COLUMNS]) for i in range(0, len(turn), COLUMNS)]
            asked = directions(queries.column("embedding"))
            for place, (own, query, turned_query) in enumerate(
                zip(queries.column("vec_id").to_pylist(), asked, asked @ turn)
            ):
                near = scan(blocks, turned_query, k + 1)
                near = near[ids[near] != own]
                score = (rows[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), place), ids[near][best], score[best]))
        place, ids, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, int), [], [])
        asked_by = queries.take(pa.array(place, pa.int64()))
        return pa.Table.from_arrays(
            [asked_by.column("vec_id"), asked_by.column("embedding"), pa.array(ids, pa.int64()), pa.array(score, pa.float64())],
            ["query_id", "embedding", "vec_id", "score"],
        )

    keys = ["list", "member_part", "query_part"]
    kind = rows.schema["embedding"].dataType.simpleString()
    found = (
        dealt_members.groupBy(*keys)
        .cogroup(dealt_queries.groupBy(*keys))
        .applyInArrow(search, f"query_id long, embedding {kind}, vec_id long, score double")
    )
    best = Window.partitionBy("query_id", "embedding").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
