"""Exact search for the largest inner products with a bit-sliced index.

Vectors are turned into whole numbers, ``floor(256 * x)`` per component. Each task
indexes a part of the vectors: for every component and binary digit one bitmap tells
which vectors have that digit set. A query's products are sums of shifted slices, one
for each digit of its own components; they are added for all vectors at once with
bitmap arithmetic, which leaves the scores themselves as slices. The best rows are
then taken from the highest slice down: rows with the digit set go first as long as
they are enough. Rows that are still equal after the lowest slice tie, and the smaller
ids are taken. Scores of the results are computed from the whole numbers themselves.

Defined results: vectors that are NULL, hold NULL or non-finite components, or are of
another length than most take no part, nor do those with a component of a
million or more, whose products could pass 64 bits; zero vectors do. Equal scores are
ranked by the smaller id; rows without id are never found; repeated query rows
count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.frames import read, stored
from tendero.session import ship_package

MOST_ROWS, MOST_QUERIES = 8192, 2000
MOST_COMPONENT = 1_000_000


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that take part."""
    bounded = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(MOST_COMPONENT)))
    kept = vectors.where(F.col("vec_id").isNotNull() & bounded).withColumn("length", F.size("embedding"))
    usual = kept.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    return kept.where(F.col("length") == (usual["length"] if usual else 0)).select("vec_id", "embedding")


def whole_numbers(column: pa.ChunkedArray) -> np.ndarray:
    rows = np.asarray(column.combine_chunks().flatten(), dtype=np.float64).reshape(len(column), -1)
    return np.floor(256 * rows).astype(np.int64)


def slices_of(numbers: np.ndarray) -> np.ndarray:
    """Bitmaps by digit and component, lowest digit first, and behind them their complements.

    Numbers are counted from the smallest one, so none is negative.
    """
    above = np.pad(numbers - numbers.min(), ((0, -len(numbers) % 64), (0, 0))).T
    digits = max(1, int(above.max()).bit_length())
    set_bits = np.ascontiguousarray([np.packbits((above >> digit) & 1, axis=1) for digit in range(digits)]).view(np.uint64)
    return np.concatenate([set_bits, ~set_bits], axis=1)


def product_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices of each row's inner product with ``query``, less a constant; lowest digit first.

    A negative factor adds the complement, which grows as the number falls.
    """
    component = np.arange(len(query)) + np.where(query < 0, len(query), 0)
    size = np.abs(query)
    shifts = int(size.max()).bit_length()
    addends: list[list[np.ndarray]] = [[] for _ in range(len(slices) + shifts)]
    for shift in range(shifts):
        chosen = component[(size >> shift) & 1 == 1]
        for digit, bitmaps in enumerate(slices):
            addends[shift + digit].append(bitmaps[chosen])
    total: list[np.ndarray] = []
    carried: list[np.ndarray] = []
    while addends or carried:
        rows = np.concatenate([*(addends.pop(0) if addends else []), *carried, slices[0][:0]])
        carried = []
        while len(rows) > 1:
            thirds = len(rows) // 3 * 3
            if thirds:
                a, b, c = rows[0:thirds:3], rows[1:thirds:3], rows[2:thirds:3]
                half = a ^ b
                carried.append(a & b | half & c)
                rows = np.concatenate([half ^ c, rows[thirds:]])
            else:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        total.append(rows[0] if len(rows) else np.zeros_like(slices[0][0]))
    return total


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8)))


def top_rows(scores: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of the bitmap ``among`` with the highest scores, the first rows of those that tie."""
    sure, equal = np.zeros_like(among), among
    for bits in reversed(scores):
        ahead = equal & bits
        n = int(np.bitwise_count(sure | ahead).sum())
        if n > k:
            equal = ahead
        else:
            sure, equal = sure | ahead, equal & ~bits
            if n == k:
                return _rows(sure)
    first = _rows(sure)
    return np.concatenate([first, _rows(equal)[: k - len(first)]])


def largest_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest products of each query."""
    ship_package(vectors.sparkSession)
    rows = stored(usable(vectors), "vectors")
    queries = rows.where(is_query).distinct()
    row_parts = max(1, -(-rows.count() // MOST_ROWS))
    query_parts = max(1, -(-queries.count() // MOST_QUERIES))
    place = F.xxhash64("vec_id", "embedding")

    def dealt(df: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)))
        return df.withColumn(own, F.pmod(place, F.lit(parts)).cast("int")).withColumn(other, spread)

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if members.num_rows and asked.num_rows:
            members = members.sort_by("vec_id")
            ids, numbers = members.column("vec_id").to_numpy(), whole_numbers(members.column("embedding"))
            slices = slices_of(numbers)
            there = np.pad(np.ones(len(ids), np.uint8), (0, -len(ids) % 64))
            for i, (own, query) in enumerate(zip(asked.column("vec_id").to_pylist(), whole_numbers(asked.column("embedding")))):
                others = there.copy()
                others[: len(ids)][ids == own] = 0
                best = top_rows(product_slices(slices, query), np.packbits(others).view(np.uint64), k)
                found.append((np.full(len(best), i), ids[best], numbers[best] @ query))
        i, ids, score = map(np.concatenate, zip(*found)) if found else (np.empty(0, int), [], [])
        asked_by = asked.take(pa.array(i, pa.int64()))
        return pa.Table.from_arrays(
            [asked_by.column("vec_id"), asked_by.column("embedding"), pa.array(ids, pa.int64()), pa.array(score, pa.int64())],
            ["query_id", "embedding", "vec_id", "score"],
        )

    keys = ["row_part", "query_part"]
    kind = rows.schema["embedding"].dataType.simpleString()
    found = (
        dealt(rows, "row_part", row_parts, "query_part", query_parts)
        .groupBy(*keys)
        .cogroup(dealt(queries, "query_part", query_parts, "row_part", row_parts).groupBy(*keys))
        .applyInArrow(search, f"query_id long, embedding {kind}, vec_id long, score long")
    )
    best = Window.partitionBy("query_id", "embedding").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector."""
    return largest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
