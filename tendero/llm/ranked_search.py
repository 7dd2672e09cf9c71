"""Rank documents for query texts by reading impact-sorted lists, without random access.

Each task holds the lists of its own documents: for every query term the
documents that hold it, highest impact first. All lists of a query are read from
the top in growing steps. What was read gives each document a lowest possible
score; the next unread impact of each list, where the document wasn't met yet,
gives the highest. Documents that can't reach the best ``k`` are out. Reading goes
on until no interval of the others is open, so membership, ties and scores are
final. The best of all tasks are then ranked together.

A term is a run of letters and digits, where every character beyond ASCII counts
as one; only A-Z are lower-cased. The score of a document sums, over the query's
terms with repeats, ``weight * ((1000000000 * tf) div (1000 * tf + 12 * m))``, where
``tf`` counts the term in the document, ``m`` is ``75 + (25 * n * N) div L`` for its ``n``
terms, ``N`` documents with terms and ``L`` terms in all, and ``weight`` is
``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for the ``df`` documents that hold it.

Query texts are taken in blocks of about ``BLOCK_CHARS`` characters, which every task
gets whole; documents stay where they are.

Defined results: NULL and empty texts hold no terms and never rank, nor do scores of
0; a query without terms gets no rows; equal scores are ranked by the smaller id, NULL
first; repeated documents rank each on its own; repeated query rows count once,
and different texts under one item id are ranked each on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.frames import read, stored
from tendero.llm.words import TEXT_END, byte_table, chunks, split_texts, text_bytes
from tendero.session import ship_package

BLOCK_CHARS = 2_000_000
FIRST_STEP, GROWTH = 256, 4
NO_ID = np.iinfo(np.int64).min

FOLD = byte_table(spaces=bytes(b for b in range(128) if not chr(b).isalnum()))


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document ``doc_id``, its number of terms ``n`` and, for terms of the vocabulary, ``terms`` and ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary | {TEXT_END: -2}
        width = len(vocabulary) + 1
        for batch in chunks(batches):
            words = split_texts(text_bytes(batch), FOLD)
            terms = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
            ends = terms == -2
            place = np.cumsum(ends)[~ends]
            terms = terms[~ends]
            known = terms >= 0
            held, counts = np.unique(place[known] * width + terms[known], return_counts=True)
            starts = pa.array(np.searchsorted(held, np.arange(len(batch) + 1) * width), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.bincount(place, minlength=len(batch)), pa.int64()),
                    pa.ListArray.from_arrays(starts, pa.array(held % width, pa.int32())),
                    pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "n", "terms", "counts"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows among ``size`` that may be in the best ``k`` with a score of ``least`` or more, and their exact scores.

    Each list holds rows and what they add to the score, largest first.
    """
    low = np.zeros(size, dtype=np.int64)
    read, step = 0, FIRST_STEP
    while True:
        for rows, parts in lists:
            low[rows[read : read + step]] += parts[read : read + step]
        read, step = read + step, step * GROWTH
        unread = [int(parts[read]) if read < len(parts) else 0 for _, parts in lists]
        high = low + sum(unread)
        for (rows, _), most in zip(lists, unread):
            if most:
                high[rows[:read]] -= most
        worst = max(least, int(np.partition(low, -k)[-k]) if size > k else 1)
        stays = high >= worst
        if (high[stays] == low[stays]).all():
            rows = np.flatnonzero(stays)
            return rows, low[rows]


def _impact_lists(batch: pa.RecordBatch, mean_length: tuple[int, int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per term the rows that hold it and their impacts, largest first."""
    documents, all_terms = mean_length
    m = 75 + 25 * batch.column("n").to_numpy() * documents // all_terms
    terms = batch.column("terms").flatten().to_numpy()
    tf = batch.column("counts").flatten().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column("terms")).to_numpy())
    impact = 1_000_000_000 * tf // (1000 * tf + 12 * m[rows])
    order = np.lexsort((-impact, terms))
    starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
    return {
        int(terms[order[start]]): (rows[order[start:end]], impact[order[start:end]])
        for start, end in zip(starts, [*starts[1:], len(order)])
    }


def _search_block(documents: DataFrame, asked: list[Row], k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` for the queries of one block."""
    queries = [Counter(split_texts([(row["text"] or "").encode()], FOLD)[:-1]) for row in asked]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*queries)))}
    counted = stored(term_counts(documents, vocabulary), "terms")
    with_terms, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {term: floor(1000 * log((2 * with_terms + 2) / (2 * df + 1))) for term, df in held_by.items()}
    weighted = [
        [(vocabulary[term], times * weights[vocabulary[term]]) for term, times in query.items() if vocabulary[term] in weights]
        for query in queries
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[np.ndarray] = [np.empty(0, np.int64)] * len(weighted)
        for batch in batches:
            if not len(batch) or not all_terms:
                continue
            lists = _impact_lists(batch, (with_terms, all_terms))
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            items, found, scores = [], [], []
            for item, query in enumerate(weighted):
                own = [(lists[t][0], w * lists[t][1]) for t, w in query if w and t in lists]
                if not own:
                    continue
                least = int(best[item][0]) if len(best[item]) == k else 1
                rows, score = best_rows(own, len(batch), k, least)
                first = np.lexsort((ids[rows], -score))[:k]
                items.append(np.full(len(first), item))
                found.append(rows[first])
                scores.append(score[first])
                best[item] = np.sort(np.concatenate([best[item], score[first]]))[-k:]
            if items:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(items), pa.int32()),
                        batch.column("doc_id").take(pa.array(np.concatenate(found))),
                        pa.array(np.concatenate(scores), pa.int64()),
                    ],
                    ["item", "doc_id", "score"],
                )

    spark = documents.sparkSession
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (
        counted.mapInArrow(run, "item int, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    ids = spark.createDataFrame([(item, row["item_id"]) for item, row in enumerate(asked)], "item int, item_id long")
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each item's text."""
    ship_package(documents.sparkSession)
    asked = items.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = max(1, ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(documents, asked.where(block == number).collect(), k) for number in range(blocks)]
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that are most like each benchmark item."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=20)
