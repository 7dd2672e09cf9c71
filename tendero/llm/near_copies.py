"""Group near-copies of texts by MinHash bands, odd sketches and exact sets.

Every text becomes its set of word shingles; texts with equal sets are one
node from then on. MinHash samples of the set serve twice. Bands of them deal
the nodes into buckets, and nodes that share a bucket may be linked. All of
them are folded into an odd sketch, a bitmap in which each sample flips one
bit: the more bits of two sketches differ, the less similar are the sets, and
high similarities are estimated sharply. Pairs that pass the sketch are
confirmed on the full sets.

To keep large groups of copies linear, no bucket emits all its pairs. Each
node is first compared with the ``LEADERS`` smallest nodes of its buckets,
which connects almost all groups. Buckets that then still hold several groups
are compared in full, in blocks of bounded size; a block only reports links
that connect groups.

Defined results: a text without words has an empty set and is never linked; a
document without id is never linked, has no component and is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.blocks import block_pairs
from tendero.llm.components import components
from tendero.llm.frames import read, stored
from tendero.llm.shingles import SEED, mixed, shingle_sets
from tendero.session import ship_package

BANDS, BAND_ROWS = 24, 5
SAMPLES = 240
SKETCH_BITS = 1024
LEADERS = 4
BLOCK = 400

# About four standard deviations of a similarity estimated from two sketches.
SKETCH_SLACK = 0.12

FACTORS = SEED.integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SALTS = SEED.integers(1, 2**63, SAMPLES, dtype=np.uint64)


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``SAMPLES`` MinHash values for each set; all sets hold something."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in FACTORS], axis=1)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps, as rows of 64-bit words, in which every sample flips a bit."""
    bit = (mixed(samples ^ SALTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    flips = np.bincount(
        (bit + np.arange(len(samples))[:, None] * SKETCH_BITS).ravel(), minlength=len(samples) * SKETCH_BITS
    )
    return np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(len(samples), -1)


def most_differing(similarity: float) -> int:
    """How many bits two sketches of sets this similar may differ in."""
    flips = 2 * SAMPLES * (1 - (similarity - SKETCH_SLACK))
    return int(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips))


def _arrays(rows: np.ndarray) -> pa.ListArray:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(
        np.arange(0, rows.size + 1, width, dtype=np.int32), pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    )


def _name(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``n_shingles``, ``node`` (names the set), ``bands`` and ``sketch``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                sets = list(shingle_sets(batch.column("text").to_pylist()))
                samples = min_hashes([s if len(s) else np.zeros(1, np.uint64) for s in sets])
                rows = samples[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
                bands = mixed((mixed(rows) * FACTORS[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + SALTS[:BANDS])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("digest"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(_name, sets), pa.binary()),
                        _arrays(bands),
                        _arrays(odd_sketches(samples)),
                    ],
                    ["doc_id", "digest", "n_shingles", "node", "bands", "sketch"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.md5("text").alias("digest"), "text").mapInArrow(
        run, f"doc_id {kind}, digest string, n_shingles long, node binary, bands array<long>, sketch array<long>"
    )


def full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the nodes, made again from one of their documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                sets = list(shingle_sets(whole.slice(start, 256).column("text").to_pylist()))
                lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(map(_name, sets), pa.binary()), lists], ["node", "shingles"])

    texts = docs.select("doc_id", "text").join(nodes.select("doc_id").distinct(), "doc_id", "left_semi")
    made = texts.select("text").mapInArrow(run, "node binary, shingles array<long>")
    return made.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _similar(common: Column, sizes: Column, percent: int) -> Column:
    return 100 * common >= percent * (sizes - common)


def confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches and then whose full sets are similar enough."""
    sketch = nodes.select("node", "sketch")
    words = SKETCH_BITS // 64
    differing = sum(
        (F.bit_count(F.col("left")[i].bitwiseXOR(F.col("right")[i])) for i in range(1, words)),
        F.bit_count(F.col("left")[0].bitwiseXOR(F.col("right")[0])),
    )
    near = (
        pairs.join(sketch.toDF("a", "left"), "a")
        .join(sketch.toDF("b", "right"), "b")
        .where(differing <= most_differing(percent / 100))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("left", "right"))
    return (
        near.join(sets.toDF("a", "left"), "a")
        .join(sets.toDF("b", "right"), "b")
        .where(_similar(common, F.size("left") + F.size("right"), percent))
        .select("a", "b")
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of slices of the incidence matrix."""
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, len(values), 4096):
        first, last = np.searchsorted(place, [start, start + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[row[first:last], place[first:last] - start] = 1
        counts += part @ part.T
    return counts


def joining_links(
    sketches: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between rows of different labels, no more than it takes to join the labels."""
    most = most_differing(percent / 100)
    near = np.zeros(len(labels), dtype=bool)
    for i, own in enumerate(sketches):
        differing = np.bitwise_count(sketches ^ own).sum(axis=1)
        near[i] = ((differing <= most) & (labels != labels[i])).any()
    rows = np.flatnonzero(near)
    if not len(rows):
        return []
    size = np.array([len(sets[i]) for i in rows])
    common = common_counts([sets[i] for i in rows]).astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size - common)
    links, label = [], labels[rows].copy()
    for i in range(len(rows)):
        for other in np.unique(label[linked[i] & (label != label[i])]):
            j = np.flatnonzero(linked[i] & (label == other))[0]
            links.append((rows[i], rows[j]))
            label[label == other] = label[i]
    return links


def crossing_links(members: DataFrame, sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Links found by comparing whole buckets, block by block.

    ``members`` has ``bucket``, ``size`` of the bucket, ``node`` and ``label``.
    """
    rows = block_pairs(members, "node", "size", BLOCK)
    full = rows.join(nodes.select("node", "sketch"), "node").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_pylist()
        labels = np.unique(np.array(table.column("label").to_pylist(), dtype=object), return_inverse=True)[1]
        sketches = np.array(table.column("sketch").to_pylist(), dtype=np.int64)
        sets = [np.array(s, dtype=np.int64) for s in table.column("shingles").to_pylist()]
        links = joining_links(sketches, labels, sets, percent)
        columns = [pa.array([node[pair[side]] for pair in links], pa.binary()) for side in (0, 1)]
        return pa.Table.from_arrays(columns, ["a", "b"])

    return full.groupBy("bucket", "block_a", "block_b").applyInArrow(compare, "a binary, b binary")


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if their sets have ``percent`` of their union in
    common; a component is named by its smallest ``doc_id``.
    """
    signed = stored(signatures(docs), "signatures")
    nodes = stored(
        signed.where(F.col("doc_id").isNotNull() & F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("of"))
        .select("node", "of.*"),
        "nodes",
    )
    dealt = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(dealt.join(shared, "bucket"), "buckets")
    sets = stored(
        full_sets(docs, nodes.join(members.select("node"), "node", "left_semi").select("node", "doc_id")), "sets"
    )

    by_node = Window.partitionBy("bucket").orderBy("node")
    leaders = members.select("bucket", F.col("node").alias("a"), F.row_number().over(by_node).alias("place"))
    pairs = (
        members.select("bucket", F.col("node").alias("b"))
        .join(leaders.where(F.col("place") <= LEADERS).select("bucket", "a"), "bucket")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )
    links = stored(confirmed(pairs, nodes, sets, percent), "copies")

    labelled = members.join(components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed_up = (
        labelled.where(F.col("size") > LEADERS + 1)
        .groupBy("bucket")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"))
        .where("least <> most")
    )
    more = crossing_links(labelled.join(mixed_up.select("bucket"), "bucket", "left_semi"), sets, nodes, percent)
    groups = components(stored(links.unionByName(more), "copies"))

    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "label").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(found, "node", "left").select("doc_id", "digest", "n_shingles", component.alias("component_id"))


def without_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; rows equal in id and text count once.

    Rows that share an id but not their text are dropped or kept each for itself.
    """
    groups = stored(near_copies(docs, percent).where(F.col("doc_id").isNotNull()), "groups")
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id", "digest").distinct()
    repeated = stored(groups.groupBy("doc_id", "digest").count().where("count > 1").select("doc_id", "digest"), "repeated")

    def with_or_without(rows: DataFrame, named: DataFrame, how: str) -> DataFrame:
        return rows.join(named, (rows["doc_id"] == named["doc_id"]) & (F.md5(rows["text"]) == named["digest"]), how)

    rest = with_or_without(docs, dropped, "left_anti")
    again = with_or_without(rest, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return with_or_without(rest, repeated, "left_anti").unionByName(again)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their shingles, and the one kept of each."""
    found = near_copies(read(spark, folder, "documents"), percent=85).drop("digest")
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
