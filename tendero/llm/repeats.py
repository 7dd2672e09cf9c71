"""Remove strings that occur more than once in a corpus.

Every byte that lies in a string of ``WINDOW`` bytes which also starts anywhere
else, in the same text or another, is removed. Anchors cut the texts into
segments such that equal windows end up in segments with equal anchors. Only
segments whose anchor occurs again are looked at further:

- Segments that occur again as a whole are repeated from end to end; this costs
  one count, taken before the shuffle, however many copies there are. A text sends
  equal segments of its own once, so a long run of one byte is a single row.
- Different segments with one anchor may share some windows. One copy of each
  is put into a run-compressed index, with all others of its anchor and those of
  more anchors up to a bounded size, and the index tells which windows repeat.
- An anchor with more than ``MOST_TOGETHER`` different segments, as around a
  passage that very many texts quote, is too large for one index. The windows
  of its segments are counted by their hashes instead.

Defined results: a NULL text counts as empty; matches are found in the text as
it was, not in what is left; bytes are those of UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.anchors import WINDOW, segments, string_hashes
from tendero.llm.blocks import hot_keys, join_spread
from tendero.llm.frames import read, stored
from tendero.llm.repeat_index import MOST_BYTES, repeated_starts
from tendero.session import ship_package

MOST_TOGETHER = 2000
SHARD_BYTES = 1_500_000

SEGMENTS = (
    "anchor array<long>, content array<long>, first array<int>, last array<int>, times array<int>, "
    "own_from array<int>, own_to array<int>"
)


def text_key(text: Column) -> Column:
    """Half of the text's SHA-256 value: names texts, equal ones alike."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different segments of each text, with a hash of their bytes and how often they occur in it.

    ``own_from`` and ``own_to`` tell the windows that lie in segments the text itself repeats.
    """
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            columns: list[list] = [[] for _ in range(7)]
            for text in batch.column("text").to_pylist():
                data = (text or "").encode()
                anchor, first, last = segments(np.frombuffer(data, dtype=np.uint8))
                hashes = [hashlib.blake2b(data[a : b + WINDOW], digest_size=8).digest() for a, b in zip(first.tolist(), last.tolist())]
                content, at, of, times = np.unique(
                    np.frombuffer(b"".join(hashes), dtype=np.int64), return_index=True, return_inverse=True, return_counts=True
                )
                begin, end = _runs(times[of] > 1)
                values = anchor.view(np.int64)[at], content, first[at], last[at], times, first[begin], last[end]
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = [*[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 5]
            names = ["anchor", "content", "first", "last", "times", "own_from", "own_to"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))], ["key", *names]
            )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for whole in batches:
        for start in range(0, len(whole), 64):
            batch = whole.slice(start, 64)
            rows = [
                (part["anchor"], part["content"], data[part["first"] : part["last"] + WINDOW])
                for text, parts in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist())
                for data in [text.encode()]
                for part in parts
            ]
            anchor, content, piece = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), pa.array(piece, pa.binary())],
                ["anchor", "content", "piece"],
            )


def _runs(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]])))
    return edge[::2], edge[1::2] - 1


def _search(table: pa.Table) -> pa.Table:
    """Repeated windows of the segments of some anchors, as runs of window starts."""
    table = table.sort_by("anchor")
    anchor, content = table.column("anchor").to_numpy(), table.column("content").to_numpy()
    pieces = table.column("piece").to_pylist()
    size = np.array([len(piece) + 1 for piece in pieces])
    found: list[tuple[np.ndarray, ...]] = []
    start = 0
    while start < len(pieces):
        upto = np.searchsorted(np.cumsum(size[start:]), MOST_BYTES, side="right") + start
        end = upto if upto == len(pieces) else np.searchsorted(anchor, anchor[upto])
        first, last = _runs(repeated_starts(pieces[start:end], WINDOW))
        begins = np.cumsum(size[start:end]) - size[start:end]
        of = np.searchsorted(begins, first, side="right") - 1
        found.append((anchor[start + of], content[start + of], first - begins[of], last - begins[of]))
        start = end
    columns = map(np.concatenate, zip(*found))
    return pa.Table.from_arrays(list(map(pa.array, columns)), ["anchor", "content", "from", "to"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all windows of each segment."""
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            hashes = [
                string_hashes(np.frombuffer(piece, dtype=np.uint8), WINDOW).view(np.int64)
                for piece in batch.column("piece").to_pylist()
            ]
            row = pa.array(np.repeat(np.arange(len(batch)), [len(own) for own in hashes]))
            place = np.concatenate([np.arange(len(own)) for own in hashes])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("anchor").take(row),
                    batch.column("content").take(row),
                    pa.array(place, pa.int64()),
                    pa.array(np.concatenate(hashes)),
                ],
                ["anchor", "content", "from", "window"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated windows."""
    for whole in batches:
        for start in range(0, len(whole), 256):
            batch = whole.slice(start, 256)
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                left = whole_text = (text or "").encode()
                n_spans = 0
                if ranges:
                    data = np.frombuffer(whole_text, dtype=np.uint8)
                    covers = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(covers, [r["from"] for r in ranges], 1)
                    np.add.at(covers, [r["to"] + WINDOW for r in ranges], -1)
                    removed = np.cumsum(covers[:-1]) > 0
                    left, n_spans = data[~removed].tobytes(), len(_runs(removed)[0])
                digest = hashlib.sha256(left).hexdigest()
                rows.append((len(whole_text), len(whole_text) - len(left), n_spans, digest, left.decode(errors="ignore")))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
            )


def repeated_windows(pieces: DataFrame, shards: int) -> DataFrame:
    """``anchor``, ``content`` and the runs ``from`` - ``to`` of repeated windows.

    ``pieces`` holds one copy of each segment, with ``together``, the number of
    different segments of its anchor.
    """
    kind = "anchor long, content long, from long, to long"
    indexed = (
        pieces.where(F.col("together") <= MOST_TOGETHER)
        .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(lambda table: _search(table), kind)
    )
    windows = pieces.where(F.col("together") > MOST_TOGETHER).select("anchor", "content", "piece")
    hashed = windows.mapInArrow(_windows, "anchor long, content long, from long, window long")
    again = hashed.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", "window")
    counted = hashed.join(again, ["anchor", "window"]).select("anchor", "content", "from", F.col("from").alias("to"))
    return indexed.unionByName(counted)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the remaining ``text`` of every document.

    ``kept_sha256`` is the digest of all remaining bytes; ``text`` lacks characters of which only a part remains.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("key"))
    cut = stored(keyed.select("key", "text").mapInArrow(_cut, f"key binary, {SEGMENTS}"), "segments")
    all_parts = cut.select("key", F.inline(F.arrays_zip("anchor", "content", "first", "last", "times")))
    again = stored(
        all_parts.groupBy("anchor")
        .agg(F.sum("times").alias("all"), (F.min("content") != F.max("content")).alias("differs"))
        .where(F.col("all") > 1),
        "anchors",
    )
    hot = hot_keys(again, "anchor", "all")
    live = stored(join_spread(all_parts, again.drop("all"), "anchor", hot, F.xxhash64("key", "content")), "live-segments")
    contents = stored(
        live.groupBy("anchor", "content").agg(
            F.sum("times").alias("n"),
            F.max("differs").alias("differs"),
            F.min(F.struct("key", "first", "last")).alias("at"),
        ),
        "contents",
    )
    compared = contents.where("differs")
    size = F.sum(F.col("at.last") - F.col("at.first") + WINDOW)
    shards = max(1, (compared.agg(size).first()[0] or 0) // SHARD_BYTES)
    parts = F.collect_list(F.struct("anchor", "content", "at.first", "at.last")).alias("parts")
    wanted = stored(compared.groupBy("at.key").agg(parts), "compared-segments")
    together = compared.groupBy("anchor").agg(F.count(F.lit(1)).alias("together"))
    pieces = (
        keyed.select("key", "text")
        .join(wanted.select("key"), "key", "left_semi")
        .dropDuplicates(["key"])
        .join(wanted, "key")
        .select("text", "parts")
        .mapInArrow(_slices, "anchor long, content long, piece binary")
        .join(together, "anchor")
    )
    whole = contents.where("n > 1").select(
        "anchor", "content", F.lit(0).cast("long").alias("from"), (F.col("at.last") - F.col("at.first")).cast("long").alias("to")
    )
    found = repeated_windows(pieces, shards).unionByName(whole)
    found = stored(found.groupBy("content").agg(F.collect_list(F.struct("from", "to")).alias("found")), "repeated-windows")

    hot = hot_keys(contents, "content", "n")
    placed = join_spread(live.select("key", "content", "first"), found, "content", hot, F.xxhash64("key"))
    at = F.transform("found", lambda run: F.struct((F.col("first") + run["from"]).alias("from"), (F.col("first") + run["to"]).alias("to")))
    own = cut.select("key", F.inline(F.arrays_zip(F.col("own_from").alias("from"), F.col("own_to").alias("to"))))
    ranges = (
        placed.select("key", F.inline(at))
        .unionByName(own)
        .distinct()
        .groupBy("key")
        .agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    )
    hot = hot_keys(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key", "n")
    return join_spread(keyed, ranges, "key", hot, F.xxhash64("doc_id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and what is left."""
    return without_repeats(read(spark, folder, "documents"))
