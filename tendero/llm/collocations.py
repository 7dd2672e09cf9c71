"""Find phrases whose words go together more often than their parts alone.

Every run of one to four words gets a fingerprint from a prefix polynomial over its
words' hashes, so a whole chunk of texts is hashed with a few array operations. Spark
adds up the fingerprints of words and word pairs first, then those of longer runs whose
pairs are all frequent. A bitmap of the frequent fingerprints decides; one that fills up
lets more runs through but loses none. In the last pass each chunk keeps, for each
frequent fingerprint, a pointer to its first occurrence, compares the words of all others
with that one and writes out the phrase found there with its count. Spark adds these up
by their text, so equal fingerprints of different phrases never mix, and no other
phrase is ever written out.

Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and the control
characters 10 to 13; words are runs of anything but spaces and tabs, and phrases stay
inside a piece. All counts are per language.

A phrase of 2 to 4 words that occurs ``least`` times or more is a candidate. Cut in two,
it scores ``floor(2000000 * a / (l + r))`` for its count ``a`` and the counts of both parts;
its lowest-scoring cut counts. Candidates that lie in a longer one with at least 80 %
of their count are dropped.

Defined results: NULL and empty texts have no words; NULL languages count as ``und``;
repeated documents count each time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tendero.llm.frames import read, stored
from tendero.llm.shingles import mixed
from tendero.llm.words import PIECE_END, TEXT_END, byte_table, chunks, split_texts, text_bytes
from tendero.session import ship_package

LONGEST = 4
CONTAINED_SHARE = 80  # percent of a phrase's count
FEWEST_SLOTS, MOST_SLOTS = 20, 30  # powers of two, in bits of the bitmap
UNKNOWN_LANGUAGE = "und"

WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
FOLD = byte_table(spaces=b" \t", piece_ends=b".,;:!?\n\x0b\x0c\r")
BASE = 0x9E3779B97F4A7C15


class Chunk:
    """The words of some texts as numbers, with the fingerprints of all their runs."""

    def __init__(self, batch: pa.RecordBatch):
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        text_end, piece_end = numbers[TEXT_END], numbers[PIECE_END]
        words = split_texts(text_bytes(batch), FOLD)
        found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        inside = found > piece_end
        self.names = pa.array(numbers, pa.binary())
        self.words = found[inside]
        self.text = np.cumsum(found == text_end, dtype=np.int32)[inside]
        self.piece = np.cumsum(~inside, dtype=np.int32)[inside]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)) | np.uint64(1)
        self.language = np.array([xxhash.xxh3_64_intdigest(name) for name in batch.column("lang").to_pylist()], np.uint64)
        self._back = _powers(pow(BASE, -1, 2**64), len(self.words) + 1)
        self._sums = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(hashes[self.words] * _powers(BASE, len(self.words) + 1)[:-1], out=self._sums[1:])

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``width`` words that lies in one piece."""
        last = len(self.words) - width + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        whole = np.flatnonzero(self.piece[:last] == self.piece[width - 1 :])
        sums = (self._sums[whole + width] - self._sums[whole]) * self._back[whole]
        return whole, mixed(mixed(sums + np.uint64(width)) ^ self.language[self.text[whole]])

    def known(self, width: int, bitmap: np.ndarray) -> np.ndarray:
        """For every word whether the bitmap holds the run of ``width`` words that it begins."""
        first, prints = self.runs(width)
        known = np.zeros(len(self.words), dtype=bool)
        known[first[_holds(bitmap, prints)]] = True
        return known

    def same_words(self, a: np.ndarray, b: np.ndarray, width: int) -> np.ndarray:
        return np.logical_and.reduce([self.words[a + place] == self.words[b + place] for place in range(width)])

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        parts = [self.names.take(pa.array(self.words[first + place])) for place in range(width)]
        return pc.binary_join_element_wise(*parts, b" ").cast(pa.string())


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _frequent_words_and_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Fingerprints of the words and word pairs that occur ``least`` times or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            chunk = Chunk(batch)
            for width in (1, 2):
                yield _counts(chunk.runs(width)[1])

    return _summed(texts.mapInArrow(run, "print long, times long"), least)


def _frequent_longer_runs(texts: DataFrame, bitmap: np.ndarray, least: int) -> DataFrame:
    """The same for longer runs; the bitmap holds all frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            chunk = Chunk(batch)
            pairs = chunk.known(2, bitmap)
            for width in range(3, LONGEST + 1):
                first, prints = chunk.runs(width)
                yield _counts(prints[np.logical_and.reduce([pairs[first + place] for place in range(width - 1)])])

    return _summed(texts.mapInArrow(run, "print long, times long"), least)


def _counts(prints: np.ndarray) -> pa.RecordBatch:
    own, times = np.unique(prints, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(times)], ["print", "times"])


def _summed(counted: DataFrame, least: int) -> DataFrame:
    frequent = counted.groupBy("print").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return stored(frequent.select("print"), "frequent")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """A bit for the first binary digits of every fingerprint; its size is bounded whatever their number."""
    digits = min(MOST_SLOTS, max(FEWEST_SLOTS, (16 * prints.count()).bit_length()))
    slot = F.shiftrightunsigned("print", 64 - digits) + 1  # Spark counts these from 1
    parts = prints.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    held = np.zeros((2**digits // 32768, 4096), dtype=np.uint8)
    for part, bits in parts.collect():
        held[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return held.reshape(-1)


def _holds(bitmap: np.ndarray, prints: np.ndarray) -> np.ndarray:
    slot = prints >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def occurrences(batch: pa.RecordBatch, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, ``width`` and count of the runs whose fingerprints are in the bitmap."""
    chunk = Chunk(batch)
    for width in range(1, LONGEST + 1):
        first, prints = chunk.runs(width)
        kept = _holds(bitmap, prints)
        first, prints = first[kept], prints[kept]
        while len(first):
            _, at, group = np.unique(prints, return_index=True, return_inverse=True)
            pointer = first[at]
            equal = chunk.same_words(first, pointer[group], width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("lang").take(pa.array(chunk.text[pointer])),
                    chunk.phrases(pointer, width),
                    pa.array(np.full(len(at), width), pa.int32()),
                    pa.array(np.bincount(group[equal], minlength=len(at)), pa.int64()),
                ],
                ["lang", "phrase", "width", "times"],
            )
            first, prints = first[~equal], prints[~equal]


def frequent_runs(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``width`` and count ``a`` of all runs of one to four words that occur ``least`` times."""
    words_and_pairs = _frequent_words_and_pairs(texts, least)
    longer = _frequent_longer_runs(texts, _bitmap(words_and_pairs), least)
    bitmap = _bitmap(words_and_pairs.union(longer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield from occurrences(batch, bitmap)

    found = texts.mapInArrow(run, "lang string, phrase string, width int, times long")
    runs = found.groupBy("lang", "phrase", "width").agg(F.sum("times").alias("a"))
    return stored(runs.where(F.col("a") >= least), "phrases")


def collocations(documents: DataFrame, least: int, most: int) -> DataFrame:
    """The ``most`` best phrases of each language, with their counts and scores."""
    ship_package(documents.sparkSession)
    texts = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    runs = frequent_runs(texts, least)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    word_totals = texts.groupBy("lang").agg(F.sum(words).alias("n"))

    candidates = runs.where(F.col("width") > 1).withColumn("words", F.split("phrase", " "))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1))).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("width")), " ").alias("right"),
    )
    parts = runs.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_count"))
    left = parts.toDF("lang", "left", "l")
    right = parts.toDF("lang", "right", "r")
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = (
        candidates.where(F.col("width") > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("width") - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("width") - F.col("size") + 1)))
        .withColumn("phrase", F.array_join(F.slice("words", F.col("first"), F.col("size")), " "))
    )
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    swallowed = F.col("longer").isNotNull() & (100 * F.col("longer") >= CONTAINED_SHARE * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(around, ["lang", "phrase"], "left")
        .where(~swallowed)
        .select("lang", "phrase", "a", "cut.*")
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= most)
        .join(word_totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of each language among those that occur 30 times."""
    return collocations(read(spark, folder, "documents"), least=30, most=2000)
