"""Score text quality line by line with a linear-chain conditional random field.

Each line gets a few measures (shares of capitals, signs, digits and repeated
words, word length and so on). The field labels every line good or bad from
its own measures, those of the lines before and after it, and the labels of
its neighbours. Forward and backward sums give each line's probability of
being good; their mean, weighted by line length, is the document's score.

The field is fitted in numpy on labelled documents, whose lines all carry the
document's label. The fit uses a bounded sample: about ``FIT_DOCS`` documents, and
of each a stretch of at most ``FIT_LINES`` lines from anywhere in it, of which only
the measures leave the tasks. Everything else covers all documents and whole texts.

Defined results: a NULL text is scored as the empty text, which is one empty
line; with no labels, or labels of one kind only, every document gets the
mean label (1 if there is none).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.frames import place_in_draw, read
from tendero.session import ship_package

FIT_DOCS = 3000
FIT_LINES = 100
FIT_STEPS = 300
GOOD_SCORE = 0.7

# Texts are measured in chunks of about so many bytes.
CHUNK_BYTES = 500_000

FOLDS, HELD_OUT_FOLD = 4, 2

CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"!?",
    b".,;:'\"()-",
    b" \t",
)
CLASS_OF = np.zeros((256, len(CLASSES)), dtype=bool)
for _place, _members in enumerate(CLASSES):
    CLASS_OF[list(_members), _place] = True
MEASURES = len(CLASSES) + 4


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that no fit may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def measure(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of every line, line lengths, and the number of lines per text."""
    data = np.frombuffer(("\n".join(texts) + "\n").encode(), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    length = ends - starts
    shares = np.empty((len(ends), MEASURES))
    for place in range(len(CLASSES)):
        upto = np.concatenate([[0], np.cumsum(CLASS_OF[:, place][data])])
        shares[:, place] = (upto[ends] - upto[starts]) / np.maximum(length, 1)
    at = 0
    for text in texts:
        before: set[str] = set()
        for line in text.split("\n"):
            words = line.split()
            n = len(words)
            shares[at, -4:] = (
                len(set(words)) / n if n else 1.0,
                min(len(line) / n, 40) / 10 if n else 0.0,
                min(n, 50) / 50,
                line in before,
            )
            before.add(line)
            at += 1
    return shares, length, np.array([text.count("\n") + 1 for text in texts])


def with_neighbours(shares: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Measures of a line, of its neighbours (its own at a text's ends) and a constant."""
    last = np.cumsum(lines) - 1
    first = last - lines + 1
    at = np.arange(len(shares))
    before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(at) - 1)
    before[first], after[last] = first, last
    return np.hstack([shares, shares[before], shares[after], np.ones((len(shares), 1))])


@dataclass
class LineField:
    """Weights of the measures for "good", and the pull between neighbours' labels.

    ``pull[a, b]`` belongs to label ``b`` following label ``a``; 1 is good.
    """

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pull: np.ndarray

    def evidence(self, shares: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return with_neighbours((shares - self.centre) / self.scale, lines) @ self.weights

    def good(self, evidence: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and expected counts of label pairs.

        All texts advance together, one line at a time; sorted by length, the
        texts that still have lines are always the first ones.
        """
        order = np.argsort(-lines, kind="stable")
        first = (np.cumsum(lines) - lines)[order]
        active = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), side="left")
        step = np.exp(self.pull - self.pull.max())
        favour = np.stack([_sigmoid(-evidence), _sigmoid(evidence)], axis=1)
        forward, backward = np.empty_like(favour), np.ones_like(favour)
        state = np.ones((len(lines), 2))
        for t, n in enumerate(active):
            at = first[:n] + t
            state = (state[:n] @ step if t else state[:n]) * favour[at]
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = first[: active[t]] + t
            coming = favour[at] * backward[at]
            state = coming @ step.T
            joint = forward[at - 1][:, :, None] * step * coming[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = state / state.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs

    def score(self, texts: Sequence[str]) -> np.ndarray:
        shares, length, lines = measure(texts)
        good, _ = self.good(self.evidence(shares, lines), lines)
        weight = length + 1.0
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(shares: np.ndarray, lines: np.ndarray, labels: Sequence[int], steps: int = FIT_STEPS) -> LineField:
    """Maximize the likelihood of the line labels, each document counting once.

    ``shares`` holds the measures of all lines, ``lines`` their number per document.
    """
    centre, scale = shares.mean(axis=0), shares.std(axis=0) + 0.05
    inputs = with_neighbours((shares - centre) / scale, lines)
    labels = np.repeat(np.asarray(labels, dtype=float), lines)
    share = np.repeat(1 / lines, lines) / len(lines)
    field = LineField(centre, scale, np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lines) - lines] = False
    seen = np.diag([(labels[inner] == 0).sum(), (labels[inner] == 1).sum()]) / max(len(labels), 1)
    moments = np.zeros((2, len(field.weights) + 4))
    for i in range(1, steps + 1):
        good, pairs = field.good(inputs @ field.weights, lines)
        slope = np.concatenate(
            [
                ((labels - good) * share) @ inputs - 1e-4 * field.weights,
                (seen - pairs / max(len(labels), 1) - 1e-2 * field.pull).ravel(),
            ]
        )
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * [slope, slope**2]
        change = 0.1 * (moments[0] / (1 - 0.9**i)) / (np.sqrt(moments[1] / (1 - 0.99**i)) + 1e-8)
        field.weights = field.weights + change[:-4]
        field.pull = field.pull + change[-4:].reshape(2, 2)
    return field


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCS) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Measured lines, their number per document, and the labels of about ``most`` documents outside the held-out fold."""
    known = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where(F.col("quality") == F.col("other"))
        .select("doc_id", "quality")
    )
    picked = known.where(place_in_draw("doc_id") < most / max(1, known.count()))

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                shares, _, (n,) = measure([text])
                start = len(text) % max(1, n - FIT_LINES + 1)
                found.append(shares[start : start + FIT_LINES].ravel())
            rows = pa.array(found, pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), rows], ["doc_id", "quality", "shares"])

    # The picked ids are few whatever the number of documents.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
    kinds = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, quality {texts.schema['quality'].dataType.simpleString()}"
    rows = texts.mapInArrow(stretch, f"{kinds}, shares array<double>").limit(2 * most).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["shares"]))
    shares = np.array([value for row in rows for value in row["shares"]]).reshape(-1, MEASURES)
    return shares, np.array([len(row["shares"]) // MEASURES for row in rows], dtype=np.int64), [row["quality"] for row in rows]


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` packed as ``document``, with the quality ``score`` of its text."""
    ship_package(docs.sparkSession)
    shares, lines, marks = labelled_sample(docs, labels)
    field = fit(shares, lines, marks) if len(set(marks)) > 1 else None
    usual = float(np.mean(marks)) if marks else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("document").field("text").to_pylist()]
            scores = [np.full(len(chunk), usual) if field is None else field.score(chunk) for chunk in _chunks(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(np.concatenate([[], *scores]), pa.float64())],
                ["document", "score"],
            )

    packed = docs.select(F.struct("*").alias("document"))
    return packed.mapInArrow(run, f"document {packed.schema['document'].dataType.simpleString()}, score double")


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            yield texts[start : i + 1]
            start, size = i + 1, 0


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score as good, with their own columns."""
    return scored(docs, labels).where(F.col("score") >= GOOD_SCORE).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, read(spark, folder, "labels")).select(
        "document.doc_id",
        held_out(F.col("document.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
