"""Tell the language of texts with a small convolutional network over bytes.

A text's bytes are cut into windows of fixed length. Each byte becomes a short
vector; filters two, three and four bytes wide run over the window, the
strongest answer of each filter is kept, and a softmax over these gives the
probability of each language. A text's score is the mean over its windows,
weighted by the bytes they hold.

The network is trained in numpy on labelled texts outside the held-out fold. A
bounded sample is enough: about ``FIT_DOCS`` documents, as many of each language if
there are, and from anywhere in each of them up to ``FIT_WINDOWS`` windows. Of more than
``MOST_LANGUAGES`` languages the most frequent are learned. Whole texts are predicted.

Defined results: a NULL text and a text without letters are ``und`` with score
0, as is every text if no language is known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.frames import place_in_draw, read
from tendero.llm.line_quality import held_out
from tendero.session import ship_package

FIT_DOCS = 2000
FIT_WINDOWS = 16
MOST_LANGUAGES = 500
FIT_STEPS = 400
FIT_BATCH = 128

WINDOW = 128
BYTE_VALUES = 8
FILTERS = {2: 12, 3: 18, 4: 18}
WIDEST = max(FILTERS)

# Windows that run through the network together; few, so that they stay in the processor's cache.
TOGETHER = 128

UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, the bytes each of them holds, and the number of windows per text."""
    encoded = [text.encode() for text in texts]
    counts = np.array([max(1, -(-len(data) // WINDOW)) for data in encoded])
    padded = b"".join(data.ljust(n * WINDOW, b"\0") for data, n in zip(encoded, counts.tolist()))
    held = np.full(counts.sum(), WINDOW)
    held[np.cumsum(counts) - 1] = np.maximum(1, [len(data) for data in encoded] - (counts - 1) * WINDOW)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, WINDOW), held, counts


class ByteNetwork:
    def __init__(self, languages: Sequence[str]):
        draw = np.random.default_rng(11)
        n = sum(FILTERS.values())
        self.languages = list(languages)
        width = np.repeat(list(FILTERS), list(FILTERS.values()))
        self.reach = (np.arange(WIDEST * BYTE_VALUES)[:, None] < width * BYTE_VALUES).astype(np.float32)
        self.weights = [
            draw.normal(0, 0.5, (256, BYTE_VALUES)),
            draw.normal(0, 0.3, self.reach.shape) * self.reach,
            np.zeros(n),
            draw.normal(0, 0.1, (n, len(languages))),
            np.zeros(len(languages)),
        ]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Spread-out inputs, place and value of each filter's strongest answer, probabilities."""
        values, filters, bias, out, out_bias = self.weights
        spread = np.lib.stride_tricks.sliding_window_view(
            values[rows].reshape(len(rows), -1), WIDEST * BYTE_VALUES, axis=1
        )[:, ::BYTE_VALUES]
        answers = (spread.reshape(-1, WIDEST * BYTE_VALUES) @ filters).reshape(len(rows), -1, filters.shape[1])
        strongest = answers.max(axis=1)
        pooled = np.maximum(strongest + bias, 0)
        scores = pooled @ out + out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return spread, answers, pooled, scores / scores.sum(axis=1, keepdims=True)

    def slopes(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean cross-entropy."""
        values, filters, _, out, _ = self.weights
        spread, answers, pooled, chances = self.forward(rows)
        error = chances.copy()
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ out.T) * (pooled > 0)
        place = answers.argmax(axis=1)
        seen = spread[np.arange(len(rows))[:, None], place]
        to_values = np.zeros_like(values)
        of_inputs = (back[:, :, None] * filters.T).reshape(*place.shape, WIDEST, BYTE_VALUES)
        at = rows[np.arange(len(rows))[:, None, None], place[:, :, None] + np.arange(WIDEST)]
        np.add.at(to_values, at, of_inputs)
        to_filters = np.einsum("nf,nfd->df", back, seen) * self.reach
        return [to_values, to_filters, back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]

    def fit(self, rows: np.ndarray, labels: Sequence[str]) -> ByteNetwork:
        """Train with Adam on labelled windows."""
        number = {language: i for i, language in enumerate(self.languages)}
        known = np.array([number[label] for label in labels])
        draw = np.random.default_rng(12)
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, FIT_STEPS + 1):
            picked = draw.integers(0, len(rows), FIT_BATCH)
            for i, slope in enumerate(self.slopes(rows[picked], known[picked])):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope**2
                move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
                self.weights[i] = self.weights[i] - np.float32(0.01) * move
        return self

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Probability of each language, one row per text."""
        rows, held, counts = windows(texts)
        chances = np.concatenate(
            [self.forward(rows[i : i + TOGETHER])[3] for i in range(0, len(rows), TOGETHER)]
        ) * held[:, None]
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(chances, starts) / np.add.reduceat(held, starts)[:, None]


def labelled_sample(docs: DataFrame) -> tuple[np.ndarray, list[str]]:
    """Windows to learn from, and their languages."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return np.empty((0, WINDOW), np.uint8), []
    shares = [F.lit(value) for lang, n in counts for value in (lang, FIT_DOCS / len(counts) / n)]
    picked = known.where(place_in_draw("doc_id") < F.try_element_at(F.create_map(*shares), F.col("lang")))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept: list[tuple[str, bytes]] = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if has_letter(text):
                    rows = windows([text])[0]
                    chosen = np.random.default_rng(len(text)).permutation(len(rows))[:FIT_WINDOWS]
                    kept += [(lang, row.tobytes()) for row in rows[np.sort(chosen)]]
            langs, rows = zip(*kept) if kept else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(rows, pa.binary())], ["lang", "row"])

    found = sorted((bytes(row["row"]), row["lang"]) for row in picked.mapInArrow(draw, "lang string, row binary").collect())
    rows = np.frombuffer(b"".join(row for row, _ in found), dtype=np.uint8).reshape(-1, WINDOW)
    return rows, [lang for _, lang in found]


def predicted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its ``score`` for every document."""
    ship_package(docs.sparkSession)
    rows, labels = labelled_sample(docs)
    network = ByteNetwork(sorted(set(labels))).fit(rows, labels) if labels else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                texts = [text or "" for text in batch.column("text").to_pylist()]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                lettered = [i for i, text in enumerate(texts) if network and has_letter(text)]
                if lettered:
                    chances = network.predict([texts[i] for i in lettered])
                    for i, best, score in zip(lettered, chances.argmax(axis=1), chances.max(axis=1)):
                        names[i], scores[i] = network.languages[best], min(1.0, float(score))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, and whether its label was held out."""
    found = predicted(read(spark, folder, "documents"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
