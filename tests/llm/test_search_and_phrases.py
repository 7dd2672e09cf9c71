"""Ranked search, largest products and phrases against brute-force versions on small and odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tendero.llm import bit_slices, collocations, ranked_search, words

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCUMENTS = "doc_id long, text string, lang string, score string, item_id string, print string"


def _documents(spark, rows):
    """Rows with columns whose names clash with those that the operators use inside."""
    return spark.createDataFrame([(i, text, lang, "x", "y", "z") for i, text, lang in rows], DOCUMENTS).repartition(3)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _made_up_documents(draw, n):
    common = ["the", "of", "Straße", "año", "x9", "A-b", "don't", "日本"]
    rare = [f"w{i}" for i in range(60)]

    def text():
        words = [draw.choice(common if draw.random() < 0.6 else rare) for _ in range(draw.randrange(1, 60))]
        return "".join(word + draw.choice([" ", " ", "  ", ", ", ".\n", "\t", "\x1c"]) for word in words)

    rows = [(i, text(), draw.choice(["en", "es", None])) for i in range(n)]
    return rows + [(n, None, "en"), (n + 1, "", None), (n + 2, " \n.,", "es"), (None, "the w1", "en"), rows[0], (n + 3, rows[0][1], "en")]


def _ranked(documents, items, k):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text, _ in documents]
    n, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(term for _, c in held for term in c)
    found = Counter()
    for item, text in set(items):
        scores = []
        for doc_id, c in held:
            m = 75 + 25 * sum(c.values()) * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in TERM.findall((text or "").translate(LOWER))
                if t in c
            )
            if score > 0:
                scores.append((-score, -1 if doc_id is None else doc_id, doc_id))
        found.update((item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda x: x[:2])[:k], 1))
    return found


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 150)  # several blocks of queries
    draw = random.Random(5)
    documents = _made_up_documents(draw, 400)
    items = [(i, documents[draw.randrange(400)][1]) for i in range(12)]
    items += [(20, None), (21, ""), (22, "THE the unseen"), (None, "w3 w3 w4"), (1, "w5"), items[2], (23, "unseen")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.best_documents(_documents(spark, documents), asked, 7)
    assert _rows(found) == _ranked(documents, items, 7)
    assert not ranked_search.best_documents(_documents(spark, []), asked, 7).count()
    assert not ranked_search.best_documents(_documents(spark, documents), asked.limit(0), 7).count()


@pytest.mark.parametrize("least", [1, 40])
def test_intervals_close_on_the_exact_scores(least):
    draw = np.random.default_rng(3)
    true = np.zeros(5000, dtype=np.int64)
    lists = []
    for held in (5000, 3000, 700, 20, 1):
        rows, parts = draw.permutation(5000)[:held], np.sort(draw.integers(1, 30, held))[::-1]
        true[rows] += parts
        lists.append((rows, parts))
    rows, scores = ranked_search.best_rows(lists, 5000, 10, least)
    assert (scores == true[rows]).all()
    best = max(least, np.sort(true)[-10])
    assert set(np.flatnonzero(true >= best)) <= set(rows)


def test_largest_products(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "MOST_ROWS", 100)
    monkeypatch.setattr(bit_slices, "MOST_QUERIES", 3)
    draw = np.random.default_rng(1)
    vectors = {i: (draw.normal(size=6) * draw.choice([0.1, 3.0])).tolist() for i in range(350)}
    vectors |= {i: vectors[7] for i in range(350, 420)}  # ties
    vectors |= {500: [0.0] * 6, 501: [1.0, None] * 3, 502: [float("nan")] * 6, 503: [float("inf")] * 6, 504: None, 505: [1.0]}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(10, vectors[10], "x"), (None, vectors[3], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors.items() if i not in range(501, 506)]
    whole.append(next(row for row in whole if row[0] == 10))
    expected = Counter()
    for own, query in dict(whole).items():
        if own % 25 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != own)
            expected.update((own, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1))
    assert _rows(bit_slices.largest_products(df, F.col("vec_id") % 25 == 0, 5)) == expected
    assert not bit_slices.largest_products(df.limit(0), F.col("vec_id") % 25 == 0, 5).count()


def _phrases(documents, least, most):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in documents:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for width in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    found = Counter()
    for lang, count in counts.items():
        frequent = {run: a for run, a in count.items() if len(run) > 1 and a >= least}
        inside = {
            run[i : i + width]
            for run, a in frequent.items()
            for width in range(2, len(run))
            for i in range(len(run) - width + 1)
            if 100 * a >= 80 * count[run[i : i + width]]
        }
        scored = []
        for run in frequent.keys() - inside:
            a, cuts = count[run], range(1, len(run))
            score, _, left, right = min((2_000_000 * a // (count[run[:k]] + count[run[k:]]), k, count[run[:k]], count[run[k:]]) for k in cuts)
            scored.append((-score, -a, " ".join(run).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found[lang, rank, phrase.decode(), -a, left, right, total[lang], -score] += 1
    return found


def test_collocations(spark):
    draw = random.Random(8)
    documents = _made_up_documents(draw, 300) + [(1000 + i, "of the Straße, of the  Straße w1\tw2 w3 w4", "en") for i in range(9)]
    found = collocations.collocations(_documents(spark, documents), least=8, most=40)
    assert _rows(found) == _phrases(documents, 8, 40)
    assert not collocations.collocations(_documents(spark, []), least=8, most=40).count()


def _batch(texts):
    return pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "lang": ["en"] * len(texts)})


def test_equal_fingerprints_of_different_phrases(monkeypatch):
    """Hashes of two bits make nearly all phrases collide; counts must not mix."""
    monkeypatch.setattr(collocations, "mixed", lambda x: x & np.uint64(3))
    texts = [f"red wine{i % 4} and bread" for i in range(40)]
    everything = np.full(2**17, 255, dtype=np.uint8)
    found = Counter()
    for batch in collocations.occurrences(_batch(texts), everything):
        found.update({row["phrase"]: row["times"] for row in batch.to_pylist()})
    expected = Counter()
    for text in texts:
        own = text.split()
        expected.update(" ".join(own[i : i + width]) for width in range(1, 5) for i in range(len(own) - width + 1))
    assert found == expected


def test_chunks_hold_all_rows(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 10)
    texts = ["a" * n for n in (3, 3, 30, 0, 9)] + [None, "b"]
    parts = list(words.chunks(iter([_batch(texts), _batch([]), _batch(["c"])])))
    assert [text for part in parts for text in part.column("text").to_pylist()] == [*texts, "c"]
    assert len(parts) > 3 and all(len(part) for part in parts)
