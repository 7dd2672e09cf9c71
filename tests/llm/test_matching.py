"""Near-copies, repeats, languages and vectors against plain forms and odd rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tendero.llm import adaptive_scan, language, near_copies, pivot_index, repeat_index, repeats
from tendero.llm.components import components


def _smallest_reached(nodes, links):
    reached = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reached[a], reached[b])
            changed |= reached[a] != low or reached[b] != low
            reached[a] = reached[b] = low
    return reached


def test_components(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(70)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert found == {node: low for node, low in _smallest_reached(linked, links).items()}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited_copies():
    """Invented texts in families; members differ from the first or the one before in a few words."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    rows, doc_id = [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two WORDS"), (None, "two words")], 0
    for family in range(12):
        words = [word() for _ in range(200)]
        for _ in range(14):
            rows.append((doc_id, " ".join(words)))
            doc_id += 1
            edited = list(words)
            for _ in range(draw.randrange(1, 6)):
                edited[draw.randrange(200)] = word()
            words = edited if family % 2 else words
            if not family % 2:
                rows.append((doc_id, " ".join(edited)))
                doc_id += 1
    return rows


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    rows = _edited_copies()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string")
    sets = {doc_id: _shingles(text) for doc_id, text in rows if doc_id is not None}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    wanted = _smallest_reached(sets, links)
    found = near_copies.near_copies(docs, percent=85).collect()
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None} == wanted
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in found if row.doc_id is not None)
    kept = near_copies.without_near_copies(docs, percent=85)
    assert kept.columns == docs.columns and kept.count() == len(set(wanted.values())) + 1


def test_text_sharing_its_id_with_a_near_copy_stays(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join([*words, "more"])), (2, "another text under the same id"), (2, None)]
    kept = near_copies.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_repeated_starts_equal_counting():
    draw = random.Random(1)
    for _ in range(500):
        texts = ["".join(draw.choices("ab\0", k=draw.randrange(14))).encode() for _ in range(draw.randrange(1, 6))]
        least = draw.randrange(1, 6)
        seen = Counter(text[i : i + least] for text in texts for i in range(len(text) - least + 1))
        wanted = [
            i + least <= len(text) and seen[text[i : i + least]] > 1 for text in texts for i in range(len(text) + 1)
        ]
        assert repeat_index.repeated_starts(texts, least).tolist() == wanted


def test_removal_in_long_and_monotonous_texts(spark):
    draw = random.Random(4)
    long = "".join(draw.choices("abcdefgh", k=600_000))
    texts = [long, "x" * 100_000, "xy" * 30_000 + long[524_000:524_900], "-" + long[524_100:524_600] + "-", "y" * 399]
    rows = repeats.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    left = {row["doc_id"]: (row["n_removed"], row["n_spans"], row["text"]) for row in rows.collect()}
    assert left == {
        0: (900, 1, long[:524_000] + long[524_900:]),
        1: (100_000, 1, ""),
        2: (60_900, 1, ""),
        3: (500, 1, "--"),
        4: (0, 0, "y" * 399),
    }


@pytest.mark.parametrize("together", [1, 2000])
def test_removal_equals_comparing_all_windows(spark, tmp_path, monkeypatch, together):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", together)
    draw = random.Random(8)
    invented = lambda n: "".join(draw.choices("abcdé \n", k=n))
    passages = [invented(450), invented(399), invented(900)]
    texts = [None, "", "short", "ab" * 600, invented(2000)]
    texts += [invented(draw.randrange(300)) + draw.choice(passages) + invented(draw.randrange(300)) for _ in range(30)]
    texts += [texts[-1], texts[-2][:700]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    starts = defaultdict(list)
    data = [(text or "").encode() for text in texts]
    for doc, own in enumerate(data):
        for i in range(len(own) - 399):
            starts[own[i : i + 400]].append((doc, i))
    covered = [np.zeros(len(own), dtype=bool) for own in data]
    for places in starts.values():
        for doc, i in places if len(places) > 1 else ():
            covered[doc][i : i + 400] = True
    for row in repeats.repeat_removal(spark, str(tmp_path)).collect():
        cover = covered[row.doc_id]
        left = bytes(b for b, gone in zip(data[row.doc_id], cover) if not gone)
        spans = int((np.diff(np.concatenate([[False], cover]).astype(int)) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(cover), int(cover.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_languages_of_held_out_texts(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).join(known, "doc_id").where("held_out").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.95 * len(rows)


def test_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, "en"), (2, "12 !", "en"), (3, "", None), (4, "the cat", "en"), (5, "x" * 9000, None), (6, "12 ² ½ _", "en")],
        "doc_id long, text string, lang string",
    )
    found = {row.doc_id: row.lang_pred for row in language.predicted(docs).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en", 6: "und"}
    assert {row.lang_pred for row in language.predicted(docs.where("doc_id <> 4")).collect()} == {"und"}


def _vectors():
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(400, 24))
    near = centres[draw.integers(0, 40, 300)] + draw.normal(size=(300, 24)) * 0.12
    rows = [(i, row.tolist()) for i, row in enumerate(np.concatenate([centres, near]))]
    rows += [(1000 + i, rows[7][1]) for i in range(20)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0, None] * 12), (2004, [1.0])]
    return rows + [(None, rows[3][1]), (2005, [])]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*row, 1) for row in _vectors()], "vec_id long, embedding array<double>, node int")


def _cosines():
    rows = [(i, row) for i, row in _vectors() if i is not None and i < 2000]
    ids, matrix = np.array([i for i, _ in rows]), np.array([row for _, row in rows])
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return ids, matrix @ matrix.T


def test_vector_links(vectors, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 7)
    ids, cosines = _cosines()
    linked = cosines >= 0.95
    np.fill_diagonal(linked, False)
    found = {row.vec_id: row for row in pivot_index.near_equal(vectors, cosine=0.95).collect()}
    assert len(found) == len(_vectors())
    assert [found[i].n_links for i in ids.tolist()] == linked.sum(axis=1).tolist()
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in range(2000, 2006))
    assert found[1000].component_id == found[7].component_id


def test_links_inside_a_group_with_a_third_of_the_vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(1500, 64))
    rows[::3] = rows[0] + draw.normal(size=(500, 64)) * 0.17
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert wanted[::3].min() > 400
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in pivot_index.near_equal(vectors, cosine=0.95).collect()}
    assert [found[i] for i in range(len(rows))] == wanted.tolist()


def test_links_of_vectors_that_point_roughly_one_way(spark):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(2500, 64)) / 8
    rows[2000:] = rows[draw.integers(0, 2000, 500)] + draw.normal(size=(500, 64)) / 8 * draw.uniform(0.2, 0.8, (500, 1))
    rows[:, 0] += 1.5
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosines = unit @ unit.T
    assert cosines.mean() > 0.65
    pivots = pivot_index.fitted_pivots(unit[::3], 200, 0.95)
    assert len(pivots.directions) > 5 * pivots.nearest
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {row.vec_id: row.n_links for row in pivot_index.near_equal(vectors, cosine=0.95).collect()}
    assert [found[i] for i in range(len(rows))] == ((cosines >= 0.95).sum(axis=1) - 1).tolist()


def test_nearest_vectors(vectors, monkeypatch):
    monkeypatch.setattr(adaptive_scan, "MOST_MEMBERS", 50)
    monkeypatch.setattr(adaptive_scan, "MOST_QUERIES", 5)
    from pyspark.sql import functions as F

    ids, cosines = _cosines()
    np.fill_diagonal(cosines, -2)
    place = {i: at for at, i in enumerate(ids.tolist())}
    found = defaultdict(list)
    for row in adaptive_scan.nearest(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row.vec_id)
        assert row.rank == len(found[row.query_id])
        assert abs(row.score - cosines[place[row.query_id], place[row.vec_id]]) < 1e-12
    asked = [i for i in ids.tolist() if i % 20 == 0]
    assert sorted(found) == asked and all(len(near) == 5 for near in found.values())
    hits = sum(len(set(found[i]) & set(ids[np.lexsort((ids, -cosines[place[i]].round(12)))[:5]].tolist())) for i in asked)
    assert hits >= 0.9 * 5 * len(asked)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_copies.near_copies(docs).count() == 0
    assert repeats.without_repeats(docs).count() == 0
    assert language.predicted(docs).count() == 0
    assert pivot_index.near_equal(none, 0.95).count() == 0
    from pyspark.sql import functions as F

    assert adaptive_scan.nearest(none, F.col("vec_id") > 0, 5).count() == 0
