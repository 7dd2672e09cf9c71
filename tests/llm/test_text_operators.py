"""Text operators against the library they follow, plain loops and odd rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import sentencepiece

from tendero.llm import line_quality, mixing, personal_data, pieces, url_rules

# Made up for these tests, corrupted texts and personal data included.
ODD_ROWS = [
    (1, None, None, None),
    (2, "", "a", "x"),
    (2, "", "a", "x"),
    (None, "one two  three ", "a", "y"),
    (4, " lead\n\n\ttabs and nul \x00 and ²." + "x" * 500, "b", None),
    (5, "write to ann@example.com or +1 (017) 555-7713, card 4539 1488 0343 6467", None, "x"),
    (6, "w " * 30_000, "b", "x"),
]
SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def odd_folder(spark, odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 0), (2, 1), (None, 1), (4, None)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return folder


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [mixing.mixed_words, pieces.encoding_digests, personal_data.personal_data, line_quality.document_quality],
)
def test_odd_rows_and_empty_tables(spark, odd_folder, empty_folder, query):
    assert query(spark, odd_folder).count() == len(ODD_ROWS)
    assert query(spark, empty_folder).count() == 0


def test_piece_ids_equal_the_library(spark, sf01):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    for row in pieces.encoding_digests(spark, sf01).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_random_texts_and_ids_equal_the_library():
    with open(pieces.default_model(), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab ▁²._1 \n$éक्😀theTHE", k=draw.randrange(90))) for _ in range(3000)]
    texts += ["the" * 200, " " * 70, "▁x ▁"]
    assert list(codec.encode(texts)) == [
        pieces.packed(ids) for ids in codec.library.encode(texts, add_bos=True, add_eos=True)
    ]
    for _ in range(3000):
        ids = [draw.randrange(400) for _ in range(8)]
        assert codec.decode(np.array(ids)) == codec.library.decode(ids)


def test_encoding_keeps_other_columns(odd_docs):
    rows = pieces.encode(odd_docs).collect()
    assert all(row.restores for row in rows)
    assert {row.document["size"] for row in rows} == {None, "x", "y"}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _confirmed(kind, text):
    digits = [int(c) for c in text if c.isascii() and c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return True


def test_spans_equal_plain_patterns():
    draw = random.Random(3)
    parts = ["1", "25", "0", "4", "+1", " ", "-", ".", "@", "a", "b.c", "@x.y", "(", ")", "é", "٣", "127.0.0.1"]
    for _ in range(30_000):
        text = "".join(draw.choices(parts, k=draw.randrange(30)))
        plain = [
            (match.start(), place, kind, match.end())
            for place, (kind, pattern) in enumerate(PATTERNS.items())
            for match in re.finditer(pattern, text)
            if _confirmed(kind, match.group())
        ]
        found = [span[:3] for span in personal_data.spans(text) if span[0] in PATTERNS]
        assert found == [(kind, start, end) for start, _, kind, end in sorted(plain)]


def test_checks_and_context_words():
    # Account and identity numbers are the usual published examples.
    text = "IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32; ssn 123-45-6789"
    assert [span[0] for span in personal_data.spans(text)] == ["account", "national_id"]
    assert not personal_data.spans("part 123-45-6789 is in stock")
    assert personal_data.masked("to ann@example.com.") == "to <EMAIL>."


def test_masking_keeps_other_columns(odd_docs):
    rows = {row.doc_id: row for row in personal_data.mask(odd_docs).collect()}
    assert rows[5].text == "write to <EMAIL> or <PHONE>, card <CARD>"
    assert rows[5]["size"] == "x" and rows[1].text is None


def test_url_rules(spark):
    urls = {
        "http://EXAMPLE.org/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/12#top": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://xexample.org/en/12": ("xexample.org", "/en/12", "org/", "allow"),
        "http://b.com/de/": ("b.com", "/de/", "com/de/", "block"),
        "http://free-casino.net/": ("free-casino.net", "/", None, "block"),
        "http://example.org?a/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    rows = url_rules.judge(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(urls.values())


def test_url_index_equals_trying_every_rule():
    draw = random.Random(1)
    listed = url_rules.rules()
    counts = {token: draw.randrange(9) for rule in listed for token in rule.tokens}
    index = url_rules.RuleIndex(listed, counts)
    parts = ["example.", "org", "com", "/", "es/", "en/", "1", "fr/", "de", ".", "x", "É", "Example.", "-casino", ":80"]
    for _ in range(20_000):
        host, path = url_rules.host_and_path("http://" + "".join(draw.choices(parts, k=draw.randrange(12))))
        fitting = []
        for rule, verdict in url_rules.SITE_RULES.items():
            name, start = rule.split("/", 1)
            if ("." + host).endswith("." + name) and path.startswith("/" + start):
                fitting.append((len(rule), rule, verdict))
        if fitting:
            assert index.judge(host, path)[:2] == max(fitting)[1:]
        else:
            assert index.judge(host, path)[0] is None


def test_quality_on_held_out_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    rows = line_quality.document_quality(spark, sf01).join(labels, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows)


def test_line_probabilities_equal_all_labellings():
    field = line_quality.LineField(np.zeros(1), np.ones(1), np.zeros(1), np.array([[0.5, -0.3], [0.1, 0.9]]))
    evidence, lines = np.array([0.3, -1.2, 2.0, 0.7, -0.4]), np.array([2, 3])
    good, _ = field.good(evidence, lines)
    for first, n in ((0, 2), (2, 3)):
        total, marginal = 0.0, np.zeros(n)
        for code in range(2**n):
            labels = np.array([code >> i & 1 for i in range(n)])
            weight = np.exp((labels * evidence[first : first + n]).sum() + field.pull[labels[:-1], labels[1:]].sum())
            total, marginal = total + weight, marginal + weight * labels
        assert np.allclose(good[first : first + n], marginal / total)


def test_mix_meets_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "source").toPandas()
    mixed = mixing.mixed_words(spark, sf01).toPandas().merge(docs, on="doc_id")
    sources = mixed.groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), largest=("size", "max")
    )
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    assert ((sources["taken"] - sources["target"]).abs() <= sources["largest"] / 2).all()
    weights = np.resize([3.0, 1, 2], len(sources))
    targets, budget = np.zeros(len(sources)), 1.5 * sources["size"].sum()
    for _ in range(1000):
        open_ = targets < 2 * sources["size"]
        targets = np.minimum(targets + (budget - targets.sum()) * weights * open_ / (weights * open_).sum(), 2 * sources["size"])
    assert np.allclose(targets, sources["target"])


def test_mixed_corpus_repeats_whole_documents(odd_docs):
    copies = {}
    for row in mixing.mixed_corpus(odd_docs).collect():
        copies[row.doc_id] = copies.get(row.doc_id, 0) + 1
    assert set(copies) <= {1, 2, None, 4, 5, 6}
    assert all(n <= 2 for doc_id, n in copies.items() if doc_id != 2)
