"""Find and mask personal data.

Regular expressions propose spans. A check confirms each proposal: the Luhn
digit for card numbers, the remainder modulo 97 for bank accounts, value and
length limits for addresses and telephone numbers. Every kind has a starting
score, and words that are typical for the kind and stand close to the span
raise it. Confirmed e-mail addresses, IP addresses, card and telephone numbers
are always reported; other kinds only from ``LEAST_SCORE`` on, and not where
they overlap one of those.

Defined results: a NULL or empty text has no spans; starts and ends count
characters, the end is exclusive; a text of any length is searched whole, in
time proportional to its length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.frames import read
from tendero.session import ship_package

LEAST_SCORE = 0.6
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(part := number.lstrip("0")) <= 3 and int(part or "0") <= 255 for number in text.split("."))


def _is_card(text: str) -> bool:
    return 12 <= len(digits := _digits(text)) <= 19 and luhn(digits)


def _is_account(text: str) -> bool:
    return 15 <= len(account := text.replace(" ", "")) <= 34 and mod97(account)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each ``@`` looked at once."""
    end, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


@dataclass(frozen=True)
class Kind:
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: frozenset[str]
    always: bool = True


KINDS = (
    Kind("email", emails, lambda text: True, 0.9, frozenset({"email", "mail", "contact"})),
    Kind(
        "ip",
        matches(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_ip,
        0.6,
        frozenset({"ip", "address", "host", "server"}),
    ),
    Kind(
        "card",
        matches(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.7,
        frozenset({"card", "visa", "mastercard", "credit", "tarjeta", "karte", "carte"}),
    ),
    Kind(
        "phone",
        matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_digits(text)) <= 15,
        0.7,
        frozenset({"phone", "call", "tel", "mobile", "fax", "telefon", "teléfono", "téléphone"}),
    ),
    Kind(
        "account",
        matches(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        _is_account,
        0.8,
        frozenset({"iban", "account", "bank", "konto", "cuenta", "compte"}),
        always=False,
    ),
    Kind(
        "national_id",
        matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        lambda text: text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000",
        0.4,
        frozenset({"ssn", "social", "security", "identity"}),
        always=False,
    ),
)
ALWAYS = [kind.name for kind in KINDS if kind.always]

Span = tuple[str, int, int, float]


def spans(text: str | None) -> list[Span]:
    """``(kind, start, end, score)`` of the personal data in a text, by start."""
    found: list[Span] = []
    searched = text or ""
    for kind in KINDS if text else ():
        if not kind.always and found:
            searched = _replaced(text, sorted(found, key=lambda span: span[1]), lambda _, size: "\0" * size)
        for start, end in kind.propose(searched):
            if not kind.confirm(text[start:end]):
                continue
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            typical = not kind.context.isdisjoint(re.findall(r"\w+", near.lower()))
            score = min(1.0, kind.score + CONTEXT_SCORE * typical)
            if kind.always or score >= LEAST_SCORE:
                found.append((kind.name, start, end, score))
    return sorted(found, key=lambda span: span[1])


def _replaced(text: str, found: list[Span], by: Callable[[str, int], str]) -> str:
    """``text`` with ``found`` replaced; of overlapping spans only what is left of the later one."""
    parts, done = [], 0
    for kind, start, end, _ in found:
        if end > done:
            start = max(start, done)
            parts += [text[done:start], by(kind, end - start)]
            done = end
    return "".join(parts) + text[done:]


def masked(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets."""
    found = spans(text)
    return _replaced(text, found, lambda kind, _: f"<{kind.upper()}>") if found else text


SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
)


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of kind, start, end and score."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [dict(zip(("kind", "start", "end", "score"), span)) for span in spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,score:double>>"
    )


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked; other columns stay."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(text.as_py()) for text in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)


def _written(spans_: Column) -> Column:
    return F.array_join(F.transform(spans_, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of confirmed spans of the main kinds, a digest of them, and all spans."""
    found = find(read(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in ALWAYS]
    return found.select(
        "doc_id", *counts, F.sha2(_written(of(*ALWAYS)), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans")
    )
