"""Judge urls by pattern rules that are looked up by their rarest token.

A rule is a regular expression over host and path, together with the literal
tokens that every url it fits must hold. Each rule is filed under the one of
its tokens that the fewest urls hold, counted over all urls. A url then looks
up its own tokens, and only the rules found there run their expression, so the
cost per url hardly grows with the number of rules.

Site rules such as ``example.org/en/`` fit a host with all its subdomains and
every path that starts as theirs does; the longest one decides. A url without
a site rule is blocked if a word rule fits its host, else allowed.

Defined results: a NULL url or one without ``://`` has an empty host and an
empty path, and is allowed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm.frames import read
from tendero.session import ship_package

SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Words that mark a host as advertising, gambling, drug sale or deceit.
BLOCKED_WORDS = (
    "ads adserver adult bets betting casino gambling malware phishing pills poker porn sex spam track tracker viagra "
    "warez xxx"
).split()

TOKEN = re.compile(r"[^\W_]+")
PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    text: str
    verdict: str
    pattern: str
    tokens: frozenset[str]
    is_site: bool


def site_rule(text: str, verdict: str) -> Rule:
    tokens = TOKEN.findall(text.lower())
    if re.search(r"[^\W_]$", text):
        tokens.pop()  # the url's token may go on where the rule ends
    host, slash, path = text.partition("/")
    return Rule(text, verdict, rf"(?:[^/]*\.)?{re.escape(host)}(?={re.escape(slash + path)})", frozenset(tokens), True)


def word_rule(word: str) -> Rule:
    return Rule(word, "block", rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.:/-]|$)", frozenset({word}), False)


def rules(sites: Mapping[str, str] = SITE_RULES, words: Sequence[str] = BLOCKED_WORDS) -> list[Rule]:
    return [site_rule(*site) for site in sites.items()] + [word_rule(word) for word in words]


def host_and_path(url: str | None) -> tuple[str, str]:
    found = PARTS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def tokens_of(host: str, path: str) -> set[str]:
    return set(TOKEN.findall(f"{host}{path}".lower()))


def token_counts(pages: DataFrame, tokens: frozenset[str]) -> dict[str, int]:
    """How many urls hold each of the rules' tokens, over all urls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(tokens & tokens_of(*host_and_path(url)))
        columns = [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["token", "n"])

    counted = pages.select("url").mapInArrow(count, "token string, n long").groupBy("token").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


class RuleIndex:
    def __init__(self, listed: Sequence[Rule], counts: Mapping[str, int]):
        self.by_token: defaultdict[str | None, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for rule in listed:
            rarest = min(rule.tokens, key=lambda token: (counts.get(token, 0), token), default=None)
            self.by_token[rarest].append((rule, re.compile(rule.pattern)))

    def judge(self, host: str, path: str) -> tuple[str | None, str, str | None]:
        """The deciding site rule if any, the verdict, and the word that blocked."""
        looked_up = {None, *tokens_of(host, path)} & self.by_token.keys()
        fitting = [rule for token in looked_up for rule, fits in self.by_token[token] if fits.match(host + path)]
        if sites := [rule for rule in fitting if rule.is_site]:
            decides = max(sites, key=lambda rule: (len(rule.text), rule.text))
            return decides.text, decides.verdict, None
        if fitting:
            return None, "block", min(rule.text for rule in fitting)
        return None, "allow", None


def judge(pages: DataFrame, listed: Sequence[Rule] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the blocking ``word`` of every page."""
    ship_package(pages.sparkSession)
    listed = rules() if listed is None else listed
    counts = token_counts(pages, frozenset().union(*(rule.tokens for rule in listed)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(listed, counts)
        for batch in batches:
            places = [host_and_path(url) for url in batch.column("url").to_pylist()]
            rows = [(*place, *index.judge(*place)) for place in places]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(column, pa.string()) for column in columns)],
                ["page_id", "host", "path", "rule", "verdict", "word"],
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        run, f"page_id {kind}, host string, path string, rule string, verdict string, word string"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    return judge(read(spark, folder, "pages"))
