"""URL filter rules that are found by their rarest literal token.

A rule is a host and the start of a path, such as ``example.com/en/``; it fits the
host, all its subdomains, and paths that begin with its path.  ``*`` stands for any
characters.  A URL's tokens fetch the few rules filed under them, and only those run
their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.llm.columns import arrow_column

_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_TOKEN = re.compile(r"[^/.]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class UrlRule(NamedTuple):
    pattern: str
    verdict: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host, path = _PARTS.match(rest).groups()
    return host.translate(_LOWER), path


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every URL a rule fits must have, whole."""
    found = []
    for token in _TOKEN.finditer(pattern):
        after = pattern[token.end():token.end() + 1]
        if "*" not in token[0] and after in ("/", "."):
            found.append(token[0])
    return found


def rule_regex(pattern: str) -> re.Pattern:
    host, slash, path = pattern.partition("/")
    front = r"(?:[^/]*\.)?" if host else r"[^/]*"
    return re.compile(front + re.escape(host + slash + path).replace(r"\*", ".*"), re.DOTALL)


def token_frequencies(urls: DataFrame, url: str, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many URLs have each literal token of the rules.

    Only the rules' own tokens come back, so the result is as small as the rules.
    """
    tokens = sorted({t for rule in rules for t in literal_tokens(rule.pattern)})
    if not tokens:
        return {}
    wanted = F.array(*[F.lit(t) for t in tokens])
    has = F.split(F.col(url), "[/.?#]")
    counts = (urls.select(F.explode(F.array_intersect(has, wanted)).alias("token"))
              .groupBy("token").count().collect())
    return {row["token"]: row["count"] for row in counts}


class RuleIndex:
    """Rules filed under one token each; those without a literal token are always tried."""

    def __init__(self, rules: Iterable[UrlRule], frequencies: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always: list = []
        for rule in rules:
            entry = (len(rule.pattern), rule, rule_regex(rule.pattern))
            tokens = literal_tokens(rule.pattern)
            if tokens:
                rarest = min(tokens, key=lambda t: (frequencies.get(t, 0), -len(t), t))
                self.by_token[rarest].append(entry)
            else:
                self.always.append(entry)

    def match(self, host: str, path: str) -> UrlRule | None:
        """The longest rule that fits; the first by pattern among equally long ones."""
        place = host + path
        best = None
        groups = [self.by_token[t] for t in set(_TOKEN.findall(place)) if t in self.by_token]
        for entry in (e for group in [self.always, *groups] for e in group):
            if entry[2].match(place) and (best is None or (-entry[0], entry[1]) < (-best[0], best[1])):
                best = entry
        return best and best[1]


def url_verdict(url: Column, index: RuleIndex, default: str = "allow") -> Column:
    """Struct of host, path, rule and verdict for each URL.

    ``rule`` is null where no rule fits, and the verdict is then ``default``.  So it is
    for null URLs and those without ``://``, whose host and path are empty.
    """

    def make():
        def run(urls: pa.Array) -> pa.Array:
            rows = []
            for url in urls.to_pylist():
                host, path = split_url(url)
                rule = index.match(host, path) if host else None
                rows.append((host, path, rule and rule.pattern, rule.verdict if rule else default))
            columns = list(zip(*rows)) or [()] * 4
            return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns],
                                              ["host", "path", "rule", "verdict"])
        return run

    return arrow_column(make, "host string, path string, rule string, verdict string")(url)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url") -> Column:
    """Column of verdicts over ``pages``, with rules indexed by their rarity there."""
    rules = list(rules)
    return url_verdict(F.col(url), RuleIndex(rules, token_frequencies(pages, url, rules)))
