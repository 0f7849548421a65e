"""Filter lists for URLs, in the syntax that ad blockers share.

``||host^`` fits a host and its subdomains, ``|`` anchors a filter at the start or end, ``*``
stands for any characters, ``^`` for a separator or the end, and ``@@`` marks an exception,
which outweighs every other filter.  Case does not matter.

Each filter is filed under its rarest literal token.  A URL's tokens fetch the filters that could
fit, and only those run their regular expressions, so thousands of filters cost little more than a few.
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

_TOKEN = r"[a-z0-9%]+"
#: Options that leave a filter about whole pages; others restrict it to parts of a page.
_PAGE_OPTIONS = frozenset(["all", "document", "doc", "important"])


class UrlFilter(NamedTuple):
    line: str
    pattern: str
    exception: bool


def read_filters(lines: Iterable[str]) -> list[UrlFilter]:
    """The filters for whole pages in a list; comments and rules for parts of pages are left out."""
    found = {}
    for line in map(str.strip, lines):
        if not line or line[0] in "![" or re.search(r"#[@?$%]*#", line):
            continue
        pattern, mark, options = line.rpartition("$")
        if mark and re.fullmatch(r"[\w~,=|.-]+", options):
            if not set(options.split(",")) <= _PAGE_OPTIONS:
                continue
        else:
            pattern = line
        exception = pattern.startswith("@@")
        pattern = pattern.removeprefix("@@").lower()
        if pattern.strip("*|^"):
            found[line] = UrlFilter(line, pattern, exception)
    return list(found.values())


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that every URL a filter fits has, whole."""
    inner = pattern.strip("|")
    front, back = len(inner) < len(pattern.rstrip("|")), pattern.endswith("|")
    return [t[0] for t in re.finditer(_TOKEN, inner)
            if (inner[t.start() - 1] != "*" if t.start() else front)
            and (inner[t.end()] != "*" if t.end() < len(inner) else back)]


def filter_regex(pattern: str) -> re.Pattern:
    """Matches a lower-case URL from its start, in time that grows with the URL's length.

    Each part between stars may settle for its first place, so it is never tried again.
    """
    host, start, end = pattern.startswith("||"), pattern.startswith("|"), pattern.endswith("|")
    parts = [re.escape(p).replace(r"\^", r"(?:[^\w.%-]|\Z)") for p in pattern.strip("|").split("*")]
    front = r"[a-z][a-z0-9+.-]*+://(?:[^/?#]*\.)?" if host else ""
    first, *rest = parts if start else ["", *parts]
    last = rest.pop() + r"\Z" if end and rest else ""
    body = "".join(f"(?>.*?{p})" for p in rest if p)
    return re.compile(front + first + body + (f".*{last}" if last else r"\Z" if end else ""), re.DOTALL)


def token_frequencies(urls: DataFrame, url: str, filters: Iterable[UrlFilter]) -> dict[str, int]:
    """How many URLs have each literal token of the filters; as small as the filters."""
    tokens = sorted({t for f in filters for t in literal_tokens(f.pattern)})
    if not tokens:
        return {}
    wanted = urls.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    has = F.array_distinct(F.regexp_extract_all(F.lower(url), F.lit(f"({_TOKEN})")))
    counts = urls.select(F.explode(has).alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


class FilterIndex:
    """Filters filed under one token each; those without a literal token are always tried."""

    def __init__(self, filters: Iterable[UrlFilter], frequencies: dict[str, int]):
        self.by_token: dict[str, list[UrlFilter]] = defaultdict(list)
        self.patterns: dict[str, re.Pattern] = {}
        for one in filters:
            tokens = literal_tokens(one.pattern)
            rarest = min(tokens, key=lambda t: (frequencies.get(t, 0), -len(t), t), default="")
            self.by_token[rarest].append(one)

    def _fits(self, pattern: str, url: str) -> bool:
        if pattern not in self.patterns:  # most filters of a long list are never tried
            self.patterns[pattern] = filter_regex(pattern)
        return self.patterns[pattern].match(url) is not None

    def match(self, url: str | None) -> UrlFilter | None:
        """The filter that decides a URL: an exception if one fits, and the first by its text among several."""
        url = (url or "").lower()
        tokens = {"", *re.findall(_TOKEN, url)} if url else ()
        fits = [f for t in tokens for f in self.by_token.get(t, ()) if self._fits(f.pattern, url)]
        return min(fits, key=lambda f: (not f.exception, f.line), default=None)


def deciding_filter(urls: DataFrame, url: str, filters: Iterable[UrlFilter]) -> Column:
    """Column with the line of the filter that decides each URL; null where none fits, and for null URLs."""
    filters = list(filters)
    frequencies = token_frequencies(urls, url, filters)

    def make():
        index = FilterIndex(filters, frequencies)

        def run(values: pa.Array) -> pa.Array:
            found = map(index.match, values.to_pylist())
            return pa.array([f and f.line for f in found], pa.string())
        return run

    return arrow_column(make, "string")(F.col(url))
