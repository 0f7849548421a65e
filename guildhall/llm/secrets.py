"""Secrets in texts: known formats, and strings whose characters look drawn at random.

Three patterns name the usual formats (an assignment to a telling name, an access key id,
a long hexadecimal number).  Every other long run of key characters is a candidate.  A window slides over it,
and its Shannon entropy follows from character counts that change by two per step.
Windows above the least entropy of the candidate's character class are reported, unless the
candidate fits the allow-list of harmless forms.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from guildhall.llm.columns import arrow_column

#: Known formats: pattern, the group whose length counts, and the least length.  A short value after
#: a telling name uses up its place, so that pattern must match it as well.
FORMATS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)"), 1, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
}
#: Characters in a window, which is also the least length of a candidate.
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)


class CharacterClass(NamedTuple):
    """An alphabet that keys are written in, and the least entropy of a window in bits.

    Each bound lies below what 99 % of random windows over the alphabet have.
    """

    pattern: re.Pattern
    least_bits: float


#: The narrowest class that fits a candidate decides.
CLASSES = (
    CharacterClass(re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    CharacterClass(re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.4),
    CharacterClass(CANDIDATE, 3.6),
)
#: Harmless candidates: numbers, words and names joined by signs (with a short number behind),
#: rulers, UUIDs and stand-ins that documentation uses.
ALLOWED = (
    r"[0-9+/_=-]+",
    r"[+/_=-]*+[A-Za-z]++(?:[+/_=-]+[A-Za-z]++)*+[+/_=-]*+[0-9]{0,4}",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"(?i:.*(?:example|sample|dummy|placeholder|changeme|x{6}|0{8}|123456789).*)",
)

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
#: c * log2(c) for every count that a window can hold.
_BITS = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def window_bits(text: str) -> Iterator[float]:
    """Shannon entropy of each window of ``text``, from counts kept while it slides."""
    counts = dict.fromkeys(text, 0)
    total, whole = 0.0, math.log2(WINDOW)
    for i, char in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            held = counts[gone]
            counts[gone] = held - 1
            total += _BITS[held - 1] - _BITS[held]
        held = counts[char]
        counts[char] = held + 1
        total += _BITS[held + 1] - _BITS[held]
        if i >= WINDOW - 1:
            yield whole - total / WINDOW


def random_spans(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` that windows of at least ``least_bits`` cover."""
    start = end = None
    for i, bits in enumerate(window_bits(text)):
        if bits >= least_bits:
            if end is None or i > end:
                if end is not None:
                    yield start, end
                start = i
            end = i + WINDOW
    if end is not None:
        yield start, end


class SecretScanner:
    """Finds the spans of secrets in a text; ``allowed`` lists patterns of harmless candidates."""

    def __init__(self, allowed: tuple[str, ...] = ALLOWED):
        self.harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)").fullmatch

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        found = []
        for rank, (kind, (pattern, group, least)) in enumerate(FORMATS.items()):
            for match in pattern.finditer(text):
                if match.end(group) - match.start(group) >= least:
                    found.append((match.start(), rank, match.end(), kind))
        known = sorted(found)
        starts, reach = [k[0] for k in known], list(accumulate((k[2] for k in known), max))
        for match in CANDIDATE.finditer(text):
            candidate, at = match.group(), match.start()
            if self.harmless(candidate):
                continue
            bits = next(c.least_bits for c in CLASSES if c.pattern.fullmatch(candidate))
            for start, end in random_spans(candidate, bits):
                before = bisect_left(starts, at + end)
                if not before or reach[before - 1] <= at + start:
                    found.append((at + start, len(FORMATS), at + end, "entropy"))
        return [(kind, start, end) for start, _, end, kind in sorted(found)]


def find_secrets(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of secrets in each text: an array of (kind, start, end), by start and then kind.

    Places count code points from 0; ``end`` is exclusive.  ``kind`` is ``assign``, ``access``, ``hex``
    or, for what only its entropy gives away, ``entropy``.  Spans of different known formats may
    overlap; an ``entropy`` span overlaps none of them.  Null and empty texts give
    an empty array, and equal texts equal spans.  Time grows with the length of a text.
    """

    def make():
        scan = SecretScanner(allowed)
        return lambda texts: pa.array([scan(t) for t in texts.to_pylist()], _SPANS)

    return arrow_column(make, "array<struct<kind: string, start: bigint, end: bigint>>")(text)
