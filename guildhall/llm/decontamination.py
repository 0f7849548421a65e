"""Finds benchmark items in documents, up to a share of edited characters.

An item with room for k edits is cut into k + 1 pieces: however the edits fall, one
piece stays whole.  One automaton finds all pieces of all items in a text.  Around each
hit, Myers' bit-parallel algorithm measures the edit distance to the whole item.

Short items have no room for edits: they are found exactly, as whole words.  Null and
empty texts hold nothing, and items without a word are held by nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from guildhall.llm.columns import arrow_column

#: Edits allowed for each character of an item, and the shortest item that may be edited at all.
EDIT_SHARE, LEAST_EDITED = 0.06, 40
#: Characters of benchmark text that one scan of the documents looks for; they take about 230 MB in each task.
BLOCK_CHARS = 4 << 20

_SPACES = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})


class Item(NamedTuple):
    key: object
    text: str
    edits: int


def plain(text: str | None) -> str:
    """Lower case, without ASCII punctuation, and with single spaces."""
    return " ".join((text or "").lower().translate(_SPACES).split())


def make_item(key, text: str | None, share: float = EDIT_SHARE) -> Item | None:
    """What to look for, or nothing if the text has no word."""
    text = plain(text)
    return Item(key, text, int(len(text) * share) if len(text) >= LEAST_EDITED else 0) if text else None


def pieces(item: Item) -> Iterator[tuple[int, str]]:
    """Start and text of ``edits + 1`` pieces of nearly equal length."""
    n, size = item.edits + 1, len(item.text)
    for i in range(n):
        start = i * size // n
        yield start, item.text[start:(i + 1) * size // n]


def best_distance(pattern: str, masks: dict[str, int], text: str) -> int:
    """Least edit distance between ``pattern`` and any part of ``text`` (Myers 1999)."""
    size = len(pattern)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size  # where a column's scores rise and fall
    for letter in text:
        match = masks.get(letter, 0)
        same = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(same | up) & full, up & same
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | rise) & full, rise & same
    return best


class ItemFinder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.masks = lru_cache(10_000)(self._masks)
        found: dict[str, list[tuple[int, int]]] = {}
        for n, item in enumerate(items):
            for start, piece in pieces(item):
                found.setdefault(piece, []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in found.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def _masks(self, n: int) -> dict[str, int]:
        """Where each letter stands in an item, as bits."""
        masks: dict[str, int] = {}
        for i, letter in enumerate(self.items[n].text):
            masks[letter] = masks.get(letter, 0) | 1 << i
        return masks

    def find(self, text: str | None) -> list[tuple[object, int]]:
        """Key and least edit distance of each item that the text holds."""
        text = plain(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.pieces.iter(text) if self.items else ():
            for n, start in places:
                item = self.items[n]
                first = end + 1 - length - start
                if not item.edits:
                    if text[first - 1:first] in ("", " ") and text[end + 1:end + 2] in ("", " "):
                        best[n] = 0
                    continue
                # Hits on one copy lie within its edits of each other, so a few windows do.
                window = first // (item.edits + 1)
                if best.get(n) == 0 or (n, window) in tried:
                    continue
                tried.add((n, window))
                low = window * (item.edits + 1) - item.edits
                part = text[max(0, low):low + len(item.text) + 3 * item.edits + 1]
                distance = best_distance(item.text, self.masks(n), part)
                if distance <= item.edits:
                    best[n] = min(distance, best.get(n, distance))
        return [(self.items[n].key, distance) for n, distance in sorted(best.items())]


def item_blocks(benchmark: DataFrame, key: str, text: str) -> Iterator[list[Item]]:
    """All items, in blocks of bounded size; rows that repeat count once."""
    chars = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for block in range(n):
        rows = benchmark.filter(F.pmod(F.xxhash64(key, text), F.lit(n)) == block).select(key, text).distinct()
        items = [make_item(*row) for row in rows.collect()]
        yield sorted((i for i in items if i), key=lambda i: (i.key is None, i.key, i.text))


def found_items(text: Column, items: list[Item], key: DataType) -> Column:
    """Array of (item, distance) for the items that a text holds; empty for null texts."""
    kind = pa.list_(pa.struct([("item", to_arrow_type(key)), ("distance", pa.int64())]))

    def make():
        find = ItemFinder(items).find

        def run(texts: pa.Array) -> pa.Array:
            rows = [[{"item": k, "distance": d} for k, d in find(t.as_py())] for t in texts]
            return pa.array(rows, kind)
        return run

    return arrow_column(make, f"array<struct<item: {key.simpleString()}, distance: long>>")(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item_key: str,
               item_text: str) -> DataFrame:
    """One row for each document and item found in it: key, item and distance.

    Rows of documents that repeat give their finds again.  Items of different text under one
    key, or under none, are looked for separately.
    """
    kind, found = benchmark.schema[item_key].dataType, None
    for items in item_blocks(benchmark, item_key, item_text):
        rows = docs.select(F.col(key).alias("key"), found_items(F.col(text), items, kind).alias("found"))
        rows = rows.select("key", F.inline("found"))
        found = rows if found is None else found.union(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str, item_key: str,
                  item_text: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Documents without text stay, and so do repeated rows.  A benchmark whose items are single
    common words would empty the collection, so leave such items out of it.
    """
    kind = benchmark.schema[item_key].dataType
    for items in item_blocks(benchmark, item_key, item_text):
        docs = docs.filter(F.size(found_items(F.col(text), items, kind)) == 0)
    return docs
