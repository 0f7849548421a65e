"""Interpolated modified Kneser-Ney model of word pairs over a whole corpus.

Spark counts the pairs of each range of hashes in one task.  Pairs lie in the range of their
first word, except those of the most frequent first words, which are spread over all ranges.
The counts are kept as sorted arrays of hashes in files on shared storage.  Workers that score
texts map those files into memory and read only the pages that their words need.
"""

from __future__ import annotations

import mmap
import os
import sys
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.columns import arrow_column
from guildhall.llm.words import WordHasher, mix, slices
from guildhall.sources.snapshots import filesystem

#: Bytes of text for each range of word hashes, which one task counts.
RANGE_BYTES = 12 << 20
#: First words whose pairs are spread at most, and ranges whose files a worker maps at once.
MOST_FREQUENT, MOST_MAPPED = 10_000, 10_000
#: Tokens counted at once in a task before they are sent on.
FLUSH = 2_000_000
#: Stand for the start and the end of a text.
START, END = np.uint64(0x5AF3107A4000), np.uint64(0xE2AD3B1C5F0D7A11)


class Model(NamedTuple):
    """Where the arrays are, and the sums over the whole corpus."""

    at: str
    ranges: int
    texts: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Words found after 1, 2 and at least 3 different words.
    spread: np.ndarray
    #: The most frequent first words, by hash.
    frequent: np.ndarray


def mounted(spark: SparkSession, path: str) -> str:
    """The file-system path of a folder that driver and executors share."""
    if filesystem(spark, path)[0].getUri().getScheme() != "file":
        raise ValueError(f"the model's files need a mounted shared folder, not {path}")
    return path.removeprefix("file://").removeprefix("file:")


def ranges_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Range number of each word hash; it rises with the hash."""
    return ((hashes >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """One number for each word pair, in the same range as its first word if that is not frequent."""
    both = mix(first * np.uint64(0x9E3779B97F4A7C15) + second)
    own = first >> np.uint64(40) << np.uint64(40) | both >> np.uint64(24)
    return np.where(np.isin(first, frequent), both, own)


def sentences(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token with the one before it, and where each row's tokens start."""
    hashes, offsets = hasher(texts)
    n = len(offsets) - 1
    ends = offsets[1:] + np.arange(n)
    second = np.empty(len(hashes) + n, np.uint64)
    plain = np.ones(len(second), bool)
    plain[ends] = False
    second[plain], second[ends] = hashes, END
    first = np.empty_like(second)
    starts = offsets[:-1] + np.arange(n)
    first[1:] = second[:-1]
    first[starts] = START
    return first, second, np.append(starts, len(second))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _count_pairs(first: np.ndarray, second: np.ndarray, n: np.ndarray | None = None):
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    at = _runs(first, second)
    sums = np.diff(np.append(at, len(first))) if n is None else np.add.reduceat(n[order], at)
    return first[at], second[at], sums


def _column(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def _map_frequent(share: float):
    """Words before another that make up at least ``share`` of the tokens counted at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            most = n >= share * n.sum()
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words[most].view(np.int64)), pa.array(n[most])], ["word", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(sentences(part, hasher)[0])
                if sum(map(len, held)) >= FLUSH:
                    yield flush()
        if held:
            yield flush()
    return run


def frequent_words(texts: DataFrame, text: str, most: int) -> np.ndarray:
    """Up to ``most`` first words; all that make up two ``most``-ths of all tokens are among them.

    Such a word is reported for more than one ``most``-th of all tokens, as it misses less than that where it
    is rarer; and no more than ``most`` words can be.
    """
    found = texts.select(text).mapInArrow(_map_frequent(1 / most), "word long, n long").groupBy("word")
    rows = found.agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()
    return np.sort(np.array([row["word"] for row in rows], np.int64).view(np.uint64))


def _save(at: str, name: str, part: int, **arrays: np.ndarray) -> None:
    """Write arrays under their final names only when complete; a rerun writes them again."""
    os.makedirs(at, exist_ok=True)
    for kind, values in arrays.items():
        draft = f"{at}/.{uuid.uuid4().hex}"
        with open(draft, "wb") as file:
            file.write(values.tobytes())
        os.replace(draft, f"{at}/{name}-{part}-{kind}")


_PAIRS = "part long, first binary, lengths binary, second binary, n binary"
_WORDS = "part long, word binary, n binary, after binary, ones binary, twos binary, more binary, tally binary"


def _map_pairs(ranges: int, frequent: np.ndarray):
    names = ["part", "first", "lengths", "second", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            first, second, n = _count_pairs(*(np.concatenate(c) for c in zip(*held)))
            held.clear()
            parts = ranges_of(pair_keys(first, second, frequent), ranges)
            order = np.argsort(parts, kind="stable")
            first, second, n, parts = first[order], second[order], n[order], parts[order]
            cuts = np.append(_runs(parts), len(parts))
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                at = _runs(first[a:b])
                rows.append((int(parts[a]), first[a:b][at].tobytes(),
                             np.diff(np.append(at, b - a)).astype("<u4").tobytes(),
                             second[a:b].tobytes(), n[a:b].astype("<u4").tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(sentences(part, hasher)[:2])
                if sum(len(x[0]) for x in held) >= FLUSH:
                    yield flush()
        if held:
            yield flush()
    return run


def _tally(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == k).sum() for k in (1, 2, 3, 4)], np.int64)


def _reduce_pairs(at: str, ranges: int, frequent: np.ndarray):
    def run(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        first = np.repeat(_column(rows, "first", "<u8"), _column(rows, "lengths", "<u4"))
        first, second, n = _count_pairs(first, _column(rows, "second", "<u8"), _column(rows, "n", "<u4"))
        keys = pair_keys(first, second, frequent)
        order = np.argsort(keys)
        _save(at, "pairs", part, keys=keys[order], counts=n[order].astype("<f4"))
        tally = _tally(n)
        # What follows each first word, then what each second word adds to its own counts.
        starts = _runs(first)
        kinds = [np.add.reduceat(x.astype(np.int64), starts) for x in (n == 1, n == 2, n > 2)]
        order = np.argsort(second, kind="stable")
        ends = _runs(second[order])
        sums = np.add.reduceat(n[order].astype(np.int64), ends)
        after = np.diff(np.append(ends, len(second)))
        words = np.concatenate([first[starts], second[order][ends]])
        pad, tail = np.zeros(len(starts), np.int64), np.zeros(len(ends), np.int64)
        columns = [np.append(pad, sums), np.append(pad, after), *(np.append(k, tail) for k in kinds)]
        order = np.argsort(words, kind="stable")
        words, columns = words[order], [c[order] for c in columns]
        parts = ranges_of(words, ranges)
        cuts = np.append(_runs(parts), len(parts))
        out = [(int(parts[a]), words[a:b].tobytes(), *(c[a:b].tobytes() for c in columns),
                b"") for a, b in zip(cuts[:-1], cuts[1:])]
        out.append((part, *[b""] * 6, tally.tobytes()))  # so that every range has a file of words, too
        return pa.table([pa.array(c) for c in zip(*out)],
                        ["part", "word", "n", "after", "ones", "twos", "more", "tally"])
    return run


def _reduce_words(at: str):
    def run(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        words = _column(rows, "word", "<u8")
        order = np.argsort(words, kind="stable")
        starts = _runs(words[order])
        values = np.stack([np.add.reduceat(_column(rows, c, "<i8")[order], starts)
                           for c in ("n", "after", "ones", "twos", "more")], axis=1)
        words = words[order][starts]
        _save(at, "words", part, keys=words, counts=values)
        n, after = values[:, 0], values[:, 1]
        sums = [n.sum(), (n > 0).sum(), after.sum(), *_tally(after), (after > 2).sum(),
                *_column(rows, "tally", "<i8").reshape(-1, 4).sum(0)]
        return pa.table([pa.array([int(s)]) for s in sums], [f"s{i}" for i in range(len(sums))])
    return run


def discounts(tally: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many counts are 1 to 4.

    Where a corpus is too small to tell, they are 0.5, 1 and 1.5.
    """
    if not (tally > 0).all():
        return np.array([0, 0.5, 1, 1.5])
    y = tally[0] / (tally[0] + 2 * tally[1])
    found = [k - (k + 1) * y * tally[k] / tally[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.0), float(k)) for k, d in enumerate(found, 1))])


def train(texts: DataFrame, text: str, at: str) -> Model:
    """Count all texts and write the model's arrays into the shared folder ``at``.

    Null texts count as empty, and an empty one is the pair of start and end.
    """
    spark = texts.sparkSession
    at = mounted(spark, at)
    size, n_texts = texts.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    ranges = (size or 0) // RANGE_BYTES + 1
    frequent = frequent_words(texts, text, min(ranges, MOST_FREQUENT))
    pairs = texts.select(text).mapInArrow(_map_pairs(ranges, frequent), _PAIRS)
    # A row without pairs gives every range a file, so that a missing one is an error.
    none = spark.range(ranges).select(F.col("id").alias("part"), *[F.lit(b"").alias(c) for c in pairs.columns[1:]])
    words = pairs.union(none).groupBy("part").applyInArrow(_reduce_pairs(at, ranges, frequent), _WORDS)
    schema = ", ".join(f"s{i} long" for i in range(12))
    sums = words.groupBy("part").applyInArrow(_reduce_words(at), schema)
    row = sums.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in sums.columns)).first()
    tokens, known, pairs_found, one, two, three, four, more, *tally = row
    return Model(at, ranges, n_texts, tokens, known, pairs_found, discounts(np.array(tally)),
                 discounts(np.array([one, two, three, four])), np.array([one, two, more]), frequent)


def mapped(path: str, kind: str) -> np.ndarray:
    """A file's numbers, read from it where they are used; no file stays open."""
    with open(path, "rb") as file:
        if not os.fstat(file.fileno()).st_size:
            return np.zeros(0, kind)
        untracked = {"trackfd": False} if sys.version_info >= (3, 13) else {}
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **untracked), kind)


class SortedArrays:
    """Counts by hash in memory-mapped files, one for each range of hashes."""

    def __init__(self, at: str, name: str, ranges: int, kind: str, columns: int):
        self.at, self.name, self.ranges, self.kind, self.columns = at, name, ranges, kind, columns
        self.files: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _file(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        if part not in self.files:
            if len(self.files) >= MOST_MAPPED:
                self.files.clear()
            path = f"{self.at}/{self.name}-{part}"
            self.files[part] = (mapped(f"{path}-keys", "<u8"),
                                mapped(f"{path}-counts", self.kind).reshape(-1, self.columns))
        return self.files[part]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Counts of each key, zeros for unknown ones."""
        wanted, back = np.unique(keys, return_inverse=True)
        out = np.zeros((len(wanted), self.columns), np.int64)
        parts = ranges_of(wanted, self.ranges)
        cuts = np.append(_runs(parts), len(parts))
        for a, b in zip(cuts[:-1], cuts[1:]):
            known, counts = self._file(int(parts[a]))
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                hit = known[at] == wanted[a:b]
                out[a:b][hit] = counts[at[hit]]
        return out[back]


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.hasher = WordHasher()
        self.words = SortedArrays(model.at, "words", model.ranges, "<i8", 5)
        self.pairs = SortedArrays(model.at, "pairs", model.ranges, "<f4", 1)

    def probabilities(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(second | first), and how often the second word was seen."""
        m = self.model
        both = self.words(np.concatenate([first, second]))
        before, word = both[:len(first)], both[len(first):]
        spread = m.word_discounts
        after = word[:, 1]
        low = (after - spread[np.minimum(after, 3)]) / max(m.pairs, 1)
        low += (spread[1:] @ m.spread / m.pairs if m.pairs else 1.0) / (m.words + 1)
        n = self.pairs(pair_keys(first, second, m.frequent))[:, 0]
        cut = m.pair_discounts
        kinds = before[:, 2:]
        # Each word is followed as often as it stands somewhere, and texts start once each.
        total = np.where(first == START, m.texts, before[:, 0])
        seen = total > 0
        total = np.maximum(total, 1)
        high = (n - cut[np.minimum(n, 3)]) / total
        return np.where(seen, high + kinds @ cut[1:] / total * low, low), word[:, 0]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, unigram and model log10 probability."""
        first, second, offsets = sentences(texts, self.hasher)
        p, seen = self.probabilities(first, second)
        base = np.log10((seen + 1) / (self.model.tokens + self.model.words + 1))
        at = offsets[:-1]
        return [np.diff(offsets), np.add.reduceat((seen > 0).astype(np.int64), at),
                np.add.reduceat(base, at), np.add.reduceat(np.log10(p), at)]


def log_probability(text: Column, model: Model) -> Column:
    """Struct of n_tokens, n_known, base_score and score for each text.

    ``score`` is the model's log10 probability of the text with its end; perplexity is
    10 to the power of ``-score / n_tokens``.  ``base_score`` is that of single words with
    one added to their counts.  Null texts are scored as empty ones.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]

    def make():
        score = Scorer(model)

        def run(texts: pa.Array) -> pa.Array:
            parts = [score(part) for part in slices(texts)] or [[np.zeros(0)] * 4]
            kinds = [np.int64, np.int64, np.float64, np.float64]
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c).astype(k)) for c, k in zip(zip(*parts), kinds)], names)
        return run

    return arrow_column(make, "n_tokens long, n_known long, base_score double, score double")(text)
