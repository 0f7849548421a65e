"""Word phrases that occur together more often than their parts suggest.

Counting every run of words in one table would shuffle mostly runs that occur once.  So texts are first mined shard by
shard: each shard reports the phrases that reach its share of the least count there, and a frequent phrase reaches
that share in one shard at least.  Longer phrases are mined where every pair of words inside them can be frequent.  The
union of the reports is a bitmap of fixed size.  All phrases in it are then counted exactly over all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.words import WordHasher, mix, slices, text_bytes

#: Bytes of text in a shard, the part of the collection that is mined at once.
SHARD = 4 << 20
#: Slots of the bitmap (a power of two).  Where many phrases share a slot, more are counted than needed.
SLOTS = 1 << 27
#: Bits of a hash that shards report.  Fewer bits shuffle less; where two phrases share them, both are counted.
REPORTED = 40
#: Words in the longest phrase.
LONGEST = 4
#: Language of texts that name none.
NO_LANGUAGE = "und"

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shard:
    """The words of some texts, with a hash for each phrase of one or more words that starts at a word.

    Pieces end at ``. , ; : ! ?`` and line ends; words are what spaces and tabs part.  A phrase lies within a piece.
    """

    def __init__(self, hasher: WordHasher, languages: pa.Array, texts: pa.Array):
        self.data, offsets = text_bytes(texts)
        ends = _ENDS[self.data]
        solid = ~(ends | (self.data == 32) | (self.data == 9))
        edges = np.zeros(len(self.data) + 1, bool)  # where one row's text ends and another one's starts
        edges[offsets] = True
        before = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
        after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
        self.starts = np.flatnonzero(solid & (~before | edges[:-1]))
        self.ends = np.flatnonzero(solid & (~after | edges[1:])) + 1
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        breaks = np.cumsum(ends)[self.starts] if len(self.starts) else self.starts
        self.joined = (np.diff(breaks) == 0) & (np.diff(self.rows) == 0)  # word i and the next form a phrase
        coded = pc.fill_null(languages, NO_LANGUAGE).dictionary_encode()
        self.languages, self.language = coded.dictionary.to_pylist(), coded.indices.to_numpy(False)[self.rows]
        seeds = np.array([hash_text(hasher, name) for name in self.languages] or [0], np.uint64)
        self.words = hasher.hash_spans(self.data, self.starts, self.ends) + seeds[self.language]

    def phrases(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on, whether they form a phrase or not."""
        out = self.words
        for k in range(1, n):
            out = mix(out[:-1] * _STEP + self.words[k:])
        return out

    def places(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on form a phrase."""
        out = np.ones(len(self.words), bool)
        for k in range(1, n):
            out = out[:-1] & self.joined[k - 1:]
        return out

    def text(self, first: int, n: int) -> str:
        words = (self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(first, first + n))
        return b" ".join(words).lower().decode("utf-8", "surrogatepass")


def hash_text(hasher: WordHasher, text: str) -> int:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return int(hasher.hash_spans(data, np.array([0]), np.array([len(data)]))[0]) if len(data) else 1


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Shards of about ``SHARD`` bytes of text; a longer text is one of its own."""
    hasher, held, size = WordHasher(), [], 0

    def shard() -> Shard:
        table = pa.Table.from_batches(held).combine_chunks()
        return Shard(hasher, *(table.column(i).chunk(0) for i in (0, 1)))

    for batch in batches:
        at = 0
        for texts in slices(batch.column(1), SHARD):
            part, at = batch.slice(at, len(texts)), at + len(texts)
            new = int(text_bytes(texts)[1][-1])
            if held and size + new > SHARD:
                yield shard()
                held, size = [], 0
            held.append(part)
            size += new
    if held:
        yield shard()


def hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes fall into a slot of the bitmap that is set."""
    slots = hashes & np.uint64(SLOTS - 1)
    return (bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def mine_shards(texts: DataFrame, lengths: tuple[int, ...], least: int, size: int,
                known: Broadcast | None = None) -> DataFrame:
    """Hashes of the phrases that shards report, with how often they were seen there.

    ``texts`` has language and text, ``size`` bytes in all.  A shard that holds a share of the bytes reports what it
    has at least that share of ``least`` times.  With ``known``, a bitmap that holds all frequent pairs, phrases with
    any other pair are left out, and single words are reported as frequent where they lie in such a pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            support = 1 if size >= least * SHARD else math.ceil(least * len(shard.data) / size)
            pairs = hold(known.value, shard.phrases(2)) if known else None
            for n in lengths:
                places = shard.places(n)
                for k in range(n - 1 if known else 0):
                    places &= pairs[k:k + len(places)]
                if n == 1 and known:
                    paired = np.flatnonzero(shard.joined & pairs)
                    places[:] = False
                    places[paired] = places[paired + 1] = True
                hashes = shard.phrases(n)[places] & np.uint64((1 << REPORTED) - 1)
                hashes, counts = np.unique(hashes, return_counts=True)
                if n == 1:
                    counts[:] = least
                often = counts >= support
                hashes, counts = hashes[often].view(np.int64), counts[often].astype(np.int32)
                for i in range(0, len(hashes), 100_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[i:i + 100_000]), pa.array(counts[i:i + 100_000])], ["hash", "seen"])

    return texts.mapInArrow(run, "hash long, seen int")


def candidate_bitmap(reports: DataFrame, least: int, size: int) -> np.ndarray:
    """One bit for each slot that a possibly frequent phrase falls into; ``SLOTS`` bits at any size.

    In more than ``least`` shards the proportional support is one, so shards report everything and their sums are exact.
    Below that, every report makes a candidate.
    """
    needed = least if size >= least * SHARD else 1
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    frequent = reports.groupBy("hash").agg(F.sum("seen").alias("seen")).filter(F.col("seen") >= needed)
    words = frequent.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(SLOTS // 64, np.uint64)
    bitmap[words.column("at").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def count_candidates(texts: DataFrame, candidates: Broadcast, least: int) -> DataFrame:
    """Exact counts of all phrases of up to ``LONGEST`` words that occur ``least`` times in their language.

    Columns: lang, phrase, words and a; the empty phrase (0 words) has the number of all words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            rows = [(shard.languages[i], "", 0, int(n)) for i, n in enumerate(np.bincount(
                shard.language, minlength=len(shard.languages))) if n]
            for n in range(1, LONGEST + 1):
                hashes = shard.phrases(n)
                at = np.flatnonzero(shard.places(n) & hold(candidates.value, hashes))
                _, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
                rows += [(shard.languages[shard.language[i]], shard.text(i, n), n, int(c))
                         for i, c in zip(at[first], counts)]
            for i in range(0, len(rows), 20_000):
                columns = list(zip(*rows[i:i + 20_000]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                     pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.int64())],
                    ["lang", "phrase", "words", "seen"])

    counted = texts.mapInArrow(run, "lang string, phrase string, words int, seen long")
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("seen").alias("a"))
            .filter((F.col("a") >= least) | (F.col("words") == 0)))


def _wide(column: str) -> Column:
    """A count as a number whose products cannot overflow."""
    return F.col(column).cast("decimal(20,0)")


def _run(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Each phrase of two words or more at its weakest cut: a, l, r and score.

    Cut after k words, a phrase scores 2,000,000 times its count over the sum of its parts' counts, rounded
    down.  The lowest score counts, and of equal ones that with the smallest k.
    """
    parts = counts.filter(F.col("words") > 0).select("lang", "phrase", "a")
    cuts = counts.filter(F.col("words") > 1).select(
        "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"head": _run(F.lit(1), F.col("k")), "tail": _run(F.col("k") + 1, F.col("words") - F.col("k"))})
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"]))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def within_longer(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer one holds in at least ``percent`` of their occurrences."""
    longer = counts.filter(F.col("words") > 2).select("lang", "phrase", "words", F.col("a").alias("b"))
    sizes = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    places = sizes.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    held = (places.select("lang", _run(F.col("at"), F.col("size")).alias("phrase"), "b")
            .groupBy("lang", "phrase").agg(F.max("b").alias("b")))
    return (counts.join(held, ["lang", "phrase"])
            .filter(_wide("b") * 100 >= _wide("a") * percent).select("lang", "phrase"))


def find_phrases(docs: DataFrame, text: str, language: str, least: int = 30, top: int = 2000,
                 percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their words belong together.

    Columns: lang, rank (from 1), phrase, a (its count), l and r (counts of its parts at the weakest cut),
    n (all words of the language) and score.  A phrase occurs ``least`` times or more and is left out where
    a longer one holds ``percent`` of its occurrences.  A-Z count as a-z.  Equal scores are ordered by count and then by the
    phrase.  Null texts have no words, a null language is ``und``, repeated rows count each time, and an
    empty table gives no rows.
    """
    texts = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    share = docs.sparkSession.sparkContext.broadcast
    pairs = candidate_bitmap(mine_shards(texts, (2,), least, size), least, size)
    longer = mine_shards(texts, (1, *range(3, LONGEST + 1)), least, size, share(pairs))
    counts = count_candidates(texts, share(pairs | candidate_bitmap(longer, least, size)), least).checkpoint()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (score_phrases(counts).join(within_longer(counts, percent), ["lang", "phrase"], "left_anti")
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top))
    total = counts.filter(F.col("words") == 0).select("lang", F.col("a").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             "n", "score")
