"""Quality rules on how a public tokenizer cuts a text (its fertility).

Ordinary prose of one language has steady characters per token and tokens per word,
hardly any tokens that are single bytes, and a wide spread of tokens.  Symbol junk, shouting, repeated
words and broken encodings leave those ranges.  A document is rejected outside its
language's band, which comes from the quartiles over all of that language's documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from guildhall.llm.columns import Memo, arrow_column, as_bytes
from guildhall.llm.words import WordHasher, is_space, shingles, slices, text_bytes

SYMBOLS = b"#*$%&|<>"


class Band(NamedTuple):
    """How far a measure may leave its median: ``width`` quartile distances, ``least`` at any rate."""

    width: float
    least: float
    low: bool
    high: bool


MEASURES = {
    "chars_per_token": Band(4, 0.1, True, True),
    "tokens_per_word": Band(8, 0.2, False, True),
    "byte_share": Band(4, 0.05, False, True),
    "token_entropy": Band(4, 0.5, True, False),
}
#: Tokens from which a band has its full sharpness; shorter texts vary more.
FULL = 400


def fertility(text: Column, vocabulary: str) -> Column:
    """Struct of n_tokens and the measures; token_entropy is in bits.

    ``vocabulary`` is a sentencepiece model with byte fallback.  Texts without words
    have zeros.
    """

    def make():
        model = SentencePieceProcessor(model_file=vocabulary)
        is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])

        def encode(word: bytes) -> bytes:
            return np.array(model.encode(word.decode("utf-8", "replace")), "<i4").tobytes()

        memo = Memo(encode)

        def measure(text: str | None) -> tuple:
            words = as_bytes(text).split()
            ids = np.frombuffer(b"".join(map(memo.__getitem__, words)), "<i4")
            if not len(ids):
                return 0, 0.0, 0.0, 0.0, 0.0
            counts = np.bincount(ids)
            share = counts[counts > 0] / len(ids)
            chars = sum(map(len, text.split()))
            return (len(ids), chars / len(ids), len(ids) / len(words), float(is_byte[ids].mean()),
                    float(-(share * np.log2(share)).sum()))

        def run(texts: pa.Array) -> pa.Array:
            columns = list(zip(*(measure(t.as_py()) for t in texts))) or [()] * 5
            return pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:])],
                ["n_tokens", *MEASURES])
        return run

    return arrow_column(make, ", ".join(["n_tokens long", *(f"{m} double" for m in MEASURES)]))(text)


def fertility_bands(measured: DataFrame, language: str, measures: str) -> DataFrame:
    """Median and half-width of every measure's band, for each language.

    ``measured`` has a column ``measures`` made by :func:`fertility`.
    """
    sums = []
    for name, band in MEASURES.items():
        at = F.percentile_approx(F.col(f"{measures}.{name}"), [0.25, 0.5, 0.75], 10_000)
        wide = F.greatest(band.width * (at[2] - at[0]), F.lit(band.least))
        sums.append(F.struct(at[1].alias("mid"), wide.alias("half")).alias(name))
    return (measured.filter(F.col(f"{measures}.n_tokens") > 0)
            .groupBy(F.col(language).alias("band_language")).agg(F.struct(*sums).alias("bands")))


def within_bands(measures: Column, bands: Column) -> Column:
    """False for documents that leave a band; texts without tokens are rejected."""
    scale = F.sqrt(F.greatest(F.lit(1.0), FULL / F.greatest(measures["n_tokens"], F.lit(1))))
    inside = measures["n_tokens"] > 0
    for name, band in MEASURES.items():
        off = measures[name] - bands[name]["mid"]
        most = bands[name]["half"] * scale
        if band.low:
            inside = inside & (off >= -most)
        if band.high:
            inside = inside & (off <= most)
    return F.coalesce(inside, F.lit(False))


def judge_fertility(docs: DataFrame, text: str, language: str, vocabulary: str, at: str,
                    carry: list[Column] | None = None) -> DataFrame:
    """A struct ``document`` of the columns to carry (all by default), a struct
    ``fertility`` and a boolean ``natural`` for each row.

    Each text is tokenized once; the measured rows are written to the folder ``at``.
    Documents without a language share one band.
    """
    spark = docs.sparkSession
    carried = F.struct(*(carry or [docs[c] for c in docs.columns]))
    measured = docs.select(carried.alias("document"), docs[language].alias("language"),
                           fertility(docs[text], vocabulary).alias("fertility"))
    measured.write.mode("overwrite").parquet(f"{at}/measured")
    measured = spark.read.parquet(f"{at}/measured")
    # Read from a file, the bands have a known size, by which Spark decides whether to broadcast them.
    fertility_bands(measured, "language", "fertility").write.mode("overwrite").parquet(f"{at}/bands")
    bands = spark.read.parquet(f"{at}/bands")
    joined = measured.join(bands, measured["language"].eqNullSafe(bands["band_language"]), "left")
    return joined.select("document", "fertility",
                         within_bands(F.col("fertility"), F.col("bands")).alias("natural"))


def reads_badly(counts: Column) -> Column:
    """Too short to judge, or mostly made of repeated passages."""
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def _row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marks)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, n: int = 5) -> np.ndarray:
    """Per row, how many words lie in runs of ``n`` words that the row has twice or more."""
    runs, ends = shingles(hashes, offsets, n)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    full = np.diff(offsets)[rows] >= n
    order = np.lexsort((runs, rows))
    twin = np.zeros(len(runs), bool)
    same = (runs[order][1:] == runs[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twin[order[1:]] |= same
    twin[order[:-1]] |= same
    starts = (np.arange(len(runs)) - ends[rows] + offsets[rows])[twin & full]
    edges = np.zeros(len(hashes) + n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return _row_sums((np.cumsum(edges) > 0)[:len(hashes)], offsets)


def _repeated_lines(text: bytes) -> int:
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space.  Repeated lines are those with a word that
    equal an earlier line; repeated words lie in five-word runs found more than once.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def make():
        hasher = WordHasher(lower=False)
        symbol = np.isin(np.arange(256), list(SYMBOLS))

        def count(texts: pa.Array) -> list[np.ndarray]:
            data, offsets = text_bytes(texts)
            hashes, words = hasher(texts)
            raw = data.tobytes()
            lines = [_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            return [np.diff(words), _row_sums(~is_space(data) & ((data & 0xC0) != 0x80), offsets),
                    _row_sums(symbol[data], offsets), np.array(lines, np.int64),
                    repeated_words(hashes, words)]

        def run(texts: pa.Array) -> pa.Array:
            parts = [count(part) for part in slices(texts)] or [[np.zeros(0, np.int64)] * 5]
            return pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)], names)
        return run

    return arrow_column(make, ", ".join(f"{n} long" for n in names))(text)
