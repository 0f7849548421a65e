"""Packs token sequences into windows of fixed length by the sum-of-squares rule.

Documents arrive one after another.  Each goes to the open window whose new fill level
leaves the smallest sum of squares of the level counts (how many open windows are
filled up to each level).  This keeps levels varied, so later documents find a gap that
fits.  The last documents of a task are held back and cut to fill the open gaps.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from guildhall.llm.columns import Memo, as_bytes

_NEVER = 1 << 40


class LevelPacker:
    """Open windows by fill level; ``counts[h]`` windows hold h tokens."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.room = 0
        self.made = 0

    def _put(self, level: int, size: int) -> tuple[int, int]:
        if level:
            where = self.open[level].pop()
            self.counts[level] -= 1
            self.room -= size
        else:
            where, self.made = self.made, self.made + 1
            self.room += self.window - size
        if level + size < self.window:
            self.open[level + size].append(where)
            self.counts[level + size] += 1
        return where, level

    def place(self, size: int) -> tuple[int, int]:
        """Window and offset for ``size`` tokens, which stay together."""
        last = self.window - size
        if not last:
            return self._put(0, size)
        counts = self.counts
        # Taking a window from level h to h + size changes the sum by this much, less 1 or 2.
        change = counts[size:self.window + 1] - counts[:last + 1]
        change = np.where(counts[:last + 1] > 0, change * 2 + 2, _NEVER)
        change[last] -= 1 if change[last] != _NEVER else 0
        change[0] = 2 * counts[size] + 1
        best = last - int(np.argmin(change[::-1]))
        return self._put(best, size)

    def fill(self, size: int) -> tuple[int, int, int]:
        """Window, offset and length for as much of ``size`` tokens as the fullest gap takes."""
        levels = np.flatnonzero(self.counts)
        level = int(levels[-1]) if len(levels) else 0
        length = min(size, self.window - level)
        return *self._put(level, length), length


def pack(documents: Iterator[tuple[object, np.ndarray]], window: int) -> Iterator[tuple]:
    """Pieces (key, start, ids, document length, window number, offset) of all documents."""
    packer = LevelPacker(window)
    held: deque = deque()
    waiting = 0

    def whole(key, ids):
        start = 0
        while start < len(ids):
            piece = ids[start:start + window]
            yield key, start, piece, len(ids), *packer.place(len(piece))
            start += window

    for key, ids in documents:
        held.append((key, ids))
        waiting += len(ids)
        while held and waiting - len(held[0][1]) >= packer.room:
            key, ids = held.popleft()
            waiting -= len(ids)
            yield from whole(key, ids)
    for key, ids in held:
        start = 0
        while start < len(ids):
            where, offset, length = packer.fill(len(ids) - start)
            yield key, start, ids[start:start + length], len(ids), where, offset
            start += length


class WordTokens:
    """Token ids by a lower-case vocabulary with word ends, as little-endian bytes.

    The ids are those of the ``tokenizers`` library for the same file.  Its tokens never
    reach over white space, so words are encoded once each and remembered.  New words go
    through a faster encoder: the vocabulary numbers its tokens in merge order, and with
    word ends written as one capital letter, which no lower-cased word has, it is a plain
    list of merge ranks.
    """

    END = "A"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            core = token.removesuffix("</w>")
            if token not in self.special:
                data = bytes(letters[c] for c in core)
                ranks[data + self.END.encode() * (core != token)] = rank
        self.encoder = tiktoken.Encoding("words", pat_str="[^A]*A", mergeable_ranks=ranks,
                                         special_tokens={})
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)
        self.memo = Memo(self._encode)

    def _encode(self, word: bytes) -> bytes:
        if word[-1:] in (b".", b",") and word[-2:-1].isalnum():  # always tokens of their own
            return self.memo[word[:-1]] + self.memo[word[-1:]]
        text = word.decode("utf-8", "replace")
        if any(s in text for s in self.special) or max(text) > "\u024f" and "Cn" in map(unicodedata.category, text):
            # Special tokens, as written; and characters that newer versions of Unicode may have made letters.
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            # Letters are composed before they are lower-cased, one by one: a final sigma stays a plain one.
            text = text.lower() if text.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            ends = text + self.END if text.isalpha() else "".join(
                p + self.END for p in self.pieces.findall(text))
            ids = self.encoder.encode_ordinary(ends)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> np.ndarray:
        data = as_bytes(text)
        if b"<|" not in data and b"\xcc" not in data and b"\xcd" not in data:
            data = data.lower()  # fewer words to remember; no accent (U+0300 to U+037F) joins a capital here
        return np.frombuffer(b"".join(map(self.memo.__getitem__, data.split())), "<u4")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the others follow from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def pack_documents(docs: DataFrame, key: str, text: str, vocabulary: str, window: int = 4096,
                   end_id: int = 2) -> DataFrame:
    """Pieces of all documents in windows of at most ``window`` tokens.

    A document is its text's token ids and then ``end_id``; null and empty texts have
    that id alone.  Columns: key, start, length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset.  Each task packs its own documents into windows of its
    own.  Only documents longer than a window, and the last ones of a task, are cut.
    """
    kind = docs.schema[key].dataType.simpleString()
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(vocabulary)
        first = TaskContext.get().partitionId() << 32

        def documents():
            for batch in batches:
                for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield name, np.concatenate([tokens(value.as_py()), end])

        def batch_of(rows: list) -> pa.RecordBatch:
            keys, starts, pieces, totals, windows, offsets = zip(*rows)
            return pa.RecordBatch.from_arrays([
                pa.array(keys, key_type), pa.array(starts, pa.int64()),
                pa.array(map(len, pieces), pa.int64()), pa.array([p.tobytes() for p in pieces]),
                pa.array(totals, pa.int64()), pa.array([first + w for w in windows], pa.int64()),
                pa.array(offsets, pa.int64())], names)

        rows, size = [], 0
        for piece in pack(documents(), window):
            rows.append(piece)
            size += len(piece[2])
            if size > 1 << 20 or len(rows) >= 10_000:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    from pyspark.sql.pandas.types import to_arrow_type
    key_type = to_arrow_type(docs.schema[key].dataType)
    schema = (f"key {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return docs.select(key, text).mapInArrow(run, schema)
