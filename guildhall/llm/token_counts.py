"""Token counts by greedy longest match, without building the tokens.

A trie holds the vocabulary.  Every trie node knows how many whole tokens can be
taken off the text read so far (its popped count) and where matching goes on with
the rest (its failure link).  A word is therefore read once, byte by byte, and its
number of word pieces is a sum of popped counts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column

from guildhall.llm.columns import Memo, arrow_column, as_bytes

#: Marks the start of a word in the vocabulary's tokens.
WORD_START = b" "


class LongestMatch:
    """Counts the tokens that greedy longest match cuts a word into."""

    def __init__(self, tokens: Iterable[bytes]):
        tokens = {t for t in tokens if t}
        self.step: dict[int, int] = {}
        parent, label, whole = [-1], [0], [False]
        for token in sorted(tokens):
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.step:
                    self.step[key] = len(parent)
                    parent.append(node)
                    label.append(byte)
                    whole.append(False)
                node = self.step[key]
            whole[node] = True
        self.fail = [-1] * len(parent)
        self.popped = [0] * len(parent)
        depth = [0] * len(parent)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node]] + 1
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if whole[node]:
                self.fail[node], self.popped[node] = 0, 1
                continue
            count, at = self.popped[parent[node]], self.fail[parent[node]]
            while at >= 0 and (at << 8 | label[node]) not in self.step:
                count += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.step[at << 8 | label[node]], count

    def count(self, word: bytes) -> int:
        """Number of tokens of ``word``, or -1 if the vocabulary can't spell it."""
        step, fail, popped = self.step, self.fail, self.popped
        node = total = 0
        for byte in word:
            after = step.get(node << 8 | byte)
            while after is None:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return -1
                after = step.get(node << 8 | byte)
            node = after
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return -1
        return total


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a vocabulary file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def token_counts(text: Column, matcher: LongestMatch) -> Column:
    """Struct of n_words, n_tokens and n_unknown (words that can't be spelled).

    The matcher goes to the executors; its size follows the vocabulary, not the data.
    Words are split at ASCII white space, and each is matched with a space before it.
    A word that can't be spelled counts as one token.  Null and empty texts have zeros.
    """

    def make():
        count = matcher.count
        memo = Memo(lambda word: count(WORD_START + word))

        def run(texts: pa.Array) -> pa.Array:
            words, tokens, unknown = [], [], []
            for text in texts:
                counts = [memo[w] for w in as_bytes(text.as_py()).split()]
                odd = counts.count(-1)
                words.append(len(counts))
                tokens.append(sum(counts) + 2 * odd)
                unknown.append(odd)
            return pa.StructArray.from_arrays(
                [pa.array(words, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(unknown, pa.int64())], ["n_words", "n_tokens", "n_unknown"])
        return run

    return arrow_column(make, "n_words long, n_tokens long, n_unknown long")(text)
