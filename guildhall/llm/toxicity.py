"""Toxicity from how well two zstandard dictionaries compress a text's windows.

One dictionary is trained on ordinary texts, the other on excerpts that set toxic texts
apart.  A window of a few words that gets shorter once the second one is added is suspect.
A document's suspect windows give its score, through weights fitted on labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.llm.columns import arrow_column, as_bytes

#: Words in a window.
WINDOW = 8
#: Words in a passage that the ordinary dictionary is trained on.
PASSAGE = 32
#: Largest sizes of the two dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 112_640, 2_048
#: Passages that training a dictionary takes at least.
LEAST_PASSAGES = 200
#: A word is telling if its share of toxic texts is so many times its share of ordinary
#: ones, even if chance moved that ratio by so many standard deviations.
LEAST_RATIO, DEVIATIONS = 1.5, 3.0
#: Labelled documents to learn from, of each class; a bound on what the driver reads.
MOST_LABELLED = 2_000
#: Bytes saved in a window that count as a little and as much.
LITTLE, MUCH = 3, 5
#: A match must span this many bytes, which most words with their spaces do.
LEAST_MATCH = 6


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=18, hash_log=17, chain_log=16, search_log=3, min_match=LEAST_MATCH,
        strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_dict_id=0)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def _words(text: str | None) -> list[bytes]:
    return as_bytes(text.lower() if text else "").split()


class WindowSavings:
    """Features of a text: what the toxic dictionary saves over its windows."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.plain = _compressor(ordinary).compress
        self.marked = _compressor(ordinary + toxic).compress

    def __call__(self, text: str | None) -> tuple[float, ...]:
        words = _words(text)
        plain, marked, join = self.plain, self.marked, b" ".join
        saved = []
        for i in range(0, len(words), WINDOW):
            window = b" %b " % join(words[i:i + WINDOW])
            saved.append(len(plain(window)) - len(marked(window)))
        if not saved:
            return 0.0, 0.0, 0.0, 0.0, 0.0
        root = math.sqrt(len(saved))
        saved.sort(reverse=True)
        little = sum(s >= LITTLE for s in saved)
        return (float(saved[0]), float(sum(saved[1:3])), little / root,
                sum(s >= MUCH for s in saved[:little]) / root, math.log(len(saved)))


def telling_words(toxic: list[str], ordinary: list[str]) -> set[bytes]:
    """Words over-represented in toxic texts; copies of a text are no further evidence."""
    count = {True: Counter(), False: Counter()}
    for kind, texts in ((True, toxic), (False, ordinary)):
        for text in texts:
            count[kind].update(set(_words(text)))
    smaller = math.log((len(ordinary) + 1) / (len(toxic) + 1)) - math.log(LEAST_RATIO)

    def excess(word: bytes) -> float:
        marked, plain = count[True][word] + 1, count[False][word] + 1
        return math.log(marked / plain) + smaller - DEVIATIONS * math.sqrt(1 / marked + 1 / plain)

    return {w for w in count[True] if excess(w) >= 0}


def _dictionary(passages: list[bytes], size: int, segment: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes; short input is repeated, as training needs some."""
    if not passages:
        return b""
    passages = passages * math.ceil(LEAST_PASSAGES / len(passages))
    try:
        return zstandard.train_dictionary(size, passages, k=segment, d=8).as_bytes()
    except zstandard.ZstdError:  # nothing repeats enough to train on
        return b"".join(passages)[:size]


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Train one dictionary on ordinary texts and one on what sets toxic texts apart.

    Most of a toxic text reads like any other, so the second dictionary learns from the
    excerpts with telling words only.
    """
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    telling = telling_words(toxic, ordinary)
    passages = [b" %b " % b" ".join(words[i:i + PASSAGE])
                for words in map(_words, ordinary) for i in range(0, len(words), PASSAGE)]
    excerpts = [b" %b " % word for text in toxic for word in _words(text) if word in telling]
    return _dictionary(passages, ORDINARY_BYTES, 64), _dictionary(excerpts, TOXIC_BYTES, 32)


def train(texts: list[str], labels: list[int], drawn: tuple[float, float] = (1.0, 1.0)) -> ToxicityModel:
    """Fit dictionaries and the weights of a logistic score.

    ``drawn`` has the shares of all ordinary and of all toxic documents that the texts are
    drawn from; scores are probabilities among all of them, not among the drawn ones.
    Without texts of both classes, every score is the share of toxic ones.
    """
    y = np.array(labels, float)
    ordinary, toxic = train_dictionaries([t for t, l in zip(texts, labels) if l],
                                         [t for t, l in zip(texts, labels) if not l])
    measure = WindowSavings(ordinary, toxic)
    x = np.array([measure(t) for t in texts], float).reshape(-1, 5)
    means, scales = (x.mean(0), x.std(0) + 1e-9) if len(x) else (np.zeros(5), np.ones(5))
    z = np.c_[np.ones(len(x)), (x - means) / scales]
    weights = np.zeros(6)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = (z * (p * (1 - p))[:, None]).T @ z + np.eye(6) * 0.01
        weights += np.linalg.solve(slope, z.T @ (y - p) - 0.01 * weights)
    weights[0] += math.log(drawn[0] / drawn[1])
    return ToxicityModel(ordinary, toxic, means, scales, weights)


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "toxic", most: int = MOST_LABELLED) -> ToxicityModel:
    """Train on at most ``most`` labelled documents of each class, picked by hash.

    All labels are counted, so the bound does not change how likely a toxic text is.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
             .groupBy(key).agg(F.max(label).cast("int").alias("_label")))
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    drawn = tuple(min(1.0, most / sizes.get(kind, 1)) for kind in (0, 1))
    order = F.xxhash64(key)
    picked = known.filter("_label = 1").orderBy(order, key).limit(most).union(
        known.filter("_label = 0").orderBy(order, key).limit(most))
    rows = docs.select(key, text).join(F.broadcast(picked), key).filter(F.col(text).isNotNull()).select(
        F.col(text).alias("text"), "_label").collect()
    rows.sort()
    return train([r["text"] for r in rows], [r["_label"] for r in rows], drawn)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1; null and empty texts are scored like texts without suspects."""

    def make():
        measure = WindowSavings(model.ordinary, model.toxic)

        def run(texts: pa.Array) -> pa.Array:
            x = np.array([measure(t.as_py()) for t in texts], float).reshape(-1, 5)
            z = np.c_[np.ones(len(x)), (x - model.means) / model.scales] @ model.weights
            return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return run

    return arrow_column(make, "double")(text)
