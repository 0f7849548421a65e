"""Arrow column functions that set up their state once in each task."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Texts sent to a Python worker at once; Spark's default of 10,000 suits short rows.
TEXTS_PER_BATCH = 1000


def use_text_batches(spark: SparkSession) -> None:
    """Make a session send texts to Python in batches that fit many workers' memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def return_memory() -> None:
    """Hand memory that a finished task used back to the system.

    Workers wait for the next task with what they once took, so those of earlier steps would crowd out later ones.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError):  # other C libraries than glibc have no such call
        pass


def arrow_column(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str):
    """A column function over one text column.

    ``make`` runs once in each task and returns what turns a batch of texts into a
    batch of results, so that caches and loaded vocabularies serve a whole task.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for batch in batches:
            yield one(batch)
        del one
        return_memory()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)


class Memo(dict):
    """Remembers what ``make`` returns for short words, at most ``most`` of them."""

    def __init__(self, make: Callable, most: int = 150_000):
        super().__init__()
        self.make = make
        self.most = most

    def __missing__(self, word: bytes):
        value = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is empty."""
    return text.encode("utf-8", "surrogatepass") if text else b""
