"""Word index over the visible posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.sources.tables import Tables

#: A letter or digit, and all letters, digits and combining marks that follow.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


#: Characters of messages for each partition of an index, so that no task grows with the input.
PART_CHARS = 4_000_000


def visible_posts(db: Tables) -> DataFrame:
    """Posts that the index covers, redeliveries included."""
    return db.posts.filter(~F.coalesce("is_deleted", F.lit(False)) & F.col("message").isNotNull())


def partitions_for(db: Tables) -> int:
    """Number of partitions that suits the text of the visible posts."""
    return (visible_posts(db).agg(F.sum(F.length("message"))).first()[0] or 0) // PART_CHARS + 1


def postings(db: Tables, parts: int | None = None) -> DataFrame:
    """One row per word and visible post that holds it: word, message_id, server_id, uses.

    Words are counted within their post: once sorted, each ends where the next word begins.
    """
    posts = (visible_posts(db).repartition(parts or partitions_for(db), "message_id").dropDuplicates(["message_id"])
             .withColumn("words", F.sort_array(F.regexp_extract_all(F.lower("message"), F.lit(WORD), F.lit(0))))
             .filter(F.size("words") > 0))
    posts = posts.withColumn("ends", F.filter(
        F.sequence(F.lit(1), F.size("words")),
        lambda i: (i == F.size("words")) | (F.get("words", i) != F.get("words", i - 1))))
    counted = F.transform("ends", lambda end, k: F.struct(
        F.get("words", end - 1).alias("word"),
        (end - F.coalesce(F.get("ends", k - 1), F.lit(0))).cast("long").alias("uses")))
    return posts.select("message_id", "server_id", F.inline(counted)).select("word", "message_id", "server_id", "uses")


def write_index(rows: DataFrame, path: str, parts: int) -> DataFrame:
    """Write postings in word order, so that a lookup reads the few files that hold its word.

    Files are cut by word and post, which spreads a very common word over several.
    """
    (rows.repartitionByRange(parts, "word", "message_id").sortWithinPartitions("word", "message_id")
     .write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def word_counts(index: DataFrame) -> DataFrame:
    """Per word: the posts that hold it, and its uses in all of them."""
    return index.groupBy("word").agg(F.count(F.lit(1)).alias("posts"), F.sum("uses").alias("uses"))


SEARCH_INDEX_SQL = r"""
WITH p AS (SELECT DISTINCT ON (message_id) * FROM posts
           WHERE message IS NOT NULL AND is_deleted IS NOT TRUE),
w AS (SELECT message_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{N}][\p{L}\p{N}\p{M}]*')) AS word FROM p)
SELECT word, count(DISTINCT message_id) AS posts, count(*) AS uses FROM w GROUP BY 1
"""
