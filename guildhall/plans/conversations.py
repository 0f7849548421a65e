"""Server feeds cut into conversations at long pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.rules import is_true
from guildhall.operators.carry import carry_forward
from guildhall.sources.tables import Tables

DEFAULT_GAP = dt.timedelta(minutes=30)
ORDER = ["sent_at", "message_id"]


def conversation_messages(db: Tables, gap: dt.timedelta = DEFAULT_GAP) -> DataFrame:
    """Every post that is not deleted, with the start of the conversation it belongs to.

    A conversation ends when the server's next post comes more than ``gap`` later.  Posts
    without a server or a time belong to none.
    """
    posts = db.posts.filter(~is_true("is_deleted") & F.col("server_id").isNotNull() & F.col("sent_at").isNotNull())
    posts = posts.dropDuplicates(["message_id"])
    times = carry_forward(posts.select("server_id", *ORDER), ["server_id"], ORDER, {"sent_at": "_previous"}, before=True)
    pause = F.unix_micros("sent_at") - F.unix_micros("_previous")
    opens = F.col("_previous").isNull() | (pause > gap // dt.timedelta(microseconds=1))
    times = times.select("server_id", *ORDER, F.when(opens, F.col("sent_at")).alias("_start")).checkpoint()
    begun = carry_forward(times, ["server_id"], ORDER, {"_start": "started_at"}).select("message_id", "started_at")
    return posts.join(begun, "message_id").select("server_id", "started_at", *ORDER, "user_id", "message", "attachment")


def write_transcripts(messages: DataFrame, path: str) -> DataFrame:
    """Write messages in reading order; a long conversation may fill several files."""
    order = ["server_id", "started_at", *ORDER]
    messages.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return messages.sparkSession.read.parquet(path)


def conversations(messages: DataFrame) -> DataFrame:
    return messages.groupBy("server_id", "started_at").agg(
        F.max("sent_at").alias("ended_at"), F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"))


SERVER_CONVERSATIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) * FROM posts
           WHERE server_id IS NOT NULL AND sent_at IS NOT NULL AND NOT coalesce(is_deleted, false)),
paused AS (SELECT *, CASE WHEN sent_at - lag(sent_at) OVER feed <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
           FROM p WINDOW feed AS (PARTITION BY server_id ORDER BY sent_at, message_id)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY server_id ORDER BY sent_at, message_id) AS number FROM paused)
SELECT server_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM numbered GROUP BY server_id, number
"""
