"""Points followed from account to account through the transfer log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.sources.tables import Tables

#: Stands for "before every transfer".
FROM_THE_START = -(2 ** 63)


def trace_points(db: Tables, user_ids: list[int] | None = None) -> DataFrame:
    """Who received points that came from the accounts ``user_ids``, directly or through others.

    By default these are unverified users who hold a balance, which only verified users may
    open.  An account passes marked points on in transfers after the first that brought it some.
    Each round follows the accounts that the last one reached earlier than known
    before, so there are as many rounds as the longest way has transfers.
    """
    holders = db.balances.filter("user_id IS NOT NULL").select("user_id").distinct()
    if user_ids is None:
        sources = db.users.filter(~F.col("verified")).select("user_id").join(holders, "user_id", "left_semi")
    else:
        sources = db.spark.createDataFrame([(i,) for i in set(user_ids)], "user_id long")
    moves = (db.transfers.filter("amount_sent > 0 AND sender_id <> receiver_id")
             .join(holders.withColumnRenamed("user_id", "receiver_id"), "receiver_id", "left_semi").checkpoint())
    known = sources.select("user_id", F.lit(FROM_THE_START).alias("first"), F.lit(0).alias("hops"),
                           F.lit(True).alias("new")).checkpoint()
    while not known.filter("new").isEmpty():
        reached = _marked(moves, known.filter("new")).groupBy(F.col("receiver_id").alias("user_id")).agg(
            F.min(F.struct("transfer_id", (F.col("hops") + 1).alias("hops"))).alias("offer"))
        # The same first transfer again means that its sender's hops have changed.
        better = F.col("offer").isNotNull() & (F.col("first").isNull() | (F.col("offer.transfer_id") < F.col("first")) | (
            (F.col("offer.transfer_id") == F.col("first")) & (F.col("offer.hops") != F.col("hops"))))
        known = known.drop("new").join(reached, "user_id", "full").select(
            "user_id", F.when(better, F.col("offer.transfer_id")).otherwise(F.col("first")).alias("first"),
            F.when(better, F.col("offer.hops")).otherwise(F.col("hops")).alias("hops"), better.alias("new")).checkpoint()
    received = _marked(moves, known).groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.sum("amount_sent").cast("decimal(20,2)").alias("received"))
    return known.filter("hops > 0").join(received, "user_id").select(
        "user_id", F.col("first").alias("first_transfer_id"), "hops", "received")


def _marked(moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transfers that ``accounts`` sent after they had marked points."""
    senders = accounts.select(F.col("user_id").alias("sender_id"), "first", "hops")
    return moves.join(senders, "sender_id").filter("first < transfer_id")
