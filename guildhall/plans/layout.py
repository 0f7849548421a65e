"""Clustered rewrites: lay tables out by their lookup keys so lookups skip data.

Each table is range-partitioned on its clustering key and sorted within
each file, so every Parquet file and row group covers a narrow key range
and its min/max statistics let a key filter skip the rest.  A composite key
with a time column (posts by server and time) also spreads a hot server
over many files instead of one.  Rows are written exactly as read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.sources.snapshots import filesystem
from guildhall.sources.tables import Tables

CLUSTER_KEYS = {
    "users": ("user_id",),
    "servers": ("server_id",),
    "memberships": ("server_id", "user_id"),
    "balances": ("user_id",),
    "transfers": ("sender_id", "receiver_id"),
    "gift_sends": ("sender_id", "receiver_id"),
    "posts": ("server_id", "sent_at"),
    "audit_logs": ("message_id",),
}

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _input_bytes(spark: SparkSession, path: str) -> int:
    fs, jpath = filesystem(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def clustered_write(df: DataFrame, path: str, keys: tuple[str, ...], files: int) -> None:
    (df.repartitionByRange(max(1, files), *[F.col(k).asc_nulls_first() for k in keys])
     .sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))


def cluster_tables(db: Tables, out_root: str,
                   target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each table clustered by its key; return the row count of each written table."""
    spark = db.spark
    counts = None
    for name, keys in CLUSTER_KEYS.items():
        src = f"{db.root}/{name}.parquet"
        files = -(-_input_bytes(spark, src) // target_file_bytes)
        dest = f"{out_root.rstrip('/')}/{name}"
        clustered_write(db.table(name), dest, keys, files)
        part = (spark.read.parquet(dest).groupBy().count()
                .select(F.lit(name).alias("table_name"), F.col("count").alias("rows")))
        counts = part if counts is None else counts.unionByName(part)
    return counts
