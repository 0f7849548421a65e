"""Shards of near-equal bytes through a fixed number of virtual slots.

Records are hashed into thousands of slots that never change.  A small table, the
slot map, says which shard holds each slot.  Balancing or adding a shard edits that
table only: a slot stays where it is unless its shard has grown too heavy.  Every
map is stored as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.sources.snapshots import VersionedStore

SLOTS = 4096


def slotted(docs: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """Key, size in bytes, checksum and virtual slot of every record.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    """
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(data) + 1).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))
    place = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(slots))
    return rows.withColumn("virtual_slot", place.cast("int"))


def _place(limit: Column):
    """Fold step: a slot stays in its shard if that is light enough, else joins the lightest."""

    def step(state: Column, slot: Column) -> Column:
        loads, size = state["loads"], slot["bytes"]
        lightest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        stays = slot["home"].isNotNull() & (F.get(loads, slot["home"]) + size <= limit)
        shard = F.when(stays, slot["home"]).otherwise(lightest)
        return F.struct(
            F.transform(loads, lambda load, i: load + F.when(i == shard, size).otherwise(0)).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"))
    return step


def slot_map(rows: DataFrame, shards: int, slots: int = SLOTS, previous: DataFrame | None = None,
             slack: float = 0.01) -> DataFrame:
    """Which shard holds each virtual slot: virtual_slot, shard, rows, bytes, first_row.

    Slots are placed from the heaviest down.  With a ``previous`` map, a slot leaves
    its shard only where that would exceed the mean by more than ``slack``; with more
    shards than before, the new ones fill up from the overloaded ones.  ``first_row``
    is the number of rows in the shard's earlier slots.
    """
    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = rows.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sums = every.join(F.broadcast(sums), "virtual_slot", "left").fillna(0)
    if previous is None:
        sums = sums.withColumn("home", F.lit(None).cast("int"))
    else:
        homes = previous.select("virtual_slot", F.col("shard").alias("home"))
        sums = sums.join(F.broadcast(homes), "virtual_slot", "left")
    listed = sums.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "rows", "home")), asc=False).alias("slots"),
        (F.sum("bytes") / shards * (1 + slack)).alias("most"))
    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))
    placed = listed.select("slots", F.aggregate("slots", start, _place(F.col("most")),
                                                lambda state: state["shards"]).alias("shards"))
    flat = placed.select(F.inline(F.arrays_zip("slots", "shards"))).select(
        "slots.virtual_slot", F.col("shards").alias("shard"), "slots.rows", "slots.bytes")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    return flat.withColumn("first_row", F.coalesce(F.sum("rows").over(before), F.lit(0)))


def place_records(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Adds to each slotted record its ``shard`` and its ``position`` there, gapless from 0.

    Records are numbered within their virtual slot, so no task sorts a whole shard.
    """
    order = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")
    numbered = rows.withColumn("in_slot", F.row_number().over(order) - 1)
    found = F.broadcast(current.select("virtual_slot", "shard", "first_row"))
    return (numbered.join(found, "virtual_slot")
            .withColumn("position", F.col("first_row") + F.col("in_slot"))
            .drop("first_row", "in_slot"))


def shard_records(docs: DataFrame, key: str, text: str, shards: int, root: str,
                  slots: int = SLOTS) -> DataFrame:
    """Shard all records by the newest slot map under ``root``, edited for their sizes.

    Writes the records' sizes and slots (not their texts) and the next version of the
    map there, and returns key, size, text_crc32, virtual_slot, shard and position.
    An empty table gives an empty result and a map of empty slots.
    """
    spark = docs.sparkSession
    maps = VersionedStore(spark, f"{root}/slot_map")
    last = maps.latest()
    version = (last or 0) + 1
    at = f"{root}/records/v{version:06d}"
    slotted(docs, key, text, slots).write.mode("overwrite").parquet(at)
    rows = spark.read.parquet(at)
    previous = None if last is None else maps.read("slots", last)
    maps.publish(version, {"slots": slot_map(rows, shards, slots, previous)})
    return place_records(rows, maps.read("slots", version))
