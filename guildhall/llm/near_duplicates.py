"""Groups of near-duplicate documents by bottom-k sketches of their word shingles.

One hash function turns a document into a set of numbers; its sketch keeps the k
smallest.  The steps, each a Spark job over tables of numbers:

1. Documents with equal sets form one class, which counts once from then on.
2. Inverted lists of retained values say which classes overlap.  Similar sketches share
   many values, so each class is listed under its rarest ones only; passages that
   many documents quote are never among them unless a document is made of them.
3. In each list, the class with the smallest share of shingles of its own is compared with
   all others.  It stands nearest to the middle of a group of copies, so nearly all links
   go through it, and a large group takes as many comparisons as it has members.
4. Classes that are not similar to their center are compared with those that differ from it
   in the same way, and with those that are as far from it.  No other link is possible.
5. The union of two sketches estimates a pair's similarity; full sets then decide it.
6. Connected classes form one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guildhall.llm.columns import arrow_column
from guildhall.llm.words import WordHasher, mix, shingles, slices

#: Values that a sketch retains.
RETAINED = 32
#: Standard deviations by which sketches may understate a similarity.
MARGIN = 5.6
#: Similarity from which a class counts as near to its list's center.
NEAR = 0.5


def _sets(texts: pa.Array, hasher: WordHasher, n: int):
    """Sorted distinct shingle hashes of each row, as positive 64-bit integers."""
    for part in slices(texts):
        values, ends = shingles(*hasher(part), n)
        values = (values >> np.uint64(1)).view(np.int64)
        for start, stop in zip(ends[:-1], ends[1:]):
            yield np.unique(values[start:stop])


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def _digest(values: np.ndarray) -> int:
    """One number for a whole set."""
    with np.errstate(over="ignore"):
        return int(mix(values.view(np.uint64)).sum().astype(np.int64))


def sketch(text: Column, n: int, retained: int = RETAINED) -> Column:
    """Struct of n_shingles, set_id (equal for equal sets) and the retained values."""

    def make():
        hasher = WordHasher()

        def run(texts: pa.Array) -> pa.Array:
            sizes, ids, kept = [], [], []
            for values in _sets(texts, hasher, n):
                sizes.append(len(values))
                ids.append(_digest(values))
                kept.append(values[:retained].copy())
            return pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(kept)],
                ["n_shingles", "set_id", "retained"])
        return run

    return arrow_column(make, "n_shingles long, set_id long, retained array<long>")(text)


def shingle_set(text: Column, n: int) -> Column:
    """Struct of set_id and all distinct shingles of a text."""

    def make():
        hasher = WordHasher()

        def run(texts: pa.Array) -> pa.Array:
            rows = list(_sets(texts, hasher, n))
            return pa.StructArray.from_arrays(
                [pa.array(map(_digest, rows), pa.int64()), _lists(rows)], ["set_id", "shingles"])
        return run

    return arrow_column(make, "set_id long, shingles array<long>")(text)


def least_overlap(similarity: float, retained: int = RETAINED) -> int:
    """Values that the sketches of two similar sets share, but for one pair in millions."""
    spread = math.sqrt(retained * similarity * (1 - similarity))
    return max(1, math.floor(retained * similarity - MARGIN * spread))


def inverted_lists(classes: DataFrame, similarity: float, retained: int = RETAINED) -> DataFrame:
    """(value, set_id) for the rarest retained values of each class, where others have them too.

    Two sketches that share m values have one among the ``size - m + 1`` rarest of each.
    """
    values = classes.select("set_id", F.explode("retained").alias("value"))
    shared = values.groupBy("value").count().filter("count > 1")
    size = F.size("retained")
    # A set so small that a similar one fits a sketch as well has an exact bound.
    overlap = F.when(F.col("n_shingles") <= int(similarity * retained),
                     F.ceil(F.col("n_shingles") * F.lit(similarity) - 1e-9)).otherwise(
                         least_overlap(similarity, retained))
    listed = (values.join(shared, "value").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared")))
    room = classes.select("set_id", (size - overlap + 1).cast("int").alias("rarest"), size.alias("size"))
    # Values that no other sketch has are the rarest of all and take their part of the room.
    left = F.greatest(F.lit(0), F.col("rarest") - F.col("size") + F.size("shared"))
    return (listed.join(room, "set_id")
            .select("set_id", F.explode(F.slice("shared", F.lit(1), left)).alias("entry"))
            .select("entry.value", "set_id"))


def _similar(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def _estimate(a: Column, b: Column, retained: int) -> Column:
    """Similarity as the share of common values among the smallest of the union."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, retained)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def verified(pairs: DataFrame, sets: DataFrame, percent: int, retained: int = RETAINED) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    share = percent / 100
    least = share - MARGIN * math.sqrt(share * (1 - share) / retained)
    kept = sets.select("set_id", F.slice("shingles", 1, retained).alias("retained"))
    full = sets.select("set_id", "shingles")
    for table, name, test in ((kept, "retained", lambda a, b: _estimate(a, b, retained) >= least),
                              (full, "shingles", lambda a, b: _similar(a, b, percent))):
        left = table.select(F.col("set_id").alias("a"), F.col(name).alias("_a"))
        right = table.select(F.col("set_id").alias("b"), F.col(name).alias("_b"))
        pairs = pairs.join(left, "a").join(right, "b").filter(test(F.col("_a"), F.col("_b"))).select("a", "b")
    return pairs


def with_own_shingles(sets: DataFrame) -> DataFrame:
    """Adds ``size`` and ``own``: the shingles that no other listed class has."""
    own = (sets.select("set_id", F.explode("shingles").alias("value")).groupBy("value")
           .agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).filter("n = 1")
           .groupBy("set_id").agg(F.count("*").alias("own")))
    return (sets.select("set_id", F.size("shingles").alias("size")).join(own, "set_id", "left")
            .fillna(0, ["own"]))


def central_pairs(lists: DataFrame) -> DataFrame:
    """(value, center, set_id): each list's most central class with every other one."""
    first = lists.groupBy("value").agg(F.min("place").alias("center"), F.count("*").alias("n")).filter("n > 1")
    return (lists.join(first, "value").filter(F.col("place") != F.col("center"))
            .select("value", F.col("center.set_id").alias("center"), "set_id"))


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similarity of pairs (center, set_id), and for near ones where their sets differ."""
    left = sets.select(F.col("set_id").alias("center"), F.col("shingles").alias("_a"))
    right = sets.select("set_id", F.col("shingles").alias("_b"))
    a, b = F.col("_a"), F.col("_b")
    both = F.size(F.array_intersect(a, b))
    share = both / (F.size(a) + F.size(b) - both)
    apart = F.concat(F.array_except(a, b), F.array_except(b, a))
    return (pairs.join(left, "center").join(right, "set_id")
            .select("center", "set_id", F.size(b).alias("total"), share.alias("share"),
                    _similar(a, b, percent).alias("similar"),
                    F.when(share >= NEAR, apart).alias("apart")))


def pairs_around_centers(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs near one center that could be similar though one of them isn't similar to it.

    Let x and y differ from their center in sx and sy shingles.  If x is not similar to the
    center but to y, then x and y share more than ``(1 - r) / 2`` of y's differences, where
    r is ``(1 - s) / (1 + s)`` for a least similarity s.  So they share one of the rarest
    ``(1 + r) / 2`` of them, and edits that few others have are all that is looked up.

    The two sets differ in ``sx + sy - 2 * common`` shingles, which may be r of both sizes at
    most.  With differences in one order, from rare to frequent, the first common one leaves
    room for only so many more; pairs without enough room are not made.
    """
    ratio = (100 - percent) / (100 + percent)
    each = stars.filter(F.col("share") >= NEAR).select(
        "center", "set_id", "similar", "total", F.size("apart").alias("size"), F.explode("apart").alias("value"))
    counts = each.groupBy("center", "value").count().filter("count > 1")
    shared = each.join(counts, ["center", "value"])
    order = Window.partitionBy("center", "set_id").orderBy("count", "value")
    alone = F.col("size") - F.count("*").over(Window.partitionBy("center", "set_id"))
    ranked = (shared.withColumn("rank", F.row_number().over(order) + alone)
              .withColumn("room", F.col("size") - F.col("rank") + 1)
              # Half of this, summed over both sets, is the least number of common differences.
              .withColumn("excess", F.col("size") - F.lit(ratio) * F.col("total")))
    x = ranked.filter(~F.col("similar")).alias("x")
    y = ranked.filter(F.col("rank") <= F.col("size") * (1 + ratio) / 2 + 1).alias("y")
    enough = 2 * F.least("x.room", "y.room") >= F.col("x.excess") + F.col("y.excess") - 1e-6
    return (x.join(y, (F.col("x.center") == F.col("y.center")) & (F.col("x.value") == F.col("y.value"))
                   & (F.col("x.set_id") != F.col("y.set_id")) & enough)
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
            .distinct())


def pairs_far_from_centers(members: DataFrame, stars: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Listed pairs of similar size that both differ a lot from their list's center.

    Similarity distance is a metric, so what is similar to a far class is not near itself.
    Similar classes a and b have few shingles that no other class has: at most
    ``(1 - s) / s`` of those that they share.
    """
    slack = (100 - percent) / percent + 1e-9
    far = stars.filter(F.col("share") < NEAR + 1 - percent / 100).select("center", "set_id")
    shared = sizes.withColumn("others", F.col("size") - F.col("own")).filter(F.col("own") <= slack * F.col("others"))
    left = members.join(far, ["center", "set_id"]).join(shared, "set_id").select(
        "value", "set_id", "size", "own", "others")
    a, b = left.alias("a"), left.alias("b")
    return (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.col("a.own") + F.col("b.own") <= slack * F.least("a.others", "b.others"))
                   & (100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of an edge table (a, b); root is the group's least node.

    Every round links each node's neighbours to the least of them, first the larger and
    then the smaller ones, until the edges are stars around the roots.  Rounds grow
    with the logarithm of a group's size.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.union(low.select("a", F.col("low").alias("b")))
        edges = small.filter("a <> b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def group_duplicates(docs: DataFrame, key: str, text: str, at: str, words: int = 5,
                     percent: int = 80) -> DataFrame:
    """Near-duplicate group of every document: key, n_shingles and component_id.

    Documents are linked when their sets of ``words``-word shingles are at least
    ``percent`` per cent similar.  ``component_id`` is the least key that links reach.
    Texts without words are linked with nothing, and so are rows without a key.  A table's
    repeated rows fall in one group.  Intermediate tables go to the folder ``at``.
    """
    spark = docs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    rows = stored(docs.select(F.col(key).alias("key"), sketch(F.col(text), words).alias("_")).select("key", "_.*"),
                  "sketches")
    known = rows.filter("n_shingles > 0 AND key IS NOT NULL")
    first = known.groupBy("set_id").agg(F.min("key").alias("first_key"))
    classes = known.join(first, "set_id").filter("key = first_key").dropDuplicates(["set_id"])
    lists = stored(inverted_lists(classes, percent / 100), "lists")
    listed = first.join(lists.select("set_id").distinct(), "set_id")
    wanted = docs.join(listed.select(F.col("first_key").alias(key)).distinct(), key, "left_semi")
    sets = stored(wanted.select(shingle_set(F.col(text), words).alias("_")).select("_.*")
                  .dropDuplicates(["set_id"]), "sets")

    sized = stored(with_own_shingles(sets), "sizes")
    place = F.struct((F.col("own") / F.col("size")).alias("share"), "set_id")
    members = stored(central_pairs(lists.join(sized, "set_id").withColumn("place", place)), "members")
    stars = stored(compared(members.select("center", "set_id").distinct(), sets, percent), "stars")
    more = pairs_around_centers(stars, percent).union(pairs_far_from_centers(members, stars, sized, percent))
    links = stars.filter("similar").select(F.col("center").alias("a"), F.col("set_id").alias("b")).union(
        verified(more.distinct(), sets, percent))

    roots = components(links).join(first.select(F.col("set_id").alias("node"), "first_key"), "node")
    least = roots.groupBy("root").agg(F.min("first_key").alias("least_key"))
    linked = roots.join(least, "root").select(F.col("node").alias("set_id"), "least_key")
    group = F.when((F.col("n_shingles") > 0) & F.col("key").isNotNull(), F.coalesce("least_key", "first_key"))
    return (rows.join(first, "set_id", "left").join(linked, "set_id", "left")
            .select("key", "n_shingles", F.coalesce(group, "key").alias("component_id")))


def drop_duplicates(docs: DataFrame, key: str, text: str, at: str, words: int = 5,
                    percent: int = 80) -> DataFrame:
    """The documents with all their columns, but only the first one of each group.

    Rows that repeat a key are copies of one document, of which one stays.  Rows without a
    key stay.
    """
    grouped = group_duplicates(docs, key, text, at, words, percent)
    grouped.write.mode("overwrite").parquet(f"{at}/groups")
    grouped = docs.sparkSession.read.parquet(f"{at}/groups")
    first = grouped.filter("key = component_id").select(F.col("key").alias(key)).distinct()
    # The join leaves the rows of a key together, so dropping its copies moves no text again.
    once = docs.join(first, key, "left_semi").dropDuplicates([key])
    return once.unionByName(docs.filter(F.col(key).isNull()))
