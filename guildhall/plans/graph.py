"""Friendship-graph analytics: shared friends and connected groups.

Two distinct users are friends when an edge joins them in either
direction; self-loops, repeats and direction do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guildhall.session import checkpoint_root
from guildhall.sources.tables import Tables


def friend_pairs(db: Tables) -> DataFrame:
    """Undirected friend pairs (user_a < user_b), one row each."""
    f = db.friendships.filter(F.col("user_1_id") != F.col("user_2_id"))
    return f.select(F.least("user_1_id", "user_2_id").alias("user_a"),
                    F.greatest("user_1_id", "user_2_id").alias("user_b")).distinct()


def mutual_friends(db: Tables) -> DataFrame:
    """For every pair of friends, the number of other users who are friends with both.

    The shared-friend count of an edge is the number of triangles through
    it.  Triangles are listed once each by degree ordering: every edge is
    oriented from its lower-ranked end (rank = degree, then id) to the
    higher one, and only pairs of *out*-neighbours are formed.  A vertex's
    out-degree is at most sqrt(2m), so a hot user with millions of friends
    forms few pairs, and no group ever emits all pairs of its members.
    """
    checkpoint_root(db.spark)
    pairs = friend_pairs(db).checkpoint()
    ends = pairs.select(F.col("user_a").alias("v")).unionAll(
        pairs.select(F.col("user_b").alias("v")))
    degree = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da = degree.select(F.col("v").alias("user_a"), F.col("d").alias("da"))
    db_ = degree.select(F.col("v").alias("user_b"), F.col("d").alias("db"))
    ranked = pairs.join(da, "user_a").join(db_, "user_b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db"))
                                             & (F.col("user_a") < F.col("user_b")))
    out = ranked.select(F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("x"),
                        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("y"))
    out = out.checkpoint()
    wedges = (out.alias("l").join(out.alias("r"), "x")
              .filter(F.col("l.y") < F.col("r.y"))
              .select("x", F.col("l.y").alias("y"), F.col("r.y").alias("z")))
    closed = wedges.join(pairs.select(F.col("user_a").alias("y"), F.col("user_b").alias("z")),
                         ["y", "z"], "left_semi")
    tri_edges = closed.select(F.explode(F.array(
        F.struct(F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b")),
        F.struct(F.least("x", "z").alias("user_a"), F.greatest("x", "z").alias("user_b")),
        F.struct(F.col("y").alias("user_a"), F.col("z").alias("user_b")))).alias("e"))
    counts = tri_edges.groupBy("e.user_a", "e.user_b").agg(F.count(F.lit(1)).alias("mutual"))
    return (pairs.join(counts, ["user_a", "user_b"], "left")
            .select("user_a", "user_b",
                    F.coalesce("mutual", F.lit(0)).cast("long").alias("mutual")))


MUTUAL_FRIENDS_SQL = """
WITH p AS (SELECT DISTINCT least(user_1_id, user_2_id) AS a, greatest(user_1_id, user_2_id) AS b
           FROM friendships WHERE user_1_id <> user_2_id),
adj AS (SELECT a AS u, b AS v FROM p UNION ALL SELECT b, a FROM p)
SELECT p.a AS user_a, p.b AS user_b,
  (SELECT count(*) FROM adj x JOIN adj y ON x.v = y.v WHERE x.u = p.a AND y.u = p.b) AS mutual
FROM p
"""


def server_suggestions(db: Tables, top: int = 10) -> DataFrame:
    """For each user, the servers they could join that most of their friends are in.

    The join has one row for each friend of a user and server of that friend.  Counts are combined
    before they are shuffled, and a very popular friend's share of the join is split by adaptive execution.
    Each task sorts out all but the first ``top`` of a user before ranks are given.
    """
    pairs = friend_pairs(db)
    friends = pairs.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("friend")).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend")))
    members = db.memberships.select("user_id", "server_id").distinct()
    places = members.select(F.col("user_id").alias("friend"), "server_id")
    users = db.users.select("user_id", F.coalesce("verified", F.lit(True)).alias("verified"))
    servers = db.servers.select(
        "server_id", F.coalesce(F.col("security_level") == "Level 2", F.lit(False)).alias("guarded"))
    counted = (friends.join(users.select("user_id"), "user_id", "left_semi").join(places, "friend")
               .groupBy("user_id", "server_id").agg(F.count(F.lit(1)).alias("friends")))
    open_to = (counted.join(members, ["user_id", "server_id"], "left_anti").join(users, "user_id")
               .join(servers, "server_id").filter(F.col("verified") | ~F.col("guarded")))
    order = Window.partitionBy("user_id").orderBy(F.desc("friends"), "server_id")
    return (open_to.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("user_id", "rank", "server_id", "friends"))


SERVER_SUGGESTIONS_SQL = """
WITH f AS (SELECT user_1_id AS u, user_2_id AS v FROM friendships WHERE user_1_id <> user_2_id
           UNION SELECT user_2_id, user_1_id FROM friendships WHERE user_1_id <> user_2_id),
c AS (SELECT f.u AS user_id, m.server_id, count(DISTINCT f.v) AS friends
      FROM f JOIN memberships m ON m.user_id = f.v GROUP BY 1, 2),
r AS (SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY friends DESC, c.server_id) AS rank
      FROM c JOIN users USING (user_id) JOIN servers USING (server_id)
      WHERE NOT coalesce(NOT verified AND security_level = 'Level 2', false)
        AND NOT EXISTS (SELECT 1 FROM memberships m WHERE m.user_id = c.user_id AND m.server_id = c.server_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, server_id, friends FROM r WHERE rank <= 10
"""


def friend_components(db: Tables) -> DataFrame:
    """Connected groups: each user with the smallest user_id of their component.

    Min-label propagation with pointer jumping: each round a vertex takes
    the smallest label among itself and its neighbours, then the label of
    its label.  Both steps are joins plus grouped ``min`` (map-side
    combined), so a hot vertex costs one partial aggregate per task.  Each
    round's labels are checkpointed to cut the lineage; labels only
    ever fall, so the loop ends, and does so when none has changed.
    """
    checkpoint_root(db.spark)
    f = db.friendships
    vertices = (f.select(F.col("user_1_id").alias("v"))
                .union(f.select(F.col("user_2_id").alias("v"))).distinct())
    pairs = friend_pairs(db)
    edges = (pairs.select(F.col("user_a").alias("v"), F.col("user_b").alias("u"))
             .union(pairs.select(F.col("user_b").alias("v"), F.col("user_a").alias("u")))
             ).checkpoint()
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    while True:
        from_neighbours = (edges.join(labels.withColumnRenamed("v", "u"), "u")
                           .groupBy("v").agg(F.min("label").alias("n_label")))
        stepped = (labels.join(from_neighbours, "v", "left")
                   .select("v", F.least("label", F.coalesce("n_label", "label")).alias("label")))
        jumped = (stepped.join(stepped.select(F.col("v").alias("label"),
                                              F.col("label").alias("jump")), "label", "left")
                  .select("v", F.least("label", F.coalesce("jump", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("user_id"),
                                 F.col("label").alias("component_id"))


FRIEND_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_1_id AS v, user_2_id AS u FROM friendships WHERE user_1_id <> user_2_id
  UNION SELECT user_2_id, user_1_id FROM friendships WHERE user_1_id <> user_2_id),
verts AS (SELECT user_1_id AS v FROM friendships UNION SELECT user_2_id FROM friendships),
reach(v, r) AS (SELECT v, v FROM verts UNION SELECT reach.v, e.u FROM reach JOIN e ON e.v = reach.r)
SELECT v AS user_id, min(r) AS component_id FROM reach GROUP BY v
"""
