"""Audits of documented rules that the stored data does not enforce.

Each returns the rows that break one rule: authors must be members with
Write, one audit row per deletion, one balance per user, two edges per
friendship, Level 2 servers admit verified users only, and logged money
flows should reconcile with the stored balances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.sources.tables import Tables, gift_price_expr

D20 = "decimal(20,2)"


def audit_posts(db: Tables) -> DataFrame:
    """Posts whose author is not a member of the server, or holds a role without Write."""
    posts = (db.distinct_posts()
             .filter(F.col("user_id").isNotNull() & F.col("server_id").isNotNull())
             .select("message_id", "user_id", "server_id"))
    members = db.memberships.select("user_id", "server_id", "role_id",
                                    F.lit(True).alias("is_member"))
    joined = posts.join(members, ["user_id", "server_id"], "left")
    reason = (F.when(F.col("is_member").isNull(), F.lit("not_member"))
              .when(~F.coalesce(F.col("role_id").isin(2, 3), F.lit(False)), F.lit("no_write")))
    return (joined.select("message_id", "user_id", "server_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


AUDIT_POSTS_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) message_id, user_id, server_id FROM posts
           WHERE user_id IS NOT NULL AND server_id IS NOT NULL)
SELECT p.message_id, p.user_id, p.server_id,
       CASE WHEN m.user_id IS NULL THEN 'not_member' ELSE 'no_write' END AS reason
FROM p LEFT JOIN memberships m ON m.user_id = p.user_id AND m.server_id = p.server_id
WHERE m.user_id IS NULL OR m.role_id IS NULL OR m.role_id NOT IN (2, 3)
"""


def audit_unverified_members(db: Tables) -> DataFrame:
    """Memberships of unverified users in Level 2 servers, judged now."""
    unverified = db.users.filter(F.col("verified") == F.lit(False)).select("user_id")
    level2 = db.servers.filter(F.col("security_level") == F.lit("Level 2")).select("server_id")
    return (db.memberships.join(unverified, "user_id", "left_semi")
            .join(level2, "server_id", "left_semi")
            .select("user_id", "server_id", "role_id"))


AUDIT_UNVERIFIED_MEMBERS_SQL = """
SELECT m.user_id, m.server_id, m.role_id FROM memberships m
WHERE m.user_id IN (SELECT user_id FROM users WHERE verified = false)
  AND m.server_id IN (SELECT server_id FROM servers WHERE security_level = 'Level 2')
"""


def audit_repeat_deletes(db: Tables) -> DataFrame:
    """Messages with more than one audit row."""
    return (db.audit_logs.filter(F.col("message_id").isNotNull())
            .groupBy("message_id").agg(F.count(F.lit(1)).alias("audit_rows"))
            .filter(F.col("audit_rows") > 1))


AUDIT_REPEAT_DELETES_SQL = """
SELECT message_id, count(*) AS audit_rows FROM audit_logs WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) > 1
"""


def audit_cross_server_deletes(db: Tables) -> DataFrame:
    """Accepted deletions whose named server is not the deleted post's server."""
    posts = db.distinct_posts().select("message_id", F.col("server_id").alias("post_server_id"))
    return (db.audit_logs.select("audit_id", "message_id",
                                 F.col("server_id").alias("audit_server_id"))
            .join(posts, "message_id")
            .filter(F.col("audit_server_id") != F.col("post_server_id"))
            .select("audit_id", "message_id", "audit_server_id", "post_server_id"))


AUDIT_CROSS_SERVER_DELETES_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) message_id, server_id FROM posts)
SELECT a.audit_id, a.message_id, a.server_id AS audit_server_id, p.server_id AS post_server_id
FROM audit_logs a JOIN p ON p.message_id = a.message_id
WHERE a.server_id <> p.server_id
"""


def audit_nonmember_deletes(db: Tables) -> DataFrame:
    """Accepted deletions by callers with no membership in the server they named."""
    members = db.memberships.select(F.col("user_id").alias("deleted_by_id"), "server_id")
    return (db.audit_logs.join(members, ["deleted_by_id", "server_id"], "left_anti")
            .select("audit_id", "message_id", "deleted_by_id", "server_id"))


AUDIT_NONMEMBER_DELETES_SQL = """
SELECT a.audit_id, a.message_id, a.deleted_by_id, a.server_id FROM audit_logs a
WHERE NOT EXISTS (SELECT 1 FROM memberships m
                  WHERE m.user_id = a.deleted_by_id AND m.server_id = a.server_id)
"""


def audit_duplicate_balances(db: Tables) -> DataFrame:
    """Users holding more than one balance row."""
    return (db.balances.filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("balance_rows"))
            .filter(F.col("balance_rows") > 1))


AUDIT_DUPLICATE_BALANCES_SQL = """
SELECT user_id, count(*) AS balance_rows FROM balances WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) > 1
"""


def audit_one_sided_friendships(db: Tables) -> DataFrame:
    """Friend edges (not self-loops) stored without their reverse edge."""
    edges = db.friendships.select("edge_id", "user_1_id", "user_2_id")
    reverse = edges.select(F.col("user_2_id").alias("user_1_id"),
                           F.col("user_1_id").alias("user_2_id"))
    return (edges.filter(F.col("user_1_id") != F.col("user_2_id"))
            .join(reverse, ["user_1_id", "user_2_id"], "left_anti")
            .select("edge_id", "user_1_id", "user_2_id"))


AUDIT_ONE_SIDED_FRIENDSHIPS_SQL = """
SELECT f.edge_id, f.user_1_id, f.user_2_id FROM friendships f
WHERE f.user_1_id <> f.user_2_id
  AND NOT EXISTS (SELECT 1 FROM friendships r
                  WHERE r.user_1_id = f.user_2_id AND r.user_2_id = f.user_1_id)
"""


def audit_destroyed_points(db: Tables) -> DataFrame:
    """Logged transfers whose receiver holds no balance (or is null): the points vanished."""
    holders = db.balances.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("receiver_id")).distinct()
    return (db.transfers.join(holders, "receiver_id", "left_anti")
            .select("transfer_id", "sender_id", "receiver_id", "amount_sent"))


AUDIT_DESTROYED_POINTS_SQL = """
SELECT t.transfer_id, t.sender_id, t.receiver_id, t.amount_sent FROM transfers t
WHERE t.receiver_id IS NULL
   OR t.receiver_id NOT IN (SELECT user_id FROM balances WHERE user_id IS NOT NULL)
"""


def reconcile_points(db: Tables) -> DataFrame:
    """Per balance holder: stored total against the flows in the transfer and gift logs.

    implied_opening = balance_total - received + sent + gift_spend.  Balance
    rows and every logged flow become tagged rows of one union, summed per
    user in a single grouped aggregate (map-side combined): no joins, and a
    hot sender costs one partial sum per task.
    """
    zero = F.lit(0).cast(D20)

    def part(df: DataFrame, user_col: str, **values) -> DataFrame:
        cols = {"holder": F.lit(0), "balance": zero, "received": zero, "sent": zero,
                "gift": zero}
        cols.update(values)
        return df.filter(F.col(user_col).isNotNull()).select(
            F.col(user_col).alias("user_id"),
            *[c.cast("int" if k == "holder" else D20).alias(k) for k, c in cols.items()])

    t = db.transfers
    gifts = db.gift_sends.withColumn("_price", gift_price_expr()).filter(
        F.col("_price").isNotNull())
    flows = (part(db.balances, "user_id", holder=F.lit(1), balance=F.col("balance"))
             .unionByName(part(t, "receiver_id", received=F.col("amount_sent")))
             .unionByName(part(t, "sender_id", sent=F.col("amount_sent")))
             .unionByName(part(gifts, "sender_id", gift=F.col("_price"))))
    out = (flows.groupBy("user_id").agg(
        F.max("holder").alias("holder"),
        F.sum("balance").cast(D20).alias("balance_total"),
        F.sum("received").cast(D20).alias("received"),
        F.sum("sent").cast(D20).alias("sent"),
        F.sum("gift").cast(D20).alias("gift_spend"))
        .filter(F.col("holder") == 1).drop("holder"))
    implied = (F.col("balance_total") - F.col("received") + F.col("sent")
               + F.col("gift_spend")).cast(D20)
    return out.withColumn("implied_opening", implied)


RECONCILE_POINTS_SQL = """
WITH h AS (SELECT user_id, CAST(sum(balance) AS DECIMAL(20,2)) AS balance_total FROM balances
           WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, sum(amount_sent) AS v FROM transfers GROUP BY 1),
s AS (SELECT sender_id AS user_id, sum(amount_sent) AS v FROM transfers GROUP BY 1),
g AS (SELECT sender_id AS user_id,
             sum(CASE gift_type WHEN 'earplugs' THEN 30 WHEN 'headphones' THEN 150
                 WHEN 'dim lights' THEN 30 WHEN 'fidget spinners' THEN 50
                 WHEN 'weighted blanket' THEN 250 WHEN 'fragrance' THEN 300 END) AS v
      FROM gift_sends GROUP BY 1)
SELECT h.user_id, h.balance_total,
       CAST(coalesce(r.v, 0) AS DECIMAL(20,2)) AS received,
       CAST(coalesce(s.v, 0) AS DECIMAL(20,2)) AS sent,
       CAST(coalesce(g.v, 0) AS DECIMAL(20,2)) AS gift_spend,
       CAST(h.balance_total - coalesce(r.v, 0) + coalesce(s.v, 0) + coalesce(g.v, 0)
            AS DECIMAL(20,2)) AS implied_opening
FROM h LEFT JOIN r USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN g USING (user_id)
"""
