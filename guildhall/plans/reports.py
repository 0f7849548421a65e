"""Member, friend, feed, moderation and money reports.

Each report is an inner-join read over the stored tables.  With its key
argument omitted a report returns every key's rows plus the key column,
which is the form that matters at scale; with the argument given it is the
per-key lookup (the filter is pushed to the Parquet scan).  Reports keep
repeated rows and have no defined order.

Dimension joins are written as plain equi-joins.  Adaptive execution turns
them into broadcast joins when the runtime size of the dimension side is
under the broadcast threshold and keeps sort-merge joins otherwise; only the
seeded role and gift lookups (fixed size) carry an explicit broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.model import GIFT_LABELS, ROLE_IDS
from guildhall.sources.tables import Tables, gift_price_expr, role_name_expr


def _names(db: Tables, id_col: str, name_col: str) -> DataFrame:
    return db.users.select(F.col("user_id").alias(id_col), F.col("username").alias(name_col))


def _known_role(df: DataFrame) -> DataFrame:
    return df.filter(F.col("role_id").isin(ROLE_IDS))


def server_members(db: Tables, server_id: int | None = None) -> DataFrame:
    """Members of every server (or one) with username and role; muted included.

    Memberships with a null or unknown role, or an unknown user, are absent.
    """
    m = _known_role(db.memberships)
    if server_id is not None:
        m = m.filter(F.col("server_id") == F.lit(server_id))
    return (m.join(db.users.select("user_id", "username"), "user_id")
            .select("server_id", "user_id", "username", role_name_expr().alias("has_role")))


SERVER_MEMBERS_SQL = """
SELECT m.server_id, m.user_id, u.username,
       CASE m.role_id WHEN 1 THEN 'Muted' WHEN 2 THEN 'Member' WHEN 3 THEN 'Admin' END AS has_role
FROM memberships m JOIN users u ON u.user_id = m.user_id
WHERE m.role_id IN (1, 2, 3)
"""


def user_friends(db: Tables, user_id: int | None = None) -> DataFrame:
    """Usernames at the far end of each user's outgoing friend edges."""
    f = db.friendships.select("user_1_id", "user_2_id")
    if user_id is not None:
        f = f.filter(F.col("user_1_id") == F.lit(user_id))
    return (f.join(_names(db, "user_2_id", "friends_name"), "user_2_id")
            .select(F.col("user_1_id").alias("user_id"), "friends_name"))


USER_FRIENDS_SQL = """
SELECT f.user_1_id AS user_id, u.username AS friends_name
FROM friendships f JOIN users u ON u.user_id = f.user_2_id
"""


def user_servers(db: Tables, user_id: int | None = None) -> DataFrame:
    """Servers each user belongs to, by display name, with role and permissions."""
    m = _known_role(db.memberships)
    if user_id is not None:
        m = m.filter(F.col("user_id") == F.lit(user_id))
    servers = db.servers.select("server_id", F.col("display_name").alias("servers_name"))
    roles = db.roles().select("role_id", F.col("role_name").alias("role_in_server"),
                              "permissions")
    return (m.join(db.users.select("user_id"), "user_id")
            .join(servers, "server_id")
            .join(roles, "role_id")
            .select("user_id", "servers_name", "role_in_server", "permissions"))


USER_SERVERS_SQL = """
SELECT m.user_id, s.display_name AS servers_name,
       CASE m.role_id WHEN 1 THEN 'Muted' WHEN 2 THEN 'Member' WHEN 3 THEN 'Admin' END
         AS role_in_server,
       CASE m.role_id WHEN 1 THEN ['Read']
                      WHEN 2 THEN ['Read', 'Write', 'Delete']
                      WHEN 3 THEN ['Read', 'Write', 'Delete', 'Ban_Users', 'Update_Server_Settings']
       END AS permissions
FROM memberships m
JOIN users u ON u.user_id = m.user_id
JOIN servers s ON s.server_id = m.server_id
WHERE m.role_id IN (1, 2, 3)
"""


def moderation_log(db: Tables, server_id: int | None = None) -> DataFrame:
    """Deleted posts with victim and deleter names, filed under the post's own server."""
    audited = db.audit_logs.select("message_id").distinct()
    posts = (db.posts.filter(F.col("server_id").isNotNull()).join(audited, "message_id", "left_semi")
             .dropDuplicates(["message_id"]).select("message_id", F.col("server_id").alias("post_server_id"),
                     F.col("message").alias("message_deleted")))
    if server_id is not None:
        posts = posts.filter(F.col("post_server_id") == F.lit(server_id))
    audit = db.audit_logs.select("message_id", "deleted_of_id", "deleted_by_id")
    return (audit.join(posts, "message_id")
            .join(_names(db, "deleted_by_id", "deleter"), "deleted_by_id")
            .join(_names(db, "deleted_of_id", "victim"), "deleted_of_id")
            .select(F.col("post_server_id").alias("server_id"), "victim", "deleter",
                    "message_deleted"))


MODERATION_LOG_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) message_id, server_id, message FROM posts)
SELECT p.server_id, v.username AS victim, d.username AS deleter, p.message AS message_deleted
FROM audit_logs a
JOIN p ON p.message_id = a.message_id
JOIN users d ON d.user_id = a.deleted_by_id
JOIN users v ON v.user_id = a.deleted_of_id
WHERE p.server_id IS NOT NULL
"""


def points_log(db: Tables) -> DataFrame:
    """The transfer log with sender and receiver usernames."""
    return (db.transfers.select("sender_id", "receiver_id", "amount_sent")
            .join(_names(db, "sender_id", "sender"), "sender_id")
            .join(_names(db, "receiver_id", "receiver"), "receiver_id")
            .select("sender", "receiver", "amount_sent"))


POINTS_LOG_SQL = """
SELECT s.username AS sender, r.username AS receiver, t.amount_sent
FROM transfers t JOIN users s ON s.user_id = t.sender_id JOIN users r ON r.user_id = t.receiver_id
"""


def gift_log(db: Tables) -> DataFrame:
    """The gift log with sender and receiver usernames; labels copied as stored."""
    return (db.gift_sends.select("sender_id", "receiver_id", "gift_type")
            .join(_names(db, "sender_id", "sender"), "sender_id")
            .join(_names(db, "receiver_id", "receiver"), "receiver_id")
            .select("sender", "receiver", "gift_type"))


GIFT_LOG_SQL = """
SELECT s.username AS sender, r.username AS receiver, g.gift_type
FROM gift_sends g JOIN users s ON s.user_id = g.sender_id JOIN users r ON r.user_id = g.receiver_id
"""


def user_balances(db: Tables) -> DataFrame:
    """Each balance row with its owner's username (one row per balance row)."""
    return (db.balances.select("user_id", "balance")
            .join(db.users.select("user_id", "username"), "user_id")
            .select("username", "balance"))


USER_BALANCES_SQL = """
SELECT u.username, b.balance FROM balances b JOIN users u ON u.user_id = b.user_id
"""


def balance_search(db: Tables, above: Decimal | float | str = Decimal("3000.00")) -> DataFrame:
    """Balance rows strictly above a threshold, with the owner's username.

    The range filter is applied to the balances scan, so Parquet row-group
    statistics can skip data (more so after ``cluster_tables``).
    """
    threshold = F.lit(Decimal(str(above))).cast("decimal(10,2)")
    return (db.balances.select("user_id", "balance").filter(F.col("balance") > threshold)
            .join(db.users.select("user_id", "username"), "user_id")
            .select("username", "balance"))


BALANCE_SEARCH_SQL = """
SELECT u.username, b.balance FROM balances b JOIN users u ON u.user_id = b.user_id
WHERE b.balance > 3000.00
"""


def visible_messages(db: Tables) -> DataFrame:
    """The feed: posts not deleted (null counts as not deleted), with author and server names."""
    posts = (db.posts.filter(~F.coalesce(F.col("is_deleted"), F.lit(False)))
             .filter("user_id IS NOT NULL AND server_id IS NOT NULL").dropDuplicates(["message_id"])
             .select("user_id", "server_id", "message", "attachment", "sent_at"))
    return (posts.join(db.users.select("user_id", "username"), "user_id")
            .join(db.servers.select("server_id", "server_name"), "server_id")
            .select("user_id", "username", "server_name", "message", "attachment", "sent_at"))


VISIBLE_MESSAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) * FROM posts)
SELECT p.user_id, u.username, s.server_name, p.message, p.attachment, p.sent_at
FROM p JOIN users u ON u.user_id = p.user_id JOIN servers s ON s.server_id = p.server_id
WHERE NOT coalesce(p.is_deleted, false)
"""


def sent_gifts(db: Tables, user_id: int | None = None) -> DataFrame:
    """Gifts each sender sent, with the receiver's name and the current catalogue price.

    The sender's name is a left lookup (null for an unknown sender); the
    receiver must be a known account and the label must be in the catalogue.
    """
    g = db.gift_sends.filter(F.col("sender_id").isNotNull()
                             & F.col("gift_type").isin(GIFT_LABELS))
    if user_id is not None:
        g = g.filter(F.col("sender_id") == F.lit(user_id))
    return (g.join(_names(db, "receiver_id", "receiver_name"), "receiver_id")
            .join(_names(db, "sender_id", "sender_name"), "sender_id", "left")
            .select(F.col("sender_id").alias("user_id"), "sender_name", "receiver_name",
                    "gift_type", gift_price_expr().alias("gift_price")))


SENT_GIFTS_SQL = """
SELECT g.sender_id AS user_id, s.username AS sender_name, r.username AS receiver_name,
       g.gift_type,
       CAST(CASE g.gift_type WHEN 'earplugs' THEN 30 WHEN 'headphones' THEN 150
            WHEN 'dim lights' THEN 30 WHEN 'fidget spinners' THEN 50
            WHEN 'weighted blanket' THEN 250 WHEN 'fragrance' THEN 300 END AS DECIMAL(7,2))
         AS gift_price
FROM gift_sends g
JOIN users r ON r.user_id = g.receiver_id
LEFT JOIN users s ON s.user_id = g.sender_id
WHERE g.sender_id IS NOT NULL
  AND g.gift_type IN ('earplugs', 'headphones', 'dim lights', 'fidget spinners',
                      'weighted blanket', 'fragrance')
"""


def sent_points(db: Tables, user_id: int | None = None) -> DataFrame:
    """Points each sender sent, with the receiver's name (sender name may be null)."""
    t = db.transfers.filter(F.col("sender_id").isNotNull())
    if user_id is not None:
        t = t.filter(F.col("sender_id") == F.lit(user_id))
    return (t.join(_names(db, "receiver_id", "receiver_name"), "receiver_id")
            .join(_names(db, "sender_id", "sender_name"), "sender_id", "left")
            .select(F.col("sender_id").alias("user_id"), "sender_name", "receiver_name",
                    "amount_sent"))


SENT_POINTS_SQL = """
SELECT t.sender_id AS user_id, s.username AS sender_name, r.username AS receiver_name,
       t.amount_sent
FROM transfers t
JOIN users r ON r.user_id = t.receiver_id
LEFT JOIN users s ON s.user_id = t.sender_id
WHERE t.sender_id IS NOT NULL
"""


def username_lookup(db: Tables, names: DataFrame | None = None) -> DataFrame:
    """Accounts and their verification flag by exact username.

    With ``names`` (a DataFrame with a ``username`` column) only those names
    are looked up, through a semi-join; otherwise every named account is listed.
    """
    u = db.users.filter(F.col("username").isNotNull()).select("username", "user_id", "verified")
    if names is not None:
        u = u.join(names.select("username").distinct(), "username", "left_semi")
    return u


USERNAME_LOOKUP_SQL = """
SELECT username, user_id, verified FROM users WHERE username IS NOT NULL
"""


def server_level_lookup(db: Tables, names: DataFrame | None = None) -> DataFrame:
    """Servers and their security level (as stored) by exact server name."""
    s = (db.servers.filter(F.col("server_name").isNotNull())
         .select("server_name", "server_id", "security_level"))
    if names is not None:
        s = s.join(names.select("server_name").distinct(), "server_name", "left_semi")
    return s


SERVER_LEVEL_LOOKUP_SQL = """
SELECT server_name, server_id, security_level FROM servers WHERE server_name IS NOT NULL
"""


def resolve_names(db: Tables) -> DataFrame:
    """Ids for usernames and server names; a name held by several rows is ambiguous.

    One aggregation per entity (map-side combined), so a name repeated on
    many rows costs no more than a count.
    """
    def resolve(df: DataFrame, entity: str, name_col: str, id_col: str) -> DataFrame:
        agg = (df.filter(F.col(name_col).isNotNull())
               .groupBy(F.col(name_col).alias("name"))
               .agg(F.count(F.lit(1)).alias("holders"), F.min(id_col).alias("any_id")))
        return agg.select(
            F.lit(entity).alias("entity"), "name",
            F.when(F.col("holders") == 1, F.col("any_id")).alias("id"),
            "holders",
            F.when(F.col("holders") == 1, F.lit("ok")).otherwise(F.lit("ambiguous"))
            .alias("outcome"))

    return (resolve(db.users, "user", "username", "user_id")
            .unionByName(resolve(db.servers, "server", "server_name", "server_id")))


RESOLVE_NAMES_SQL = """
SELECT 'user' AS entity, username AS name,
       CASE WHEN count(*) = 1 THEN min(user_id) END AS id, count(*) AS holders,
       CASE WHEN count(*) = 1 THEN 'ok' ELSE 'ambiguous' END AS outcome
FROM users WHERE username IS NOT NULL GROUP BY username
UNION ALL
SELECT 'server', server_name, CASE WHEN count(*) = 1 THEN min(server_id) END, count(*),
       CASE WHEN count(*) = 1 THEN 'ok' ELSE 'ambiguous' END
FROM servers WHERE server_name IS NOT NULL GROUP BY server_name
"""
