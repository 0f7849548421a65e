"""Load of a whole raw community: ten tables, so that every stored reference points at a stored row.

Tables are decided in the order of their references.  Accounts and servers come first, then
what refers to them, and deletions last, as they refer to posts.  Each step checks
references against the rows that this load accepted, so a rejected account also rejects its posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.functions.rules import first_failure
from guildhall.model import DEFAULT_ROLE_ID, GIFT_LABELS, REFERENCES, ROLE_IDS
from guildhall.plans import ingest
from guildhall.plans.commands import admission_gate
from guildhall.sources.tables import Tables

#: Groups of tables that can be decided together, once those before them are stored.
ORDER = (("users", "servers"),
         ("memberships", "posts", "direct_messages", "friendships", "balances", "transfers", "gift_sends"),
         ("audit_logs",))


#: Seeded lookups that references can point to; they are checked by their labels.
LOOKUPS = ("roles", "gift_catalogue")


def _checked(rows: DataFrame, table: str, db: Tables) -> tuple[DataFrame, Column]:
    """Rows with a mark for each reference to a stored row, and whether one of them points at nothing."""
    dangling = F.lit(False)
    to_rows = [r for r in REFERENCES if r[0] == table and r[2] not in LOOKUPS]
    for number, (_, column, target, key) in enumerate(to_rows):
        flag = f"_known{number}"
        parent = db.table(target).select(F.col(key).alias(column), F.lit(True).alias(flag))
        rows = rows.join(parent, column, "left")
        dangling = dangling | (F.col(column).isNotNull() & F.col(flag).isNull())
    return rows, dangling


def _memberships(db: Tables) -> DataFrame:
    role = F.coalesce("role_id", F.lit(DEFAULT_ROLE_ID).cast("long"))
    rows = admission_gate(db.memberships.withColumn("role_id", role), db)
    unknown = ((F.col("user_id").isNotNull() & F.col("_user_ok").isNull())
               | (F.col("server_id").isNotNull() & F.col("_server_ok").isNull()) | ~F.col("role_id").isin(ROLE_IDS))
    return rows.withColumn("outcome", first_failure([("gated", F.col("gated")), ("foreign_key", unknown)]))


def _friendships(db: Tables) -> DataFrame:
    rows, dangling = _checked(db.friendships, "friendships", db)
    pair = ["user_1_id", "user_2_id"]
    rows = rows.withColumn("_early", first_failure([
        ("self_friend", F.col("user_1_id") == F.col("user_2_id")), ("foreign_key", dangling)]))
    first = rows.filter("_early = 'ok'").groupBy(*pair).agg(F.min("edge_id").alias("_first"))
    rows = rows.join(first, pair, "left")
    return rows.withColumn("outcome", F.when(F.col("_early") != "ok", F.col("_early"))
                           .when(F.col("edge_id") > F.col("_first"), "duplicate").otherwise("ok"))


def _plain(table: str, *rules: tuple[str, Column]):
    """Outcomes of a table that has ``rules`` and then its references to keep."""
    def decide(db: Tables) -> DataFrame:
        rows, dangling = _checked(db.table(table), table, db)
        return rows.withColumn("outcome", first_failure([*rules, ("foreign_key", dangling)]))
    return decide


def outcomes(table: str, db: Tables) -> DataFrame:
    """Every row of a raw table as it is stored, with its outcome.

    ``db`` has the raw table itself and, for the tables it refers to, the rows that were accepted.
    """
    decide = {
        "users": ingest.ingest_users, "servers": ingest.ingest_servers, "posts": ingest.post_messages,
        "direct_messages": ingest.send_direct_messages, "memberships": _memberships, "friendships": _friendships,
        "balances": _plain("balances"), "audit_logs": _plain("audit_logs"),
        "transfers": _plain("transfers", ("non_positive", F.col("amount_sent") <= 0)),
        "gift_sends": _plain("gift_sends", ("bad_enum", ~F.col("gift_type").isin(GIFT_LABELS))),
    }[table]
    return decide(db).select(*db.table(table).columns, "outcome")


def _accepted_sql(sql: str) -> str:
    return sql.replace("FROM users", "FROM good_users").replace("FROM servers", "FROM good_servers")


def _missing_sql(column: str, parent: str, key: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {parent}))"


def _user_sql(*columns: str) -> str:
    return " OR ".join(_missing_sql(c, "good_users", "user_id") for c in columns)


LOAD_COMMUNITY_SQL = f"""
WITH all_users AS ({ingest.INGEST_USERS_SQL}), good_users AS (SELECT * FROM all_users WHERE outcome = 'ok'),
all_servers AS ({ingest.INGEST_SERVERS_SQL}), good_servers AS (SELECT * FROM all_servers WHERE outcome = 'ok'),
all_posts AS ({_accepted_sql(ingest.POST_MESSAGES_SQL)}), good_posts AS (SELECT * FROM all_posts WHERE outcome = 'ok'),
edges AS (SELECT *, CASE WHEN user_1_id = user_2_id THEN 'self_friend'
                         WHEN {_user_sql('user_1_id', 'user_2_id')} THEN 'foreign_key' END AS early FROM friendships),
landed AS (
  SELECT 'users' AS table_name, outcome FROM all_users
  UNION ALL SELECT 'servers', outcome FROM all_servers
  UNION ALL SELECT 'posts', outcome FROM all_posts
  UNION ALL SELECT 'direct_messages', outcome FROM ({_accepted_sql(ingest.SEND_DIRECT_MESSAGES_SQL)})
  UNION ALL SELECT 'memberships', CASE
    WHEN user_id IN (SELECT user_id FROM good_users WHERE NOT verified)
     AND server_id IN (SELECT server_id FROM good_servers WHERE security_level = 'Level 2') THEN 'gated'
    WHEN {_user_sql('user_id')} OR {_missing_sql('server_id', 'good_servers', 'server_id')}
      OR coalesce(role_id, 2) NOT IN (1, 2, 3) THEN 'foreign_key' ELSE 'ok' END FROM memberships
  UNION ALL SELECT 'friendships', coalesce(early, CASE WHEN edge_id > min(edge_id) FILTER (early IS NULL)
    OVER (PARTITION BY user_1_id, user_2_id) THEN 'duplicate' ELSE 'ok' END) FROM edges
  UNION ALL SELECT 'balances', CASE WHEN {_user_sql('user_id')} THEN 'foreign_key' ELSE 'ok' END FROM balances
  UNION ALL SELECT 'transfers', CASE WHEN amount_sent <= 0 THEN 'non_positive'
    WHEN {_user_sql('sender_id', 'receiver_id')} THEN 'foreign_key' ELSE 'ok' END FROM transfers
  UNION ALL SELECT 'gift_sends', CASE
    WHEN gift_type NOT IN ({', '.join(repr(g) for g in GIFT_LABELS)}) THEN 'bad_enum'
    WHEN {_user_sql('sender_id', 'receiver_id')} THEN 'foreign_key' ELSE 'ok' END FROM gift_sends
  UNION ALL SELECT 'audit_logs', CASE WHEN {_user_sql('deleted_of_id', 'deleted_by_id')}
      OR {_missing_sql('server_id', 'good_servers', 'server_id')} OR {_missing_sql('message_id', 'good_posts', 'message_id')}
    THEN 'foreign_key' ELSE 'ok' END FROM audit_logs)
SELECT table_name, outcome, count(*) AS rows FROM landed GROUP BY 1, 2
"""
