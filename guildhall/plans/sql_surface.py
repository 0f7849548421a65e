"""Plain-SQL access: tables and views as temp views, per-key reports as SQL table functions.

After ``register(db)`` a SQL user can write, for example::

    SELECT * FROM visible_messages;
    SELECT * FROM server_members_of(42);
    SELECT s.server_name, m.* FROM servers s, LATERAL server_members_of(s.server_id) m;

The table functions are SQL bodies, so Catalyst inlines them: the key
argument reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from guildhall.plans import reports
from guildhall.sources.tables import Tables

SURFACE_TABLES = ("users", "servers", "memberships", "posts", "friendships", "balances",
                  "transfers", "gift_sends", "audit_logs")

_ROLE_CASE = "CASE m.role_id WHEN 1 THEN 'Muted' WHEN 2 THEN 'Member' WHEN 3 THEN 'Admin' END"

TABLE_FUNCTIONS = {
    "user_friends_of": f"""
CREATE OR REPLACE TEMPORARY FUNCTION user_friends_of(uid BIGINT)
RETURNS TABLE (friends_name STRING)
RETURN SELECT u.username FROM friendships f JOIN users u ON u.user_id = f.user_2_id
       WHERE f.user_1_id = uid""",
    "user_servers_of": f"""
CREATE OR REPLACE TEMPORARY FUNCTION user_servers_of(uid BIGINT)
RETURNS TABLE (servers_name STRING, role_in_server STRING, permissions ARRAY<STRING>)
RETURN SELECT s.display_name, {_ROLE_CASE},
  CASE m.role_id WHEN 1 THEN array('Read') WHEN 2 THEN array('Read', 'Write', 'Delete')
    WHEN 3 THEN array('Read', 'Write', 'Delete', 'Ban_Users', 'Update_Server_Settings') END
FROM memberships m JOIN users u ON u.user_id = m.user_id JOIN servers s ON s.server_id = m.server_id
WHERE m.user_id = uid AND m.role_id IN (1, 2, 3)""",
    "server_members_of": f"""
CREATE OR REPLACE TEMPORARY FUNCTION server_members_of(sid BIGINT)
RETURNS TABLE (user_id BIGINT, username STRING, has_role STRING)
RETURN SELECT m.user_id, u.username, {_ROLE_CASE}
FROM memberships m JOIN users u ON u.user_id = m.user_id
WHERE m.server_id = sid AND m.role_id IN (1, 2, 3)""",
    "moderation_log_of": """
CREATE OR REPLACE TEMPORARY FUNCTION moderation_log_of(sid BIGINT)
RETURNS TABLE (victim STRING, deleter STRING, message_deleted STRING)
RETURN SELECT v.username, d.username, p.message
FROM audit_logs a
JOIN (SELECT message_id, first(server_id) AS server_id, first(message) AS message
      FROM posts GROUP BY message_id) p ON p.message_id = a.message_id
JOIN users d ON d.user_id = a.deleted_by_id
JOIN users v ON v.user_id = a.deleted_of_id
WHERE p.server_id = sid""",
}


def register(db: Tables) -> list[str]:
    """Register tables, the four log and feed views and the four table functions."""
    spark = db.spark
    for name in SURFACE_TABLES:
        db.table(name).createOrReplaceTempView(name)
    views = {"points_log": reports.points_log(db), "gift_log": reports.gift_log(db),
             "user_balances": reports.user_balances(db),
             "visible_messages": reports.visible_messages(db)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for ddl in TABLE_FUNCTIONS.values():
        spark.sql(ddl)
    return [*SURFACE_TABLES, *views, *TABLE_FUNCTIONS]


def surface_summary(db: Tables) -> DataFrame:
    """Row counts of every view and of each table function applied to every key, via SQL."""
    register(db)
    return db.spark.sql("""
SELECT 'points_log' AS object, count(*) AS rows FROM points_log
UNION ALL SELECT 'gift_log', count(*) FROM gift_log
UNION ALL SELECT 'user_balances', count(*) FROM user_balances
UNION ALL SELECT 'visible_messages', count(*) FROM visible_messages
UNION ALL SELECT 'user_friends_of', count(*) FROM users k, LATERAL user_friends_of(k.user_id)
UNION ALL SELECT 'user_servers_of', count(*) FROM users k, LATERAL user_servers_of(k.user_id)
UNION ALL SELECT 'server_members_of', count(*)
          FROM (SELECT DISTINCT server_id FROM memberships WHERE server_id IS NOT NULL) k,
          LATERAL server_members_of(k.server_id)
UNION ALL SELECT 'moderation_log_of', count(*)
          FROM (SELECT DISTINCT server_id FROM posts WHERE server_id IS NOT NULL) k,
          LATERAL moderation_log_of(k.server_id)
""")
