"""Commands: ordered requests that change memberships, friendships, balances and posts.

A command takes the request rows of one kind, ordered by their unique
``seq``, and returns one outcome per request, equal to applying the calls
one at a time in ``seq`` order.  A rejected request changes nothing.

Ordering is resolved without a sequential pass wherever the rules allow:
for joins and friendships every request on the same key shares the same
static checks, so "accepted at an earlier seq" reduces to "the smallest
eligible seq of that key", a grouped ``min``.  Deletions do not depend on
one another.  Only money needs a sequential fold (see ``operators.ledger``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.rules import first_failure, round_cents
from guildhall.model import DEFAULT_ROLE_ID, MAX_BALANCE_CENTS, ROLE_IDS
from guildhall.operators.ids import first_seq_of, id_after, max_value
from guildhall.sources.tables import Tables, role_name_expr


@dataclass
class CommandResult:
    """Outcomes of a command plus the new versions of the tables it changed."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def requests_of(db: Tables, kind: str) -> DataFrame:
    """Requests of one kind; kinds match exactly (case and spaces count)."""
    return db.requests.filter(F.col("kind") == F.lit(kind))


def _flag(ids: DataFrame, id_col: str, as_col: str, flag: str) -> DataFrame:
    return ids.select(F.col(id_col).alias(as_col), F.lit(True).alias(flag)).distinct()


# -- joins ----------------------------------------------------------------------

def admission_gate(requests: DataFrame, db: Tables) -> DataFrame:
    """Add ``gated``: an unverified user asking to join a Level 2 server.

    Unknown users or servers, null verified and null levels never gate.
    """
    users = db.users.select("user_id", F.col("verified").alias("_verified"),
                            F.lit(True).alias("_user_ok"))
    servers = db.servers.select("server_id", F.col("security_level").alias("_level"),
                                F.lit(True).alias("_server_ok"))
    joined = requests.join(users, "user_id", "left").join(servers, "server_id", "left")
    gated = F.coalesce((F.col("_verified") == F.lit(False))
                       & (F.col("_level") == F.lit("Level 2")), F.lit(False))
    return joined.withColumn("gated", gated).drop("_verified", "_level")


def classify_joins(db: Tables) -> DataFrame:
    """Outcome per join request: gated, not_null, duplicate, foreign_key or ok."""
    req = requests_of(db, "join").select(
        "seq", "user_id", "server_id",
        F.coalesce(F.col("role_id"), F.lit(DEFAULT_ROLE_ID).cast("long")).alias("role_id"))
    req = admission_gate(req, db)
    req = req.join(db.memberships.select("user_id", "server_id", F.lit(True).alias("_member"))
                   .distinct(), ["user_id", "server_id"], "left")
    not_null = F.col("user_id").isNull() | F.col("server_id").isNull()
    bad_ref = (F.col("_user_ok").isNull() | F.col("_server_ok").isNull()
               | ~F.col("role_id").isin(ROLE_IDS))
    eligible = ~F.col("gated") & ~not_null & F.col("_member").isNull() & ~bad_ref
    first = (req.filter(eligible).groupBy("user_id", "server_id")
             .agg(F.min("seq").alias("_first_seq")))
    req = req.join(first, ["user_id", "server_id"], "left")
    outcome = first_failure([
        ("gated", F.col("gated")),
        ("not_null", not_null),
        ("duplicate", F.col("_member").isNotNull()
         | (F.col("_first_seq").isNotNull() & (F.col("seq") > F.col("_first_seq")))),
        ("foreign_key", bad_ref),
    ])
    return req.select("seq", "user_id", "server_id", "role_id", outcome.alias("outcome"))


def admit_members(db: Tables, outcomes: DataFrame | None = None) -> CommandResult:
    """Apply join requests in seq order and merge the accepted pairs into memberships.

    ``outcomes`` may be passed in already computed (for example read back
    from where a job wrote them) so that the new table is derived from them.
    """
    outcomes = classify_joins(db) if outcomes is None else outcomes
    added = outcomes.filter(F.col("outcome") == "ok").select("user_id", "server_id", "role_id")
    memberships = db.memberships.select("user_id", "server_id", "role_id").unionByName(added)
    return CommandResult(outcomes, {"memberships": memberships})


ADMIT_MEMBERS_SQL = """
WITH r AS (
  SELECT q.seq, q.user_id, q.server_id, coalesce(q.role_id, 2) AS role_id,
    coalesce(u.verified = false AND s.security_level = 'Level 2', false) AS gated,
    q.user_id IS NULL OR q.server_id IS NULL AS not_null,
    EXISTS (SELECT 1 FROM memberships m WHERE m.user_id = q.user_id
            AND m.server_id = q.server_id) AS member,
    u.user_id IS NULL OR s.server_id IS NULL OR coalesce(q.role_id, 2) NOT IN (1, 2, 3) AS bad_ref
  FROM requests q LEFT JOIN users u ON u.user_id = q.user_id
  LEFT JOIN servers s ON s.server_id = q.server_id
  WHERE q.kind = 'join'),
f AS (SELECT user_id, server_id, min(seq) AS first_seq FROM r
      WHERE NOT gated AND NOT not_null AND NOT member AND NOT bad_ref GROUP BY 1, 2)
SELECT r.seq, r.user_id, r.server_id, r.role_id,
  CASE WHEN gated THEN 'gated' WHEN not_null THEN 'not_null'
       WHEN member OR r.seq > f.first_seq THEN 'duplicate'
       WHEN bad_ref THEN 'foreign_key' ELSE 'ok' END AS outcome
FROM r LEFT JOIN f ON f.user_id = r.user_id AND f.server_id = r.server_id
"""


def roster(memberships: DataFrame, db: Tables) -> DataFrame:
    """Members with username and role name: known users, roles 1-3 only."""
    return (memberships.filter(F.col("role_id").isin(ROLE_IDS))
            .join(db.users.select("user_id", "username"), "user_id")
            .select("server_id", "user_id", "username", role_name_expr().alias("has_role")))


def admitted_roster(db: Tables) -> DataFrame:
    """Who is in each server, and with what role, after the join requests are admitted."""
    return roster(admit_members(db).tables["memberships"], db)


ADMITTED_ROSTER_SQL = f"""
WITH o AS ({ADMIT_MEMBERS_SQL}),
m AS (SELECT user_id, server_id, role_id FROM memberships
      UNION ALL SELECT user_id, server_id, role_id FROM o WHERE outcome = 'ok')
SELECT m.server_id, m.user_id, u.username,
  CASE m.role_id WHEN 1 THEN 'Muted' WHEN 2 THEN 'Member' WHEN 3 THEN 'Admin' END AS has_role
FROM m JOIN users u ON u.user_id = m.user_id WHERE m.role_id IN (1, 2, 3)
"""


# -- friendships ------------------------------------------------------------------

def classify_friendships(db: Tables) -> DataFrame:
    """Outcome per befriend request: self_friend, not_null, duplicate, foreign_key or ok."""
    req = requests_of(db, "befriend").select(
        "seq", F.col("user_id").alias("user_1_id"), F.col("peer_id").alias("user_2_id"))
    req = req.withColumns({"_lo": F.least("user_1_id", "user_2_id"),
                           "_hi": F.greatest("user_1_id", "user_2_id")})
    edges = db.friendships.select(F.least("user_1_id", "user_2_id").alias("_lo"),
                                  F.greatest("user_1_id", "user_2_id").alias("_hi"),
                                  F.lit(True).alias("_exists")).distinct()
    req = (req.join(edges, ["_lo", "_hi"], "left")
           .join(_flag(db.users, "user_id", "user_1_id", "_u1_ok"), "user_1_id", "left")
           .join(_flag(db.users, "user_id", "user_2_id", "_u2_ok"), "user_2_id", "left"))
    self_friend = F.col("user_1_id") == F.col("user_2_id")
    not_null = F.col("user_1_id").isNull() | F.col("user_2_id").isNull()
    bad_ref = F.col("_u1_ok").isNull() | F.col("_u2_ok").isNull()
    eligible = (~F.coalesce(self_friend, F.lit(False)) & ~not_null
                & F.col("_exists").isNull() & ~bad_ref)
    first = req.filter(eligible).groupBy("_lo", "_hi").agg(F.min("seq").alias("_first_seq"))
    req = req.join(first, ["_lo", "_hi"], "left")
    outcome = first_failure([
        ("self_friend", self_friend),
        ("not_null", not_null),
        ("duplicate", F.col("_exists").isNotNull()
         | (F.col("_first_seq").isNotNull() & (F.col("seq") > F.col("_first_seq")))),
        ("foreign_key", bad_ref),
    ])
    return req.select("seq", "user_1_id", "user_2_id", outcome.alias("outcome"))


def new_edges(db: Tables, outcomes: DataFrame) -> DataFrame:
    """Both directed edges of each accepted request, ids above the stored ones by seq."""
    ok = outcomes.filter(F.col("outcome") == "ok")
    max_id = max_value(db.friendships, "edge_id")
    first_seq = first_seq_of(db.requests, "befriend")
    forward = ok.select(id_after("seq", max_id, first_seq, 2, 0).alias("edge_id"),
                        "user_1_id", "user_2_id")
    backward = ok.select(id_after("seq", max_id, first_seq, 2, 1).alias("edge_id"),
                         F.col("user_2_id").alias("user_1_id"),
                         F.col("user_1_id").alias("user_2_id"))
    return forward.unionByName(backward)


def add_friendships(db: Tables, outcomes: DataFrame | None = None) -> CommandResult:
    """Apply friend requests; each accepted one adds both directed edges."""
    outcomes = classify_friendships(db) if outcomes is None else outcomes
    edges = db.friendships.select("edge_id", "user_1_id", "user_2_id").unionByName(
        new_edges(db, outcomes))
    return CommandResult(outcomes, {"friendships": edges})


ADD_FRIENDSHIPS_SQL = """
WITH r AS (
  SELECT q.seq, q.user_id AS user_1_id, q.peer_id AS user_2_id,
    least(q.user_id, q.peer_id) AS lo, greatest(q.user_id, q.peer_id) AS hi,
    q.user_id = q.peer_id AS self_friend,
    q.user_id IS NULL OR q.peer_id IS NULL AS not_null,
    EXISTS (SELECT 1 FROM friendships f WHERE least(f.user_1_id, f.user_2_id) = least(q.user_id, q.peer_id)
            AND greatest(f.user_1_id, f.user_2_id) = greatest(q.user_id, q.peer_id)) AS present,
    q.user_id NOT IN (SELECT user_id FROM users) OR q.peer_id NOT IN (SELECT user_id FROM users)
      AS bad_ref
  FROM requests q WHERE q.kind = 'befriend'),
f AS (SELECT lo, hi, min(seq) AS first_seq FROM r
      WHERE NOT coalesce(self_friend, false) AND NOT not_null AND NOT present
        AND NOT coalesce(bad_ref, true) GROUP BY 1, 2)
SELECT r.seq, r.user_1_id, r.user_2_id,
  CASE WHEN self_friend THEN 'self_friend' WHEN not_null THEN 'not_null'
       WHEN present OR r.seq > f.first_seq THEN 'duplicate'
       WHEN bad_ref THEN 'foreign_key' ELSE 'ok' END AS outcome
FROM r LEFT JOIN f ON f.lo = r.lo AND f.hi = r.hi
"""


# -- balance openings ---------------------------------------------------------------

def openings(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Outcome per open request, with the amount rounded to cents (decimal(12,2)).

    Outcomes: unverified, overflow, not_null, foreign_key, ok.  An opening's
    outcome depends on no balance, so openings never need the ledger fold.
    """
    req = (requests_of(db, "open") if requests is None else requests).select(
        "seq", "kind", "user_id", "peer_id", round_cents("amount").alias("amount"))
    users = db.users.select("user_id", F.col("verified").alias("_verified"),
                            F.lit(True).alias("_user_ok"))
    req = req.join(users, "user_id", "left")
    limit = F.lit(Decimal(MAX_BALANCE_CENTS) / 100).cast("decimal(12,2)")
    outcome = first_failure([
        ("unverified", F.col("_verified") == F.lit(False)),
        ("overflow", F.abs(F.col("amount")) > limit),
        ("not_null", F.col("amount").isNull()),
        ("foreign_key", F.col("user_id").isNotNull() & F.col("_user_ok").isNull()),
    ])
    return req.select("seq", "kind", "user_id", "peer_id", "amount", outcome.alias("outcome"))


def classify_openings(db: Tables) -> DataFrame:
    """Open requests with the amount rounded to cents, and their outcome."""
    return openings(db).select("seq", "user_id", "amount", "outcome")


def open_balances(db: Tables, outcomes: DataFrame | None = None) -> CommandResult:
    """Apply balance openings: each accepted request appends a new balance row."""
    outcomes = classify_openings(db) if outcomes is None else outcomes
    max_id = max_value(db.balances, "balance_id")
    first_seq = first_seq_of(db.requests, "open")
    added = (outcomes.filter(F.col("outcome") == "ok")
             .select(id_after("seq", max_id, first_seq).alias("balance_id"), "user_id",
                     F.col("amount").cast("decimal(8,2)").alias("balance")))
    balances = db.balances.select("balance_id", "user_id", "balance").unionByName(added)
    return CommandResult(outcomes, {"balances": balances})


OPEN_BALANCES_SQL = """
SELECT q.seq, q.user_id,
  CAST(round(q.amount, 2) AS DECIMAL(12,2)) AS amount,
  CASE WHEN u.verified = false THEN 'unverified'
       WHEN abs(round(q.amount, 2)) > 999999.99 THEN 'overflow'
       WHEN q.amount IS NULL THEN 'not_null'
       WHEN q.user_id IS NOT NULL AND u.user_id IS NULL THEN 'foreign_key'
       ELSE 'ok' END AS outcome
FROM requests q LEFT JOIN users u ON u.user_id = q.user_id WHERE q.kind = 'open'
"""


# -- deletions ------------------------------------------------------------------------

def delete_requests(db: Tables) -> DataFrame:
    return requests_of(db, "delete").select(
        "seq", "message_id", F.col("user_id").alias("deleter_id"), "server_id")


def authorize(requests: DataFrame, db: Tables, joined: DataFrame | None = None) -> DataFrame:
    """Role of the deleter in the named server, the post's author, and the verdict.

    Muted may delete nothing, Member only their own posts, Admin anything;
    non-members and unknown posts pass.  ``joined`` optionally holds
    memberships accepted by earlier requests (user_id, server_id, role_id,
    seq): such a membership counts only for deletes with a later seq.
    """
    roles = db.memberships.select(F.col("user_id").alias("deleter_id"), "server_id",
                                  F.col("role_id").alias("_role"))
    req = requests.join(roles, ["deleter_id", "server_id"], "left")
    if joined is not None:
        late = joined.select(F.col("user_id").alias("deleter_id"), "server_id",
                             F.col("role_id").alias("_late_role"),
                             F.col("seq").alias("_join_seq"))
        req = (req.join(late, ["deleter_id", "server_id"], "left")
               .withColumn("_role", F.coalesce(
                   F.col("_role"),
                   F.when(F.col("_join_seq") < F.col("seq"), F.col("_late_role"))))
               .drop("_late_role", "_join_seq"))
    named = requests.select("message_id").distinct()
    authors = db.posts.join(named, "message_id", "left_semi").dropDuplicates(["message_id"]).select(
        "message_id", F.col("user_id").alias("author_id"),
                                         F.lit(True).alias("_post_ok"))
    req = req.join(authors, "message_id", "left")
    req = req.withColumn("deleter_role", role_name_expr("_role")).drop("_role")
    outcome = first_failure([
        ("muted", F.col("deleter_role") == F.lit("Muted")),
        ("not_author", (F.col("deleter_role") == F.lit("Member"))
         & (F.col("deleter_id") != F.col("author_id"))),
    ])
    return req.withColumn("outcome", outcome)


def authorize_deletes(db: Tables) -> DataFrame:
    """Decide for each delete request whether the caller may delete the post."""
    return authorize(delete_requests(db), db).select(
        "seq", "message_id", "deleter_id", "server_id", "deleter_role", "author_id", "outcome")


AUTHORIZE_DELETES_SQL = """
WITH p AS (SELECT DISTINCT ON (message_id) message_id, user_id FROM posts),
r AS (
  SELECT q.seq, q.message_id, q.user_id AS deleter_id, q.server_id,
    CASE m.role_id WHEN 1 THEN 'Muted' WHEN 2 THEN 'Member' WHEN 3 THEN 'Admin' END AS deleter_role,
    p.user_id AS author_id
  FROM requests q
  LEFT JOIN memberships m ON m.user_id = q.user_id AND m.server_id = q.server_id
  LEFT JOIN p ON p.message_id = q.message_id
  WHERE q.kind = 'delete')
SELECT *, CASE WHEN deleter_role = 'Muted' THEN 'muted'
               WHEN deleter_role = 'Member' AND deleter_id <> author_id THEN 'not_author'
               ELSE 'ok' END AS outcome
FROM r
"""


def classify_deletes(db: Tables, joined: DataFrame | None = None) -> DataFrame:
    """Authorisation, then reference checks: foreign_key or ok."""
    req = authorize(delete_requests(db), db, joined)
    req = (req.join(_flag(db.servers, "server_id", "server_id", "_server_ok"), "server_id", "left")
           .join(_flag(db.users, "user_id", "deleter_id", "_deleter_ok"), "deleter_id", "left")
           .join(_flag(db.users, "user_id", "author_id", "_author_ok"), "author_id", "left"))
    dangling = ((F.col("message_id").isNotNull() & F.col("_post_ok").isNull())
                | (F.col("server_id").isNotNull() & F.col("_server_ok").isNull())
                | (F.col("deleter_id").isNotNull() & F.col("_deleter_ok").isNull())
                | (F.col("author_id").isNotNull() & F.col("_author_ok").isNull()))
    outcome = F.when(F.col("outcome") != "ok", F.col("outcome")).when(
        dangling, F.lit("foreign_key")).otherwise(F.lit("ok"))
    return req.select("seq", "message_id", "deleter_id", "server_id", "author_id",
                      outcome.alias("outcome"))


def audit_rows(db: Tables, outcomes: DataFrame) -> DataFrame:
    """Audit rows for the accepted delete calls, ids above the stored ones by seq."""
    ok = outcomes.filter(F.col("outcome") == "ok")
    max_id = max_value(db.audit_logs, "audit_id")
    first_seq = first_seq_of(db.requests, "delete")
    return ok.select(id_after("seq", max_id, first_seq).alias("audit_id"), "message_id",
                     F.col("author_id").alias("deleted_of_id"),
                     F.col("deleter_id").alias("deleted_by_id"), "server_id")


def flagged_posts(outcomes: DataFrame) -> DataFrame:
    """Distinct message ids that accepted delete calls flag."""
    return (outcomes.filter((F.col("outcome") == "ok") & F.col("message_id").isNotNull())
            .select("message_id").distinct())


def flag_posts(posts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Posts with every copy of a flagged message marked deleted; text is kept."""
    marks = flagged.select("message_id", F.lit(True).alias("_flag")).distinct()
    return (posts.join(marks, "message_id", "left")
            .withColumn("is_deleted", F.when(F.col("_flag"), F.lit(True))
                        .otherwise(F.col("is_deleted")))
            .select(*posts.columns))


def apply_deletes(db: Tables, outcomes: DataFrame) -> dict[str, DataFrame]:
    """New posts and audit-log versions from classified delete requests.

    Every copy of a deleted post is flagged (the text is kept); each
    accepted call appends one audit row, so deleting twice logs twice.
    """
    posts = flag_posts(db.posts, flagged_posts(outcomes))
    audit = audit_rows(db, outcomes)
    logs = db.audit_logs.select(*audit.columns).unionByName(audit)
    return {"posts": posts, "audit_logs": logs}


def delete_messages(db: Tables, outcomes: DataFrame | None = None) -> CommandResult:
    """Apply delete requests: authorise, flag posts, append audit rows."""
    outcomes = classify_deletes(db) if outcomes is None else outcomes
    return CommandResult(outcomes, apply_deletes(db, outcomes))


DELETE_MESSAGES_SQL = f"""
WITH a AS ({AUTHORIZE_DELETES_SQL})
SELECT a.seq, a.message_id, a.deleter_id, a.server_id, a.author_id,
  CASE WHEN a.outcome <> 'ok' THEN a.outcome
       WHEN (a.message_id IS NOT NULL AND a.message_id NOT IN (SELECT message_id FROM posts))
         OR (a.server_id IS NOT NULL AND a.server_id NOT IN (SELECT server_id FROM servers))
         OR (a.deleter_id IS NOT NULL AND a.deleter_id NOT IN (SELECT user_id FROM users))
         OR (a.author_id IS NOT NULL AND a.author_id NOT IN (SELECT user_id FROM users))
       THEN 'foreign_key' ELSE 'ok' END AS outcome
FROM a
"""
