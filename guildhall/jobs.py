"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

These are the entry points a scheduler calls.  Each builds the plan for one
job over ``root/<table>.parquet`` and returns the result DataFrame.  Jobs
that change tables publish one version under the session's checkpoint
folder (``<checkpoint>/guildhall/<job>/<run>/v000001``), or the next version of the folder
``store``, from which later jobs and reports go on: the outcome rows
are written first, the new tables are derived from the written outcomes
(so nothing is computed twice), and the completion marker is written last.
The returned DataFrame reads the written outcomes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.model import SPECS
from guildhall.operators import constraints as C
from guildhall.plans import analytics, audits, conversations, erasure, exports, graph, ingest, layout, point_traces
from guildhall.plans import profiles, reports, search
from guildhall.plans import sql_surface as surface
from guildhall.plans import command_stream, community_load
from guildhall.plans import commands as M
from guildhall.plans import ledger as LG
from guildhall.session import checkpoint_root, work_dir
from guildhall.sources.snapshots import VersionedStore
from guildhall.sources.tables import Tables, published_tables, stored_table


def _db(spark: SparkSession, root: str, store: str | None = None) -> Tables:
    checkpoint_root(spark)
    return published_tables(spark, root, store) if store else Tables(spark, root)


class RejectedBatch(ValueError):
    """A load run with ``on_error='fail'`` found a row that breaks a rule."""


def land(spark: SparkSession, job: str, outcomes: DataFrame,
         derive: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
         columns: list[str] | None = None, on_error: str = "quarantine",
         store: str | None = None) -> DataFrame:
    """Write outcomes, then the tables derived from them, then the completion marker.

    ``on_error='quarantine'`` lands the accepted rows and sets the rest aside;
    ``'fail'`` treats the input as one statement: any rejected row raises
    ``RejectedBatch`` before the marker is written, so nothing is published.
    """
    versions = VersionedStore(spark, store or work_dir(spark, job))
    version = (versions.latest() or 0) + 1
    written = versions.write(version, {"outcomes": outcomes})["outcomes"]
    if on_error == "fail":
        bad = written.filter(F.col("outcome") != "ok").limit(1).collect()
        if bad:
            raise RejectedBatch(f"{job}: row rejected as {bad[0]['outcome']}")
    versions.publish(version, derive(written) if derive else {})
    return written.select(*columns) if columns else written


# -- reports ------------------------------------------------------------------

def server_members(spark: SparkSession, root: str, server_id: int | None = None,
                   store: str | None = None) -> DataFrame:
    return reports.server_members(_db(spark, root, store), server_id)


def user_friends(spark: SparkSession, root: str, user_id: int | None = None,
                 store: str | None = None) -> DataFrame:
    return reports.user_friends(_db(spark, root, store), user_id)


def user_servers(spark: SparkSession, root: str, user_id: int | None = None,
                 store: str | None = None) -> DataFrame:
    return reports.user_servers(_db(spark, root, store), user_id)


def moderation_log(spark: SparkSession, root: str, server_id: int | None = None,
                   store: str | None = None) -> DataFrame:
    return reports.moderation_log(_db(spark, root, store), server_id)


def points_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return reports.points_log(_db(spark, root, store))


def gift_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return reports.gift_log(_db(spark, root, store))


def user_balances(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return reports.user_balances(_db(spark, root, store))


def balance_search(spark: SparkSession, root: str, above: Decimal = Decimal("3000.00"),
                   store: str | None = None) -> DataFrame:
    return reports.balance_search(_db(spark, root, store), above)


def visible_messages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return reports.visible_messages(_db(spark, root, store))


def sent_gifts(spark: SparkSession, root: str, user_id: int | None = None,
               store: str | None = None) -> DataFrame:
    return reports.sent_gifts(_db(spark, root, store), user_id)


def sent_points(spark: SparkSession, root: str, user_id: int | None = None,
                store: str | None = None) -> DataFrame:
    return reports.sent_points(_db(spark, root, store), user_id)


def username_lookup(spark: SparkSession, root: str, names: DataFrame | None = None,
                    store: str | None = None) -> DataFrame:
    return reports.username_lookup(_db(spark, root, store), names)


def server_level_lookup(spark: SparkSession, root: str, names: DataFrame | None = None,
                        store: str | None = None) -> DataFrame:
    return reports.server_level_lookup(_db(spark, root, store), names)


def resolve_names(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return reports.resolve_names(_db(spark, root, store))


# -- analytics ------------------------------------------------------------------

def server_overview(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.server_overview(_db(spark, root, store))


def daily_server_activity(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.daily_server_activity(_db(spark, root, store))


def user_activity_summary(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.user_activity_summary(_db(spark, root, store))


def dm_threads(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.dm_threads(_db(spark, root, store))


def approx_daily_posters(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.approx_daily_posters(_db(spark, root, store))


def approx_message_length_quantiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.approx_message_length_quantiles(_db(spark, root, store))


def gift_spend_by_type(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.gift_spend_by_type(_db(spark, root, store))


def transfer_pairs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.transfer_pairs(_db(spark, root, store))


def server_latest_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.server_latest_posts(_db(spark, root, store))


def hot_accounts(spark: SparkSession, root: str, threshold: float = 0.01,
                 store: str | None = None) -> DataFrame:
    return analytics.hot_accounts(_db(spark, root, store), threshold)


def member_retention(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return analytics.member_retention(_db(spark, root, store))


def search_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    path = f"{work_dir(spark, 'search_index')}/postings"
    db = _db(spark, root, store)
    parts = search.partitions_for(db)
    return search.word_counts(search.write_index(search.postings(db, parts), path, parts))


def export_accounts(spark: SparkSession, root: str, usernames: list[str] | None = None,
                    store: str | None = None) -> DataFrame:
    path = f"{work_dir(spark, 'export_accounts')}/rows"
    return exports.write_export(exports.account_rows(_db(spark, root, store), usernames), path).drop("content")


def erase_accounts(spark: SparkSession, root: str, usernames: list[str] | None = None,
                   store: str | None = None) -> DataFrame:
    """Publish all tables without the named accounts (default: all unverified ones); returns the rows that named them."""
    db = _db(spark, root, store)
    accounts = erasure.selected_accounts(db, usernames).checkpoint()
    versions = VersionedStore(spark, store or work_dir(spark, "erase_accounts"))
    version = (versions.latest() or 0) + 1
    erased = versions.write(version, {"erased": erasure.named_rows(db, accounts)})["erased"]
    after = db.replace(**versions.write(version, erasure.without_accounts(db, accounts)))
    if not erasure.named_rows(after, accounts).isEmpty():
        raise RuntimeError("a selected account is still named; nothing was published")
    versions.publish(version, {})
    return erased


def feed_as_posted(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return profiles.feed_as_posted(_db(spark, root, store))


def server_conversations(spark: SparkSession, root: str, gap: dt.timedelta = conversations.DEFAULT_GAP,
                         store: str | None = None) -> DataFrame:
    """Write the transcripts of all conversations; returns one row for each."""
    path = f"{work_dir(spark, 'server_conversations')}/transcripts"
    messages = conversations.conversation_messages(_db(spark, root, store), gap)
    return conversations.conversations(conversations.write_transcripts(messages, path))


def trace_points(spark: SparkSession, root: str, user_ids: list[int] | None = None,
                 store: str | None = None) -> DataFrame:
    return point_traces.trace_points(_db(spark, root, store), user_ids)


def mutual_friends(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return graph.mutual_friends(_db(spark, root, store))


def server_suggestions(spark: SparkSession, root: str, top: int = 10, store: str | None = None) -> DataFrame:
    return graph.server_suggestions(_db(spark, root, store), top)


def friend_components(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return graph.friend_components(_db(spark, root, store))


# -- audits and data quality ------------------------------------------------------

def audit_posts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_posts(_db(spark, root, store))


def audit_unverified_members(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_unverified_members(_db(spark, root, store))


def audit_repeat_deletes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_repeat_deletes(_db(spark, root, store))


def audit_cross_server_deletes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_cross_server_deletes(_db(spark, root, store))


def audit_nonmember_deletes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_nonmember_deletes(_db(spark, root, store))


def audit_duplicate_balances(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_duplicate_balances(_db(spark, root, store))


def audit_one_sided_friendships(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_one_sided_friendships(_db(spark, root, store))


def audit_destroyed_points(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.audit_destroyed_points(_db(spark, root, store))


def reconcile_points(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return audits.reconcile_points(_db(spark, root, store))


def check_not_null(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_not_null(_db(spark, root, store))


def check_lengths(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_lengths(_db(spark, root, store))


def check_enums(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_enums(_db(spark, root, store))


def check_unique_keys(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_unique_keys(_db(spark, root, store))


def check_foreign_keys(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_foreign_keys(_db(spark, root, store))


def check_predicates(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return C.check_predicates(_db(spark, root, store))


def quality_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run all checks once, write each check's violations and the quarantine, then count."""
    versions = VersionedStore(spark, work_dir(spark, "quality_report"))
    written = versions.write(1, C.run_checks(_db(spark, root, store)))
    versions.publish(1, {"quarantine": C.quarantine_rows(written)})
    return C.violation_counts(written)


# -- validated loads ----------------------------------------------------------------

def _load(spark: SparkSession, root: str, table: str, job: str, decide: Callable[[Tables], DataFrame],
          on_error: str, store: str | None) -> DataFrame:
    """Land the raw rows of ``table`` and publish the table with the accepted ones added.

    References are checked against the current tables.  Rows that ``store`` already has, by their key, are left
    as they are, so a load that runs again adds nothing.
    """
    spec, raw = SPECS[table], Tables(spark, root)
    held = stored_table(spark, store, table) if store else None
    db = _db(spark, root, store).replace(**{table: raw.table(table)})

    def derive(out: DataFrame) -> dict[str, DataFrame]:
        accepted = out.filter(F.col("outcome") == "ok").select(*spec.schema.fieldNames())
        if held is not None:
            accepted = held.unionByName(accepted.join(held.select(spec.key), spec.key, "left_anti"))
        return {table: accepted, "quarantine": out.filter(F.col("outcome") != "ok")}

    outcomes = decide(db)
    if held is not None and spec.unique:  # names that stored rows hold are taken
        name = spec.unique[0]
        taken = held.select(F.col(name), F.col(spec.key).alias("_holder"))
        outcomes = outcomes.join(taken, name, "left").withColumn("outcome", F.when(
            (F.col("outcome") == "ok") & (F.col("_holder") != F.col(spec.key)), "duplicate").otherwise(F.col("outcome")))
        outcomes = outcomes.drop("_holder")
    return land(spark, job, outcomes, derive, on_error=on_error, store=store)


def ingest_users(spark: SparkSession, root: str, on_error: str = "quarantine",
                 store: str | None = None) -> DataFrame:
    return _load(spark, root, "users", "ingest_users", ingest.ingest_users, on_error, store).select(
        *ingest.USER_COLUMNS)


def ingest_servers(spark: SparkSession, root: str, on_error: str = "quarantine",
                   store: str | None = None) -> DataFrame:
    return _load(spark, root, "servers", "ingest_servers", ingest.ingest_servers, on_error, store).select(
        *ingest.SERVER_COLUMNS)


def post_messages(spark: SparkSession, root: str, on_error: str = "quarantine",
                  now: dt.datetime = ingest.DEFAULT_NOW, store: str | None = None) -> DataFrame:
    return _load(spark, root, "posts", "post_messages", lambda db: ingest.post_messages(db, now), on_error, store)


def send_direct_messages(spark: SparkSession, root: str, on_error: str = "quarantine",
                         store: str | None = None) -> DataFrame:
    return _load(spark, root, "direct_messages", "send_direct_messages", ingest.send_direct_messages, on_error, store)


def load_community(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Land all ten raw tables in an empty store, together or not at all; returns rows by table and outcome."""
    db = _db(spark, root)
    versions = VersionedStore(spark, store or work_dir(spark, "load_community"))
    if versions.latest() is not None:
        raise ValueError(f"{versions.root} already holds tables")
    landed = {}
    for tables in community_load.ORDER:
        for table in tables:
            landed |= versions.write(1, {f"landed_{table}": community_load.outcomes(table, db)})
        accepted = {t: landed[f"landed_{t}"].filter("outcome = 'ok'").drop("outcome") for t in tables}
        db = db.replace(**versions.write(1, accepted))
    rejected, counts = [], []
    for name, rows in landed.items():
        table = F.lit(name.removeprefix("landed_")).alias("table_name")
        values = F.to_json(F.struct(*[c for c in rows.columns if c != "outcome"])).alias("row")
        rejected.append(rows.filter("outcome <> 'ok'").select(table, "outcome", values))
        counts.append(rows.groupBy(table, "outcome").agg(F.count(F.lit(1)).alias("rows")))
    versions.publish(1, {"quarantine": reduce(DataFrame.unionByName, rejected),
                         "counts": reduce(DataFrame.unionByName, counts)})
    return versions.read("counts", 1)


# -- commands ---------------------------------------------------------------------------

def admit_members(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    db = _db(spark, root, store)
    return land(spark, "admit_members", M.classify_joins(db),
                lambda out: M.admit_members(db, out).tables, store=store)


def admitted_roster(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return M.admitted_roster(_db(spark, root, store))


def add_friendships(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    db = _db(spark, root, store)
    return land(spark, "add_friendships", M.classify_friendships(db),
                lambda out: M.add_friendships(db, out).tables, store=store)


def open_balances(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    db = _db(spark, root, store)
    return land(spark, "open_balances", M.classify_openings(db),
                lambda out: M.open_balances(db, out).tables, store=store)


def authorize_deletes(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return M.authorize_deletes(_db(spark, root, store))


def delete_messages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    db = _db(spark, root, store)
    return land(spark, "delete_messages", M.classify_deletes(db),
                lambda out: M.delete_messages(db, out).tables, store=store)


def _ledger(spark: SparkSession, root: str, job: str, kinds: tuple[str, ...],
            shape: Callable[[LG.Replay], DataFrame], store: str | None) -> DataFrame:
    db = _db(spark, root, store)
    replay = LG.run_replay(db, kinds)
    versions = VersionedStore(spark, store or work_dir(spark, job))
    version = (versions.latest() or 0) + 1
    versions.publish(version, {"outcomes": shape(replay), **LG.new_tables(db, replay)},
                     note=f"rounds={replay.rounds}")
    return versions.read("outcomes", version)


def replay_ledger(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ledger(spark, root, "replay_ledger", LG.LEDGER_KINDS, LG.ledger_outcomes, store)


def transfer_points(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ledger(spark, root, "transfer_points", ("transfer",), LG.transfer_outcomes, store)


def send_gifts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _ledger(spark, root, "send_gifts", ("gift",), LG.gift_outcomes, store)


def account_statement(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return LG.account_statement(LG.run_replay(_db(spark, root, store)))


def ledger_closing_balances(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return LG.closing_balances(LG.run_replay(_db(spark, root, store)))


def ledger_conservation(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    db = _db(spark, root, store)
    return LG.conservation(db, LG.run_replay(db))


def ledger_rounds(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return LG.ledger_rounds(LG.run_replay(_db(spark, root, store)))


def apply_requests(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    result = command_stream.apply_requests(_db(spark, root, store))
    versions = VersionedStore(spark, store or work_dir(spark, "apply_requests"))
    version = (versions.latest() or 0) + 1
    versions.publish(version, {"outcomes": result.outcomes, "quarantine": result.quarantine,
                               **result.tables}, note=f"ledger_rounds={result.ledger_rounds}")
    return versions.read("outcomes", version)


# -- layout and SQL ---------------------------------------------------------------------

def cluster_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return layout.cluster_tables(_db(spark, root, store), work_dir(spark, "cluster_tables"))


def sql_surface(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return surface.surface_summary(_db(spark, root, store))
