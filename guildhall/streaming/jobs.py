"""Streaming jobs: admission labels, post landing and the command streams.

Each job reads its input folder as a stream (one micro-batch per file when
``max_files`` is 1) and runs until the available files are consumed
(``availableNow``); started again with the same output folder it resumes
from its checkpoint.  Admission labels go through a Parquet sink,
whose commit log makes them exactly-once.  The command jobs decide each micro-batch as
their batch jobs do, over the tables that earlier requests left (see
``micro_batches``).  Outcomes, tables and ids equal those of the batch job over the
whole input, in whatever order and portions the requests arrive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.model import SPECS
from guildhall.operators import ledger as L
from guildhall.plans import analytics, command_stream, drift, ingest, profiles
from guildhall.plans import commands as M
from guildhall.plans import ledger as LG
from guildhall.session import work_dir
from guildhall.sources.snapshots import VersionedStore
from guildhall.sources.tables import Tables, published_tables, stored_table
from guildhall.streaming.micro_batches import CommandLog, Step, run_batches, settings, table_stream

#: Columns of what the command streams add to the stored tables.
ADDED = {
    "requests": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SPECS["requests"].schema),
    "memberships": "user_id bigint, server_id bigint, role_id bigint",
    "friendships": "edge_id bigint, user_1_id bigint, user_2_id bigint",
    "audit_logs": ("audit_id bigint, message_id bigint, deleted_of_id bigint, "
                   "deleted_by_id bigint, server_id bigint"),
    "transfers": "transfer_id bigint, sender_id bigint, receiver_id bigint, amount_sent decimal(8,2)",
    "gift_sends": "gift_id bigint, sender_id bigint, receiver_id bigint, gift_type string",
    "closing": "source string, ref_id bigint, user_id bigint, balance_cents bigint, seq bigint",
    "first_seqs": "kind string, seq bigint",
    "flagged": "message_id bigint",
    "quarantine": "seq bigint, kind string",
}
#: Keeps the keys of a stream's state on disk and checkpoints what changed in them.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FRIEND_OUTCOMES = "seq bigint, user_1_id bigint, user_2_id bigint, outcome string"
DELETE_OUTCOMES = ("seq bigint, message_id bigint, deleter_id bigint, server_id bigint, "
                   "author_id bigint, outcome string")
LEDGER_OUTCOMES = ("seq bigint, kind string, user_id bigint, peer_id bigint, "
                   "amount decimal(12,2), outcome string")
OUTCOMES = "seq bigint, kind string, outcome string"


def _paths(out: str) -> tuple[str, str]:
    out = out.rstrip("/")
    return f"{out}/checkpoint", f"{out}/versions"


# -- stateless ------------------------------------------------------------------------

def admission_labels(spark: SparkSession, root: str, source: str, out: str,
                     max_files: int | None = None) -> DataFrame:
    """Label each arriving join request passed or gated; no state is kept."""
    db = Tables(spark, root)
    joins = (table_stream(spark, source, "requests", max_files)
             .filter(F.col("kind") == "join").select("seq", "user_id", "server_id"))
    labeled = M.admission_gate(joins, db).select(
        "seq", "user_id", "server_id",
        F.when(F.col("gated"), F.lit("gated")).otherwise(F.lit("passed")).alias("label"))
    return _landed(labeled, out, "labels")


def _landed(rows: DataFrame, out: str, name: str) -> DataFrame:
    """Append the rows of a stream to ``out/name``, each exactly once; returns all that landed so far."""
    query = (rows.writeStream.format("parquet").option("path", f"{out}/{name}")
             .option("checkpointLocation", _paths(out)[0]).trigger(availableNow=True).start())
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out}/{name}")


def profile_stream(spark: SparkSession, root: str, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Land profile changes as they arrive, then derive every profile from all that landed.

    Only the times of the changes decide, so late, repeated and unordered ones do no harm.  Each run
    publishes ``users``, the values that were replaced (``earlier_values``) and the invalid changes (``quarantine``).
    """
    users = Tables(spark, root).users
    landed = _landed(table_stream(spark, source, "profile_changes", max_files), out, "changes")
    versions = VersionedStore(spark, _paths(out)[1])
    version = (versions.latest() or 0) + 1
    judged = versions.write(version, {"judged": profiles.judge_changes(landed, users)})["judged"]
    valid = judged.filter("outcome = 'ok'")
    current = versions.write(version, {"profiles": profiles.current_profiles(users, valid)})["profiles"]
    versions.publish(version, {"users": current.drop("last_changed"), "quarantine": judged.filter("outcome <> 'ok'"),
                               "earlier_values": profiles.earlier_values(users, valid)})
    return current.select("user_id", *profiles.FIELDS, "last_changed")


def land_posts(spark: SparkSession, root: str, source: str, out: str,
               max_files: int | None = None, now: dt.datetime = ingest.DEFAULT_NOW,
               store: str | None = None) -> DataFrame:
    """Land posts as they arrive; a redelivery in a later micro-batch adds nothing.

    Redeliveries are dropped by ``dropDuplicates`` on message_id.  Its keys live in RocksDB on
    local disks, and checkpoints hold their changes only, so neither memory nor
    checkpoints grow with all posts ever seen.  Each micro-batch then gets the same rules as the batch load.
    With ``store``, posts that are stored there already are left out, and the accepted ones are added to its table ``posts``.
    """
    db = published_tables(spark, root, store) if store else Tables(spark, root)
    held = stored_table(spark, store, "posts") if store else None
    posts = table_stream(spark, source, "posts", max_files).dropDuplicates(["message_id"])
    checkpoint, versions = _paths(out)
    log = VersionedStore(spark, versions)
    columns = [c for c in ingest.POST_COLUMNS if c != "outcome"]

    def step(batch: DataFrame, batch_id: int) -> None:
        if log.is_complete(batch_id + 1):
            return
        if held is not None:
            batch = batch.join(held.select("message_id"), "message_id", "left_anti")
        landed = log.write(batch_id + 1, {"outcomes": ingest.post_messages(db, now, posts=batch)})["outcomes"]
        log.publish(batch_id + 1, {"posts": landed.filter("outcome = 'ok'").select(*columns),
                                   "quarantine": landed.filter("outcome <> 'ok'")})

    with settings(spark, STATE_ON_DISK):
        run_batches(posts, checkpoint, step)
    paths = [log.version_path(version) for version in log.versions()]
    if store and paths:
        # A post counts as new until the store has it, so publishing again after a stop adds none twice.
        new = spark.read.parquet(*[f"{path}/posts" for path in paths])
        if held is not None:
            new = held.unionByName(new.join(held.select("message_id"), "message_id", "left_anti"))
        stored = VersionedStore(spark, store)
        stored.publish((stored.latest() or 0) + 1, {"posts": new})
    if not paths:
        return spark.createDataFrame([], _post_schema())
    return spark.read.parquet(*[f"{path}/outcomes" for path in paths])


def _post_schema() -> str:
    return ("message_id bigint, user_id bigint, server_id bigint, message string, "
            "attachment string, sent_at timestamp, is_deleted boolean, outcome string")


# -- command streams ------------------------------------------------------------------------

def _as_left(db: Tables, log: CommandLog, steps: list[Step], *names: str) -> Tables:
    """The stored tables with the rows that ``steps`` have added to tables ``names``."""
    return db.replace(**{
        name: db.table(name).select(*[part.split()[0] for part in ADDED[name].split(", ")])
        .unionByName(log.rows(name, ADDED[name], steps)) for name in names})


def _newest(changes: DataFrame) -> DataFrame:
    """The last change of every balance row."""
    last = F.max_by(F.struct("user_id", "balance_cents", "seq"), "seq").alias("_")
    return changes.groupBy("source", "ref_id").agg(last).select("source", "ref_id", "_.*")


def _first_seqs(requests: DataFrame) -> DataFrame:
    """The first seq of each kind, from which new rows take their ids."""
    return requests.groupBy("kind").agg(F.min("seq").alias("seq"))


COMPACT = {"closing": _newest, "first_seqs": _first_seqs}


def _changed_balances(replay: LG.Replay) -> DataFrame:
    """Balance rows that requests touched or opened, with the seq of the last one."""
    touched = replay.legs.groupBy("row").agg(F.max("seq").alias("seq"))
    return replay.closing.join(touched, "row").select("source", "ref_id", "user_id", "balance_cents", "seq")


def _closing(db: Tables, log: CommandLog, steps: list[Step]) -> DataFrame:
    """Every balance row as ``steps`` left it."""
    changed = _newest(log.rows("closing", ADDED["closing"], steps)).drop("seq")
    stored = L.balance_rows(db.balances).select("source", "ref_id", "user_id", F.col("init_cents").alias("balance_cents"))
    return stored.join(changed, ["source", "ref_id"], "left_anti").unionByName(changed)


def _balance_rows(db: Tables, log: CommandLog, steps: list[Step]) -> DataFrame:
    return _closing(db, log, steps).select(
        "source", "ref_id", "user_id", F.col("balance_cents").alias("init_cents"),
        F.lit(L.NO_SEQ).cast("long").alias("opened_at"))


def _run(spark: SparkSession, root: str, source: str, out: str, max_files: int | None,
         kinds: tuple[str, ...] | None, outcomes: str,
         decide: Callable[[Tables, Tables, CommandLog, list[Step]], dict[str, DataFrame]]) -> DataFrame:
    """Apply the requests of ``kinds`` (default: all) as they arrive; returns their outcomes.

    ``decide(db, seen, log, steps)`` gets the stored tables twice: with the requests to
    apply, and with the first requests of each kind so far, from which new rows take their ids.
    """
    db = Tables(spark, root)
    reqs = table_stream(spark, source, "requests", max_files)
    if kinds:
        reqs = reqs.filter(F.col("kind").isin(*kinds))
    checkpoint, versions = _paths(out)
    log = CommandLog(spark, versions)
    schemas = {**ADDED, "outcomes": outcomes}

    def step(batch: DataFrame, batch_id: int) -> None:
        def tables(requests: DataFrame, steps: list[Step]) -> dict[str, DataFrame]:
            first = _first_seqs(requests).checkpoint()
            seen = log.rows("first_seqs", ADDED["first_seqs"], steps).unionByName(first)
            return {"first_seqs": first, **decide(db.replace(requests=requests), db.replace(requests=seen), log, steps)}
        log.apply(batch, batch_id, schemas, tables, COMPACT)

    run_batches(reqs, checkpoint, step)
    return log.rows("outcomes", outcomes)


def friendship_stream(spark: SparkSession, root: str, source: str, out: str,
                      max_files: int | None = None) -> DataFrame:
    """Apply befriend requests as they arrive; edges accepted earlier carry forward."""
    def decide(db, seen, log, steps):
        outcomes = M.classify_friendships(_as_left(db, log, steps, "friendships")).checkpoint()
        return {"outcomes": outcomes, "friendships": M.new_edges(seen, outcomes)}

    return _run(spark, root, source, out, max_files, ("befriend",), FRIEND_OUTCOMES, decide)


def delete_stream(spark: SparkSession, root: str, source: str, out: str,
                  max_files: int | None = None) -> DataFrame:
    """Apply delete requests as they arrive: flag posts and append audit rows per batch."""
    def decide(db, seen, log, steps):
        outcomes = M.classify_deletes(db).checkpoint()
        return {"outcomes": outcomes, "audit_logs": M.audit_rows(seen, outcomes),
                "flagged": M.flagged_posts(outcomes)}

    return _run(spark, root, source, out, max_files, ("delete",), DELETE_OUTCOMES, decide)


def ledger_stream(spark: SparkSession, root: str, source: str, out: str,
                  max_files: int | None = None) -> DataFrame:
    """Apply openings, transfers and gifts as they arrive; balances carry forward."""
    def decide(db, seen, log, steps):
        replay = LG.run_replay(db, rows=_balance_rows(db, log, steps))
        replay.outcomes = replay.outcomes.checkpoint()
        return {"outcomes": LG.ledger_outcomes(replay), "closing": _changed_balances(replay),
                **LG.new_log_rows(seen, replay.outcomes)}

    return _run(spark, root, source, out, max_files, LG.LEDGER_KINDS, LEDGER_OUTCOMES, decide)


def request_stream(spark: SparkSession, root: str, source: str, out: str,
                   max_files: int | None = None) -> DataFrame:
    """Apply the whole command stream as it arrives, carrying every table forward."""
    def decide(db, seen, log, steps):
        outcomes, accepted, friends, replay, deletes, unknown = command_stream.classify_all(
            _as_left(db, log, steps, "memberships", "friendships"), rows=_balance_rows(db, log, steps))
        return {"outcomes": outcomes, "closing": _changed_balances(replay),
                "memberships": accepted.select("user_id", "server_id", "role_id"),
                "friendships": M.new_edges(seen, friends),
                "audit_logs": M.audit_rows(seen, deletes), "flagged": M.flagged_posts(deletes),
                "quarantine": unknown.select("seq", "kind"),
                **LG.new_log_rows(seen, replay.outcomes.checkpoint())}

    return _run(spark, root, source, out, max_files, None, OUTCOMES, decide)


def tables_after(spark: SparkSession, root: str, out: str) -> Tables:
    """The tables as a command stream in ``out`` left them: stored rows plus accepted changes."""
    db = Tables(spark, root)
    log = CommandLog(spark, _paths(out)[1])
    steps = log.steps()
    if not steps:
        return db
    held = set(log.store.tables_in(steps[-1].version))
    after = _as_left(db, log, steps, *sorted(
        held & {"memberships", "friendships", "audit_logs", "transfers", "gift_sends"}))
    if "closing" in held:
        seen = db.replace(requests=log.rows("first_seqs", ADDED["first_seqs"], steps))
        after = after.replace(balances=LG.balance_table(seen, _closing(db, log, steps)))
    if "flagged" in held:
        after = after.replace(posts=M.flag_posts(db.posts, log.rows("flagged", ADDED["flagged"], steps)))
    return after


def publish_tables(spark: SparkSession, root: str, out: str, store: str) -> Tables:
    """Write the tables that a command stream changed as the next version of ``store``."""
    after = tables_after(spark, root, out)
    versions = VersionedStore(spark, store)
    changed = ("memberships", "friendships", "audit_logs", "transfers", "gift_sends", "balances", "posts")
    versions.publish((versions.latest() or 0) + 1, {name: after.table(name) for name in changed})
    return published_tables(spark, root, store)


# -- jobs over one folder of tables ---------------------------------------

def stream_admission(spark: SparkSession, root: str) -> DataFrame:
    return admission_labels(spark, root, root, work_dir(spark, "stream_admission"))


def stream_posts(spark: SparkSession, root: str, now: dt.datetime = ingest.DEFAULT_NOW,
                 store: str | None = None) -> DataFrame:
    return land_posts(spark, root, root, work_dir(spark, "stream_posts"), now=now, store=store)


def stream_friendships(spark: SparkSession, root: str) -> DataFrame:
    return friendship_stream(spark, root, root, work_dir(spark, "stream_friendships"))


def stream_deletes(spark: SparkSession, root: str) -> DataFrame:
    return delete_stream(spark, root, root, work_dir(spark, "stream_deletes"))


def stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger_stream(spark, root, root, work_dir(spark, "stream_ledger"))


def stream_requests(spark: SparkSession, root: str) -> DataFrame:
    return request_stream(spark, root, root, work_dir(spark, "stream_requests"))


def accounts_after_stream(spark: SparkSession, root: str) -> DataFrame:
    """Where every account stands once all requests of the stream are applied."""
    out = work_dir(spark, "accounts_after_stream")
    request_stream(spark, root, root, out)
    return analytics.account_standing(publish_tables(spark, root, out, f"{out}/tables"))


def update_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profile_stream(spark, root, root, work_dir(spark, "update_profiles"))


def quality_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaches before and after the command stream; those found only after it are written with their check."""
    out = work_dir(spark, "quality_drift")
    request_stream(spark, root, root, out)
    after = publish_tables(spark, root, out, f"{out}/tables")
    versions = VersionedStore(spark, f"{out}/findings")
    found = versions.write(1, {"before": drift.breaches(Tables(spark, root)), "after": drift.breaches(after)})
    versions.publish(1, {"only_after": drift.only_after(found["before"], found["after"])})
    return drift.compare(found["before"], found["after"])
