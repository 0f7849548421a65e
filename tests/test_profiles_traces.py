"""Profiles over time, conversations, erased accounts and traced points."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from guildhall import jobs
from guildhall.plans import conversations, erasure, point_traces
from guildhall.sources.tables import Tables, published_tables
from guildhall.streaming import jobs as stream_jobs

FOLDERS = pytest.mark.parametrize("name", ["small_dir", "odd_dir"])


def test_erased_accounts_are_gone_and_the_rest_is_unchanged(spark, tmp_path, odd_dir):
    store = str(tmp_path / "store")
    before = Tables(spark, odd_dir)
    gone = {r[0] for r in erasure.selected_accounts(before).collect()}
    assert jobs.erase_accounts(spark, odd_dir, store=store).count() > len(gone) > 0
    after = published_tables(spark, odd_dir, store)
    for table, columns in erasure.NAMING.items():
        named = F.coalesce(*[F.when(F.col(c).isin(gone), F.col(c)) for c in columns])
        untouched = before.table(table).filter(named.isNull())
        assert untouched.exceptAll(after.table(table)).isEmpty()
        kept = untouched.count() if table in erasure.REMOVED else before.table(table).count()
        assert after.table(table).count() == kept
    assert jobs.erase_accounts(spark, odd_dir, store=store).isEmpty()


def _trace(transfers, holders, sources):
    """Follow the log one transfer at a time."""
    hops, found = {s: 0 for s in sources}, {}
    for number, sender, receiver, amount in sorted(transfers, key=lambda t: t[0]):
        if None in (sender, receiver) or amount <= 0 or sender == receiver or receiver not in holders or sender not in hops:
            continue
        if receiver not in hops:
            hops[receiver] = hops[sender] + 1
            found[receiver] = [number, hops[receiver], Decimal(0)]
        if receiver in found:
            found[receiver][2] += amount
    return {(user, *rest) for user, rest in found.items()}


@FOLDERS
def test_traced_points_equal_the_log_read_in_order(spark, request, name):
    db = Tables(spark, request.getfixturevalue(name))
    holders = {r[0] for r in db.balances.select("user_id").collect()}
    transfers = [tuple(r) for r in db.transfers.collect()]
    sources = {r[0] for r in db.users.filter("NOT verified").collect()} & holders
    assert set(map(tuple, point_traces.trace_points(db).collect())) == _trace(transfers, holders, sources)


def test_traced_points_on_long_ways(spark):
    rng = random.Random(5)
    log = [(i, *rng.sample(range(40), 2), Decimal(rng.randrange(3))) for i in range(300)]
    db = Tables(spark, frames={
        "transfers": spark.createDataFrame(log, "transfer_id long, sender_id long, receiver_id long, amount_sent decimal(8,2)"),
        "balances": spark.createDataFrame([(i, i, Decimal(1)) for i in range(35)], "balance_id long, user_id long, balance decimal(8,2)")})
    expected = _trace(log, set(range(35)), {3})
    assert max(row[2] for row in expected) > 3
    assert set(map(tuple, point_traces.trace_points(db, [3]).collect())) == expected


def test_breaches_before_and_after_the_command_stream(spark, odd_dir):
    got = {(r["table_name"], r["check_name"]): (r["before"], r["after"])
           for r in stream_jobs.quality_drift(spark, odd_dir).collect()}
    report = {(r["table_name"], r["check_name"]): r["violations"] for r in jobs.quality_report(spark, odd_dir).collect()}
    assert {key: got[key][0] for key in report} == report and len(got) == len(report) + 8
    assert got["posts", "audit_posts"][0] == jobs.audit_posts(spark, odd_dir).count()
    assert got["memberships", "audit_unverified_members"][0] == jobs.audit_unverified_members(spark, odd_dir).count()
    assert any(before != after for before, after in got.values())
