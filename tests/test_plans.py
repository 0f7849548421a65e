"""Physical plans: no cartesian products, pushed filters and pruned columns."""

import pytest

from guildhall.operators import constraints as C
from guildhall.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_key_report_pushes_filter_to_scan(small_db):
    plan = _plan(R.server_members(small_db, 42))
    scan = [line for line in plan.splitlines() if "memberships" in line][0]
    assert "EqualTo(server_id,42)" in scan.split("PushedFilters:")[1]


def test_scan_reads_only_needed_columns(small_db):
    plan = _plan(R.user_balances(small_db))
    assert "ReadSchema: struct<user_id:bigint,balance:decimal(8,2)>" in plan
    assert "ReadSchema: struct<user_id:bigint,username:string>" in plan


def test_role_lookup_is_broadcast(small_db):
    plan = _plan(R.user_servers(small_db))
    assert "BroadcastHashJoin" in plan


def test_references_read_each_table_once(small_db):
    plan = _plan(C.check_foreign_keys(small_db))
    for table in ("users", "servers", "memberships", "gift_sends"):
        assert plan.count(f"{table}.parquet") == 1, table
