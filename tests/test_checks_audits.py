"""Data-quality checks, audits and analytics against DuckDB statements of the rules."""

import math

import pytest

from guildhall.operators import constraints as C
from guildhall.plans import search as S
from guildhall.sources.tables import Tables
IDS = ["not_null", "lengths", "enums", "unique", "foreign_keys", "predicates", "quality",
       "audit_posts", "unverified", "repeat_deletes", "cross_server", "nonmember",
       "dup_balances", "one_sided", "destroyed", "reconcile", "overview", "daily",
       "activity", "dm_threads", "gift_spend", "transfer_pairs", "latest_posts",
       "standing", "hot_accounts", "retention", "search", "export"]


def test_odd_data_has_violations(odd_db):
    counts = {(r.table_name, r.check_name): r.violations
              for r in C.violation_counts(C.run_checks(odd_db)).collect()}
    assert counts[("users", "duplicate")] > 0
    assert counts[("users", "bad_enum")] > 0
    assert counts[("posts", "too_long")] > 0
    assert counts[("memberships", "foreign_key")] > 0


def test_search_index_grows_in_partitions(spark, monkeypatch, tmp_path):
    """More text gives more partitions, and words are counted within each post (texts made up for the test)."""
    monkeypatch.setattr(S, "PART_CHARS", 10)
    posts = spark.createDataFrame(
        [(1, 7, "b a B c b", False), (1, 7, "b a B c b", False), (2, 7, "?! ...", None), (3, 8, "c", False),
         (4, 8, "gone", True), (5, 8, None, False), (6, 9, "many other words stand here", None)],
        "message_id long, server_id long, message string, is_deleted boolean")
    db = Tables(spark, None, {"posts": posts})
    parts = S.partitions_for(db)
    index = S.write_index(S.postings(db, parts), str(tmp_path / "index"), parts)
    assert parts == 6 and len(index.inputFiles()) > 1
    got = {(r.word, r.message_id): r.uses for r in index.collect()}
    assert got == {("a", 1): 1, ("b", 1): 3, ("c", 1): 1, ("c", 3): 1} | {
        (word, 6): 1 for word in ("many", "other", "words", "stand", "here")}
