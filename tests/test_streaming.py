"""Streaming jobs equal their batch jobs, whatever the micro-batch boundaries."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from guildhall.plans import commands as M
from guildhall.sources.tables import published_tables
from guildhall.streaming import jobs as S


def _split(src: str, dest: str, table: str, parts: int, order: str | None = None,
           first: int = 0, last: int | None = None) -> None:
    """Write the table as numbered delivery files, in arrival (or ``order``) order."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(dest, exist_ok=True)
    for i in range(first, parts if last is None else last):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(dest, f"{table}-{i:05d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(params=[2, 5])
def landing(request, tmp_path, odd_dir):
    """Requests as they lie in the table, which is not in seq order."""
    dest = str(tmp_path / "landing")
    _split(odd_dir, dest, "requests", request.param)
    return dest


def _same_rows(got, want):
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_stream_admission_equals_batch(spark, odd_db, odd_dir, landing, tmp_path):
    got = S.admission_labels(spark, odd_dir, landing, str(tmp_path / "out"), max_files=1)
    joins = M.requests_of(odd_db, "join").select("seq", "user_id", "server_id")
    _same_rows(got, M.admission_gate(joins, odd_db).select(
        "seq", "user_id", "server_id",
        F.when(F.col("gated"), "gated").otherwise("passed").alias("label")))


def test_stream_friendships_equals_batch(spark, odd_db, odd_dir, landing, tmp_path):
    out = str(tmp_path / "out")
    got = S.friendship_stream(spark, odd_dir, landing, out, max_files=1)
    want = M.add_friendships(odd_db)
    _same_rows(got, want.outcomes)
    _same_rows(S.tables_after(spark, odd_dir, out).friendships, want.tables["friendships"])


def test_stream_deletes_equals_batch(spark, odd_db, odd_dir, landing, tmp_path):
    out = str(tmp_path / "out")
    got = S.delete_stream(spark, odd_dir, landing, out, max_files=1)
    want = M.delete_messages(odd_db)
    _same_rows(got, want.outcomes)
    after = S.tables_after(spark, odd_dir, out)
    _same_rows(after.audit_logs, want.tables["audit_logs"])
    _same_rows(after.posts.filter("is_deleted").select("message_id"),
               want.tables["posts"].filter("is_deleted").select("message_id"))


def test_stored_posts_arriving_again_add_nothing(spark, odd_dir, tmp_path):
    """A restarted stream goes on, and a new one leaves out what the store has."""
    landing = str(tmp_path / "posts")
    _split(odd_dir, landing, "posts", 3)
    store = str(tmp_path / "store")
    first = S.land_posts(spark, odd_dir, landing, str(tmp_path / "one"), max_files=1, store=store)
    landed = first.filter("outcome = 'ok'").count()
    assert published_tables(spark, odd_dir, store).posts.count() == landed > 0
    S.land_posts(spark, odd_dir, landing, str(tmp_path / "one"), max_files=1, store=store)
    again = S.land_posts(spark, odd_dir, landing, str(tmp_path / "two"), store=store)
    assert again.filter("outcome = 'ok'").count() == 0
    assert published_tables(spark, odd_dir, store).posts.count() == landed
