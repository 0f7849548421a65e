"""Loads that build on each other through one store."""

import pytest
from pyspark.sql import functions as F

from guildhall import jobs
from guildhall.model import REFERENCES
from guildhall.plans.community_load import LOAD_COMMUNITY_SQL, LOOKUPS
from guildhall.sources.snapshots import VersionedStore
from guildhall.sources.tables import published_tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_community_load_equals_sql(spark, tmp_path, request, name):
    folder = request.getfixturevalue(name)
    store = str(tmp_path / "store")
    assert_same(jobs.load_community(spark, folder, store), duck(folder), LOAD_COMMUNITY_SQL)
    db = published_tables(spark, "/nowhere", store)
    for table, column, target, key in REFERENCES:
        if target not in LOOKUPS:
            known = db.table(target).select(F.col(key).alias(column))
            assert db.table(table).filter(F.col(column).isNotNull()).join(known, column, "left_anti").count() == 0
    with pytest.raises(ValueError, match="already holds"):
        jobs.load_community(spark, folder, store)


def test_interrupted_community_load_shows_nothing(spark, tmp_path, small_dir, monkeypatch):
    store = str(tmp_path / "store")

    def stop(*args, **kwargs):
        raise OSError("lost the store")

    with monkeypatch.context() as patch:
        patch.setattr("guildhall.sources.snapshots.touch", stop)
        with pytest.raises(OSError):
            jobs.load_community(spark, small_dir, store)
    assert VersionedStore(spark, store).latest() is None
    assert jobs.load_community(spark, small_dir, store).count() > 10


def test_users_then_posts_then_feed(spark, tmp_path, small_dir):
    """Posts of accounts that the store rejected do not land, and the feed reads what did."""
    store = str(tmp_path / "store")
    users = jobs.ingest_users(spark, small_dir, store=store)
    jobs.ingest_servers(spark, small_dir, store=store)
    posts = jobs.post_messages(spark, small_dir, store=store)
    gone = users.filter("outcome <> 'ok'").select("user_id")
    assert gone.count() > 0
    assert posts.join(gone, "user_id").filter("outcome = 'ok'").count() == 0
    db = published_tables(spark, small_dir, store)
    landed = posts.filter("outcome = 'ok'").count()
    assert db.posts.count() == landed and db.users.count() == users.filter("outcome = 'ok'").count()
    feed = jobs.visible_messages(spark, small_dir, store=store)
    assert 0 < feed.count() <= landed
    jobs.post_messages(spark, small_dir, store=store)
    jobs.ingest_users(spark, small_dir, store=store)
    again = published_tables(spark, small_dir, store)
    assert again.posts.count() == landed and again.users.count() == db.users.count()
