"""Job entry points: published versions, quarantine and all-or-nothing loads."""

import pytest

from guildhall import jobs
from guildhall.session import checkpoint_root
from guildhall.sources.snapshots import VersionedStore
from guildhall.sources.tables import published_tables


def test_load_quarantines_and_publishes(spark, odd_dir):
    out = jobs.ingest_users(spark, odd_dir)
    base = out.inputFiles()[0].split("/v000001/")[0]
    store = VersionedStore(spark, base)
    assert store.latest() == 1
    accepted = store.read("users").count()
    rejected = store.read("quarantine").count()
    assert accepted + rejected == out.count()
    assert rejected == out.filter("outcome <> 'ok'").count() > 0


def test_fail_mode_publishes_nothing(spark, odd_dir):
    with pytest.raises(jobs.RejectedBatch):
        jobs.ingest_users(spark, odd_dir, on_error="fail")


def test_jobs_go_on_from_a_published_store(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    opened = jobs.open_balances(spark, odd_dir, store=store).filter("outcome = 'ok'").count()
    sent = jobs.transfer_points(spark, odd_dir, store=store).filter("outcome = 'ok'").count()
    base, after = published_tables(spark, odd_dir, str(tmp_path / "none")), published_tables(spark, odd_dir, store)
    assert after.balances.count() == base.balances.count() + opened
    assert after.balances.select("balance_id").distinct().count() == after.balances.count()
    assert after.transfers.count() == base.transfers.count() + sent
    assert jobs.user_balances(spark, odd_dir, store=store).count() > jobs.user_balances(spark, odd_dir).count()


def test_cluster_needs_a_shared_checkpoint_folder():
    class Unset:
        """Stands for a session on a cluster without a checkpoint folder."""
        master = "spark://example:7077"
        conf = {}

        def getCheckpointDir(self):
            return None

    session = Unset()
    session.sparkContext = session
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
