"""Clustered rewrites keep every row; the SQL surface agrees with the DataFrame reports."""

import os
import tempfile

import pyarrow.parquet as pq

from guildhall.plans import layout, reports, sql_surface


def test_cluster_tables_keeps_rows_and_sorts(spark, odd_db):
    out = tempfile.mkdtemp(prefix="cluster-")
    counts = {r.table_name: r.rows for r in layout.cluster_tables(odd_db, out).collect()}
    for name in layout.CLUSTER_KEYS:
        assert counts[name] == odd_db.table(name).count()
    posts = spark.read.parquet(f"{out}/posts")
    assert sorted(map(tuple, posts.collect()), key=repr) == sorted(
        map(tuple, odd_db.posts.collect()), key=repr)
    files = [f for f in os.listdir(f"{out}/users") if f.endswith(".parquet")]
    ids = pq.read_table(os.path.join(out, "users", files[0])).column("user_id").to_pylist()
    assert ids == sorted(ids)


def test_sql_surface_matches_reports(spark, odd_db):
    sql_surface.register(odd_db)
    via_sql = spark.sql(
        "SELECT k.server_id, m.user_id, m.username, m.has_role FROM "
        "(SELECT DISTINCT server_id FROM memberships WHERE server_id IS NOT NULL) k, "
        "LATERAL server_members_of(k.server_id) m")
    assert sorted(map(tuple, via_sql.collect())) == sorted(
        map(tuple, reports.server_members(odd_db).collect()))
    assert spark.sql("SELECT count(*) FROM visible_messages").first()[0] == \
        reports.visible_messages(odd_db).count()
    summary = {r.object: r.rows for r in sql_surface.surface_summary(odd_db).collect()}
    assert summary["points_log"] == reports.points_log(odd_db).count()
