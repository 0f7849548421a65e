"""Friend-graph analytics against DuckDB statements over the same edges."""

import pytest

from guildhall.plans import graph as G
from guildhall.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("fn,sql", [(G.mutual_friends, G.MUTUAL_FRIENDS_SQL),
                                    (G.friend_components, G.FRIEND_COMPONENTS_SQL)],
                         ids=["mutual", "components"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_graph_matches_sql(fn, sql, which, small_db, odd_db, small_dir, odd_dir):
    db, path = (small_db, small_dir) if which == "small" else (odd_db, odd_dir)
    assert_same(fn(db), duck(path), sql)


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_server_suggestions_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(G.server_suggestions(Tables(spark, folder)), duck(folder), G.SERVER_SUGGESTIONS_SQL)


def test_server_suggestions_around_a_very_popular_friend(spark):
    """User 0 is everyone's friend and in 12 servers; server 3 is guarded and user 1 unverified."""
    n = 400
    users = spark.createDataFrame([(i, i != 1) for i in range(n)], "user_id long, verified boolean")
    servers = spark.createDataFrame([(s, "Level 2" if s == 3 else None) for s in range(12)],
                                    "server_id long, security_level string")
    members = spark.createDataFrame([(0, s) for s in range(12)] + [(2, 0), (3, 11)], "user_id long, server_id long")
    edges = [(0, i) for i in range(n)] + [(i, 0) for i in range(n)] + [(1, 3), (1, 3), (5, 999)]
    friends = spark.createDataFrame(edges, "user_1_id long, user_2_id long")
    db = Tables(spark, None, {"users": users, "servers": servers, "memberships": members, "friendships": friends})
    found = {}
    for row in G.server_suggestions(db).orderBy("user_id", "rank").collect():
        found.setdefault(row.user_id, []).append((row.server_id, row.friends))
    assert found.pop(1) == [(11, 2), *((s, 1) for s in (0, 1, 2, 4, 5, 6, 7, 8, 9))]
    assert found.pop(2) == [(s, 1) for s in range(1, 11)]
    assert len(found) == n - 3 and all(f == [(s, 1) for s in range(10)] for f in found.values())
