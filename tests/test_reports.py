"""Reports against DuckDB statements of the same rules, on clean and odd data."""

import pytest

from guildhall.plans import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.server_members, R.SERVER_MEMBERS_SQL),
    (R.user_friends, R.USER_FRIENDS_SQL),
    (R.user_servers, R.USER_SERVERS_SQL),
    (R.moderation_log, R.MODERATION_LOG_SQL),
    (R.points_log, R.POINTS_LOG_SQL),
    (R.gift_log, R.GIFT_LOG_SQL),
    (R.user_balances, R.USER_BALANCES_SQL),
    (R.balance_search, R.BALANCE_SEARCH_SQL),
    (R.visible_messages, R.VISIBLE_MESSAGES_SQL),
    (R.sent_gifts, R.SENT_GIFTS_SQL),
    (R.sent_points, R.SENT_POINTS_SQL),
    (R.username_lookup, R.USERNAME_LOOKUP_SQL),
    (R.server_level_lookup, R.SERVER_LEVEL_LOOKUP_SQL),
    (R.resolve_names, R.RESOLVE_NAMES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(fn, sql, which, small_db, odd_db, small_dir, odd_dir):
    db, path = (small_db, small_dir) if which == "small" else (odd_db, odd_dir)
    assert_same(fn(db), duck(path), sql)


def test_per_key_form_filters(small_db):
    some = small_db.memberships.filter("role_id = 3").first()
    rows = R.server_members(small_db, some["server_id"]).collect()
    assert rows and all(r["server_id"] == some["server_id"] for r in rows)
