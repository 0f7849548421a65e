"""guildhall: Spark jobs for chat-community data.

The package loads and validates the community tables (accounts, servers,
memberships, posts, direct messages, friendships and a points-and-gifts
economy), applies ordered command requests (joins, friendships, balance
openings, transfers, gifts and message deletions) with exact per-request
outcomes, and produces member, feed, moderation, balance and data-quality
reports.  Every job is a DataFrame plan; nothing is pulled to the driver.
"""

import sys

from pyspark import cloudpickle

from guildhall.session import build_session, work_dir
from guildhall.sources.tables import Tables, published_tables

__all__ = ["Tables", "build_session", "published_tables", "work_dir"]

# Functions of this package travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
