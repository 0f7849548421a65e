"""Rule breaches of two states of the tables side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.operators import constraints
from guildhall.plans import audits
from guildhall.sources.tables import Tables

#: Audits with the table whose rows they question.
AUDITS = [
    ("posts", audits.audit_posts), ("memberships", audits.audit_unverified_members),
    ("friendships", audits.audit_one_sided_friendships), ("balances", audits.audit_duplicate_balances),
    ("transfers", audits.audit_destroyed_points), ("audit_logs", audits.audit_repeat_deletes),
    ("audit_logs", audits.audit_cross_server_deletes), ("audit_logs", audits.audit_nonmember_deletes),
]


def breaches(db: Tables) -> DataFrame:
    """Every finding of every check and audit: table, check, details as JSON, and the rows it counts for."""
    checks = constraints.run_checks(db)
    parts = [df.withColumn("_rows", F.col("rows") if name in ("duplicate", "foreign_key") else F.lit(1))
             .withColumn("check_name", F.lit(name)) for name, df in checks.items()]
    parts += [audit(db).withColumns({"table_name": F.lit(table), "check_name": F.lit(audit.__name__), "_rows": F.lit(1)})
              for table, audit in AUDITS]
    return reduce(DataFrame.unionByName, [part.select(
        "table_name", "check_name", F.col("_rows").cast("long").alias("rows"),
        F.to_json(F.struct(*[c for c in part.columns if c not in ("table_name", "check_name", "_rows")])).alias("detail"))
        for part in parts])


def compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Violations per table and check in both states, also where there are none."""
    pairs = before.sparkSession.createDataFrame(
        [(t, c) for c, tables in constraints.CHECK_TABLES.items() for t in tables]
        + [(t, audit.__name__) for t, audit in AUDITS], "table_name string, check_name string")
    both = before.select("table_name", "check_name", F.col("rows").alias("before"), F.lit(0).alias("after")).unionByName(
        after.select("table_name", "check_name", F.lit(0).alias("before"), F.col("rows").alias("after")))
    counts = both.groupBy("table_name", "check_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    return F.broadcast(pairs).join(counts, ["table_name", "check_name"], "left").na.fill(0, ["before", "after"])


def only_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """Findings that the first state does not have."""
    return after.join(before, ["table_name", "check_name", "detail"], "left_anti")
