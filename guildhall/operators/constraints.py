"""Declared table rules as data-quality operators.

Parquet tables enforce none of the declared keys, limits or label sets, so
each rule is a query that returns the violating rows with a reason.  Each
check scans a table once: the per-column tests of one table are folded into
one array of violations and exploded, instead of one scan per column.
Grouping checks (unique values, dangling references) aggregate before they
join, so a value held by millions of rows costs one partial count per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.functions.rules import over_limit
from guildhall.model import GIFT_LABELS, PREDICATES, REFERENCES, ROLE_IDS, SPECS
from guildhall.sources.tables import Tables

NOT_NULL_TABLES = ["users", "servers", "posts", "direct_messages", "balances", "transfers"]
LENGTH_TABLES = ["users", "servers", "posts", "direct_messages"]
ENUM_COLUMNS = [
    ("users", "badge"), ("users", "status"), ("servers", "security_level"),
    ("gift_sends", "gift_type"), ("requests", "gift_type"),
]
UNIQUE_COLUMNS = [("users", "username"), ("servers", "server_name")]

# Which tables each check covers; the report lists every pair, even with no violation.
CHECK_TABLES = {
    "not_null": NOT_NULL_TABLES,
    "too_long": LENGTH_TABLES,
    "bad_enum": sorted({t for t, _ in ENUM_COLUMNS}),
    "duplicate": sorted({t for t, _ in UNIQUE_COLUMNS}),
    "foreign_key": sorted({t for t, *_ in REFERENCES}),
    "predicate": sorted({t for t, *_ in PREDICATES}),
}


def _rows(db: Tables, table: str) -> DataFrame:
    """A table with redelivered posts counted once."""
    return db.distinct_posts() if SPECS[table].dedupe_on else db.table(table)


def _explode_named(df: DataFrame, table: str, key: str, items: list) -> DataFrame:
    flagged = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (df.select(F.col(key).alias("row_id"), F.explode(flagged).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.*"))


def check_not_null(db: Tables) -> DataFrame:
    """One row per row and required column holding null."""
    out = None
    for table in NOT_NULL_TABLES:
        spec = SPECS[table]
        items = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name")))
                 for c in spec.required]
        part = _explode_named(_rows(db, table), table, spec.key, items)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "row_id", "column_name")


def check_lengths(db: Tables) -> DataFrame:
    """Text values longer than their limit where the excess is not only spaces."""
    out = None
    for table in LENGTH_TABLES:
        spec = SPECS[table]
        items = [F.when(over_limit(c, n), F.struct(F.lit(c).alias("column_name"),
                                                   F.length(c).alias("chars")))
                 for c, n in spec.limits.items()]
        part = _explode_named(_rows(db, table), table, spec.key, items)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "row_id", "column_name", F.col("chars").cast("int"))


def check_enums(db: Tables) -> DataFrame:
    """Labels outside their declared sets; matching is exact and null passes."""
    out = None
    for table in sorted({t for t, _ in ENUM_COLUMNS}):
        spec = SPECS[table]
        items = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(spec.enums[c])),
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                 for t, c in ENUM_COLUMNS if t == table]
        part = _explode_named(_rows(db, table), table, spec.key, items)
        out = part if out is None else out.unionByName(part)
    return out.select("table_name", "row_id", "column_name", "value")


def check_unique_keys(db: Tables) -> DataFrame:
    """Values of unique columns held by two or more rows (nulls never collide)."""
    out = None
    for table, col in UNIQUE_COLUMNS:
        part = (db.table(table).filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "value", "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(db: Tables) -> DataFrame:
    """Reference values that point at nothing, for all declared references.

    Each table is read once: its references become (parent, column, value) rows, counted before any shuffle.
    The keys of all parents are stacked in the same way, so one join finds what is missing.  It is an outer
    join, since Spark would repeat an anti-join, and with it the scans of all parents, for every table.
    """
    counts, keys = [], []
    for table in dict.fromkeys(table for table, *_ in REFERENCES):
        values = F.array(*[
            F.struct(F.lit(target).alias("parent"), F.lit(column).alias("column_name"),
                     F.col(column).cast("string").alias("value")) for t, column, target, _ in REFERENCES if t == table])
        counts.append(_rows(db, table).select(F.lit(table).alias("table_name"), F.explode(values).alias("_"))
                      .select("table_name", "_.*").filter("value IS NOT NULL")
                      .groupBy("table_name", "column_name", "value", "parent").agg(F.count(F.lit(1)).alias("rows")))
    for target, key in {target: key for _, _, target, key in REFERENCES}.items():
        labels = {"roles": ROLE_IDS, "gift_catalogue": GIFT_LABELS}.get(target)
        rows = db.table(target).select(key) if labels is None else db.spark.createDataFrame([(v,) for v in labels], [key])
        keys.append(rows.select(F.lit(target).alias("parent"), F.col(key).cast("string").alias("value")))
    known = reduce(DataFrame.unionByName, keys).distinct().withColumn("known", F.lit(True))
    missing = reduce(DataFrame.unionByName, counts).join(known, ["parent", "value"], "left").filter("known IS NULL")
    return missing.select("table_name", "column_name", "value", "rows")


def check_predicates(db: Tables) -> DataFrame:
    """Rows breaking the declared row rules; a rule fails only when it is FALSE."""
    out = None
    for table, rule, cond in PREDICATES:
        part = (db.table(table).filter(~F.expr(cond))
                .select(F.lit(table).alias("table_name"),
                        F.col(SPECS[table].key).alias("row_id"), F.lit(rule).alias("rule")))
        out = part if out is None else out.unionByName(part)
    return out


def violation_counts(checks: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and check, from the results of the six checks.

    ``duplicate`` and ``foreign_key`` add up their ``rows`` column; the
    others count result rows.  Pairs with no violation report 0.
    """
    spark = next(iter(checks.values())).sparkSession
    parts = None
    for check, df in checks.items():
        weight = F.col("rows") if check in ("duplicate", "foreign_key") else F.lit(1)
        part = (df.groupBy("table_name").agg(F.sum(weight).cast("long").alias("violations"))
                .withColumn("check_name", F.lit(check)))
        parts = part if parts is None else parts.unionByName(part)
    pairs = spark.createDataFrame(
        [(t, c) for c, tables in CHECK_TABLES.items() for t in tables],
        "table_name string, check_name string")
    return (F.broadcast(pairs).join(parts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def run_checks(db: Tables) -> dict[str, DataFrame]:
    return {
        "not_null": check_not_null(db),
        "too_long": check_lengths(db),
        "bad_enum": check_enums(db),
        "duplicate": check_unique_keys(db),
        "foreign_key": check_foreign_keys(db),
        "predicate": check_predicates(db),
    }


def quarantine_rows(checks: dict[str, DataFrame]) -> DataFrame:
    """All violations in one table: table, check (the reason) and details as JSON."""
    out = None
    for check, df in checks.items():
        detail = [c for c in df.columns if c != "table_name"]
        part = df.select("table_name", F.lit(check).alias("check_name"),
                         F.to_json(F.struct(*detail)).alias("detail"))
        out = part if out is None else out.unionByName(part)
    return out


_DEDUP_POSTS = "(SELECT DISTINCT ON (message_id) * FROM posts)"

CHECK_NOT_NULL_SQL = f"""
SELECT 'users' AS table_name, user_id AS row_id, c AS column_name FROM (
  SELECT user_id, unnest([CASE WHEN username IS NULL THEN 'username' END,
                          CASE WHEN password_hash IS NULL THEN 'password_hash' END,
                          CASE WHEN verified IS NULL THEN 'verified' END]) AS c FROM users)
WHERE c IS NOT NULL
UNION ALL
SELECT 'servers', server_id, c FROM (
  SELECT server_id, unnest([CASE WHEN server_name IS NULL THEN 'server_name' END,
                            CASE WHEN display_name IS NULL THEN 'display_name' END]) AS c
  FROM servers) WHERE c IS NOT NULL
UNION ALL SELECT 'posts', message_id, 'message' FROM {_DEDUP_POSTS} WHERE message IS NULL
UNION ALL SELECT 'direct_messages', dm_id, 'message' FROM direct_messages WHERE message IS NULL
UNION ALL SELECT 'balances', balance_id, 'balance' FROM balances WHERE balance IS NULL
UNION ALL SELECT 'transfers', transfer_id, 'amount_sent' FROM transfers WHERE amount_sent IS NULL
"""


def _len_sql(table: str, key: str, col: str, limit: int, source: str | None = None) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, '{col}' AS column_name, "
            f"CAST(length({col}) AS INTEGER) AS chars FROM {source or table} "
            f"WHERE length(rtrim({col}, ' ')) > {limit}")


CHECK_LENGTHS_SQL = "\nUNION ALL\n".join(
    _len_sql(t, SPECS[t].key, c, n, _DEDUP_POSTS if t == "posts" else None)
    for t in LENGTH_TABLES for c, n in SPECS[t].limits.items())


def _enum_sql(table: str, col: str) -> str:
    labels = ", ".join("'" + v + "'" for v in SPECS[table].enums[col])
    return (f"SELECT '{table}' AS table_name, {SPECS[table].key} AS row_id, "
            f"'{col}' AS column_name, {col} AS value FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN ({labels})")


CHECK_ENUMS_SQL = "\nUNION ALL\n".join(_enum_sql(t, c) for t, c in ENUM_COLUMNS)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS)


def _fk_sql(table: str, col: str, target: str, target_col: str) -> str:
    source = _DEDUP_POSTS if table == "posts" else table
    if target == "roles":
        missing = f"{col} NOT IN (1, 2, 3)"
    elif target == "gift_catalogue":
        labels = ", ".join("'" + v + "'" for v in GIFT_LABELS)
        missing = f"{col} NOT IN ({labels})"
    else:
        missing = f"{col} NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"CAST({col} AS VARCHAR) AS value, count(*) AS rows FROM {source} "
            f"WHERE {col} IS NOT NULL AND {missing} GROUP BY {col}")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*ref) for ref in REFERENCES)

CHECK_PREDICATES_SQL = """
SELECT 'transfers' AS table_name, transfer_id AS row_id, 'positive_amount' AS rule
FROM transfers WHERE NOT (amount_sent > 0)
UNION ALL
SELECT 'friendships', edge_id, 'no_self_friend' FROM friendships WHERE NOT (user_1_id <> user_2_id)
"""


def _quality_sql() -> str:
    pairs = ", ".join(f"('{t}', '{c}')" for c, ts in CHECK_TABLES.items() for t in ts)
    return f"""
WITH v AS (
  SELECT table_name, 'not_null' AS check_name, count(*) AS n FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'too_long', count(*) FROM ({CHECK_LENGTHS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'bad_enum', count(*) FROM ({CHECK_ENUMS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'duplicate', sum(rows) FROM ({CHECK_UNIQUE_KEYS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'foreign_key', sum(rows) FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1
  UNION ALL SELECT table_name, 'predicate', count(*) FROM ({CHECK_PREDICATES_SQL}) GROUP BY 1
), pairs(table_name, check_name) AS (VALUES {pairs})
SELECT p.table_name, p.check_name, CAST(coalesce(v.n, 0) AS BIGINT) AS violations
FROM pairs p LEFT JOIN v ON v.table_name = p.table_name AND v.check_name = p.check_name
"""


QUALITY_REPORT_SQL = _quality_sql()
