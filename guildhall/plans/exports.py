"""Everything the store holds about given accounts, as people may ask for their data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.model import REFERENCES, SPECS
from guildhall.sources.tables import Tables

#: Columns that name an account, by table.
ACCOUNT_COLUMNS = {"users": ["user_id"]}
for _table, _column, _target, _ in REFERENCES:
    if _target == "users":
        ACCOUNT_COLUMNS.setdefault(_table, []).append(_column)


def account_rows(db: Tables, usernames: list[str] | None = None) -> DataFrame:
    """One row per account, stored row and column that names the account.

    ``content`` is the whole stored row as JSON.  Without ``usernames``, all accounts count.
    Each table is read once; copies of a post count once.
    """
    accounts = db.users
    if usernames is not None:
        accounts = accounts.filter(F.col("username").isin(usernames))
    accounts = accounts.select("user_id")
    parts = None
    for table, columns in ACCOUNT_COLUMNS.items():
        row_id = {"users": "user_id", "memberships": "server_id"}.get(table, SPECS[table].key)
        named = F.explode(F.array(*[F.struct(F.col(c).alias("user_id"), F.lit(c).alias("column_name"))
                                    for c in columns]))
        rows = db.table(table).select(
            F.col(row_id).alias("row_id"), named.alias("named"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("content"))
        rows = rows.select("named.user_id", F.lit(table).alias("table_name"), "row_id",
                           "named.column_name", "content").join(accounts, "user_id", "left_semi")
        if SPECS[table].dedupe_on:
            rows = rows.dropDuplicates(["row_id", "column_name"])
        parts = rows if parts is None else parts.unionByName(rows)
    return parts


def write_export(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows grouped by account; a very active account may fill several files."""
    order = ["user_id", "table_name", "row_id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


EXPORT_ACCOUNTS_SQL = "SELECT user_id, 'users' AS table_name, user_id AS row_id, 'user_id' AS column_name FROM users" + "".join(
    f"""
UNION ALL SELECT DISTINCT {column}, '{table}', {'server_id' if table == 'memberships' else SPECS[table].key}, '{column}'
FROM {table} WHERE {column} IN (SELECT user_id FROM users)"""
    for table, columns in ACCOUNT_COLUMNS.items() if table != "users" for column in columns)
