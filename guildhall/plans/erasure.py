"""Removal of accounts from all tables, leaving what other accounts hold as it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildhall.model import SPECS
from guildhall.plans.exports import ACCOUNT_COLUMNS
from guildhall.sources.tables import Tables

#: Columns that name an account, by table.
NAMING = {**ACCOUNT_COLUMNS, "profile_changes": ["user_id"]}
#: Tables whose rows go with an account; elsewhere the account's name is blanked.
REMOVED = ("users", "memberships", "friendships", "balances", "profile_changes")
#: Who wrote the texts that are blanked with their author.
AUTHORS = {"posts": "user_id", "direct_messages": "author_id"}


def selected_accounts(db: Tables, usernames: list[str] | None = None) -> DataFrame:
    """Ids of the accounts with these names, or else of all unverified ones."""
    chosen = ~F.col("verified") if usernames is None else F.col("username").isin(usernames)
    return db.users.filter(chosen).select("user_id")


def _marked(db: Tables, table: str, accounts: DataFrame) -> DataFrame:
    """Rows with a column ``_gone_<column>`` that holds the account named there if it is selected."""
    rows = db.table(table)
    for column in NAMING[table]:
        rows = rows.join(accounts.select(F.col("user_id").alias(f"_gone_{column}")),
                         F.col(column) == F.col(f"_gone_{column}"), "left")
    return rows


def named_rows(db: Tables, accounts: DataFrame) -> DataFrame:
    """One row per stored row and selected account that it names; copies of a row count once."""
    parts = []
    for table, columns in NAMING.items():
        row_id = {"users": "user_id", "memberships": "server_id"}.get(table, SPECS[table].key)
        gone = F.array_distinct(F.array_compact(F.array(*[f"_gone_{c}" for c in columns])))
        rows = _marked(db, table, accounts).select(
            F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.explode(gone).alias("user_id"),
            F.lit("removed" if table in REMOVED else "blanked").alias("action"))
        parts.append(rows.dropDuplicates(["row_id", "user_id"]) if SPECS[table].dedupe_on else rows)
    return reduce(DataFrame.unionByName, parts)


def without_accounts(db: Tables, accounts: DataFrame) -> dict[str, DataFrame]:
    """All tables that can name an account, naming none of ``accounts`` any more."""
    tables = {}
    for table, columns in NAMING.items():
        rows = _marked(db, table, accounts)
        if table in REMOVED:
            rows = rows.filter(F.coalesce(*[f"_gone_{c}" for c in columns]).isNull())
        else:
            blank = {c: F.when(F.col(f"_gone_{c}").isNull(), F.col(c)) for c in columns}
            if table in AUTHORS:
                kept = F.col(f"_gone_{AUTHORS[table]}").isNull()
                blank |= {"message": F.when(kept, F.col("message")).otherwise(""),
                          "attachment": F.when(kept, F.col("attachment"))}
            rows = rows.withColumns(blank)
        tables[table] = rows.select(*db.table(table).columns)
    return tables


def _erased_sql(table: str, column: str) -> str:
    row_id = {"users": "user_id", "memberships": "server_id"}.get(table, SPECS[table].key)
    action = "removed" if table in REMOVED else "blanked"
    return (f"SELECT '{table}' AS table_name, {row_id} AS row_id, {column} AS user_id, '{action}' AS action "
            f"FROM {table} WHERE {column} IN (SELECT user_id FROM users WHERE NOT verified)")


ERASE_ACCOUNTS_SQL = "\nUNION ".join(_erased_sql(t, c) for t, columns in NAMING.items() for c in columns)
