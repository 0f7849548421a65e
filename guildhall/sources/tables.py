"""Typed scans of the community tables and the seeded lookup relations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from guildhall.model import GIFT_PRICES, ROLES, SPECS, TableSpec
from guildhall.sources.snapshots import VersionedStore


def typed_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read one Parquet table under its declared schema (nothing is inferred).

    Column pruning and filters downstream still reach the Parquet reader.
    """
    return spark.read.schema(spec.schema).parquet(path)


class Tables:
    """Lazy bundle of the community tables found in one folder.

    ``Tables(spark, root).users`` reads ``root/users.parquet`` under the
    declared schema the first time it is used.  ``replace`` returns a new
    bundle with some tables swapped, which is how command jobs hand their
    new table versions to later steps.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not loaded")
            self._frames[name] = typed_scan(self.spark, f"{self.root}/{name}.parquet", SPECS[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    # -- derived relations used by many jobs ---------------------------------

    def distinct_posts(self) -> DataFrame:
        """Posts with redeliveries removed: one row per message_id.

        Rows that share a message_id are exact copies, so keeping any one of
        them is deterministic.  Filter ``posts`` first where a job
        needs only some of them: copies pass or fail together.
        """
        return self.posts.dropDuplicates(["message_id"])

    def roles(self) -> DataFrame:
        return seed_roles(self.spark)

    def gift_catalogue(self) -> DataFrame:
        return seed_gift_catalogue(self.spark)


def published_tables(spark: SparkSession, root: str, store: str) -> Tables:
    """The tables as jobs left them in ``store``; those that no job changed come from ``root``."""
    versions = VersionedStore(spark, store)
    newest = {name: v for v in versions.versions() for name in versions.tables_in(v) if name in SPECS}
    return Tables(spark, root, {name: versions.read(name, v) for name, v in newest.items()})


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The newest published version of one table, or None if no job has published it."""
    versions = VersionedStore(spark, store)
    newest = max((v for v in versions.versions() if name in versions.tables_in(v)), default=None)
    return None if newest is None else versions.read(name, newest)


def seed_roles(spark: SparkSession) -> DataFrame:
    """The three seeded roles (id, name, permissions).  Fixed size: safe to broadcast."""
    schema = T.StructType([
        T.StructField("role_id", T.LongType(), False),
        T.StructField("role_name", T.StringType(), False),
        T.StructField("permissions", T.ArrayType(T.StringType(), False), False),
    ])
    return F.broadcast(spark.createDataFrame([(r, n, p) for r, n, p in ROLES], schema))


def seed_gift_catalogue(spark: SparkSession) -> DataFrame:
    """The six seeded gift labels with their prices.  Fixed size: safe to broadcast."""
    schema = T.StructType([
        T.StructField("gift_type", T.StringType(), False),
        T.StructField("price", T.DecimalType(7, 2), False),
    ])
    rows = [(label, Decimal(price)) for label, price in GIFT_PRICES]
    return F.broadcast(spark.createDataFrame(rows, schema))


def role_name_expr(role_col: str = "role_id"):
    """Role name for a role id as a JVM-side CASE expression (null for other ids)."""
    expr = None
    for rid, name, _ in ROLES:
        cond = F.col(role_col) == F.lit(rid)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def gift_price_expr(label_col: str = "gift_type"):
    """Catalogue price for an exact label as a CASE expression (null otherwise)."""
    expr = None
    for label, price in GIFT_PRICES:
        cond = F.col(label_col) == F.lit(label)
        value = F.lit(Decimal(price)).cast("decimal(7,2)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
