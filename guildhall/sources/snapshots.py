"""Versioned table store: publish several tables together, or none of them.

A version is a folder ``root/v000042/`` holding one Parquet folder per table.
The ``_COMPLETE`` marker is written last, after every table of the version
has been written, so readers that take the newest marked version never see
half of a multi-table change.  Files go through the Hadoop FileSystem API,
so the store works on any shared filesystem the cluster mounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, jpath = filesystem(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = filesystem(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


class VersionedStore:
    """Numbered versions of a set of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def is_complete(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.version_path(version)}/{MARKER}")

    def _numbers(self) -> list[int]:
        return sorted(int(name[1:]) for name in list_names(self.spark, self.root)
                      if name.startswith("v") and name[1:].isdigit())

    def versions(self) -> list[int]:
        return [v for v in self._numbers() if self.is_complete(v)]

    def latest(self) -> int | None:
        return next((v for v in reversed(self._numbers()) if self.is_complete(v)), None)

    def note(self, version: int) -> str:
        """The text that was published with a version."""
        return read_text(self.spark, f"{self.version_path(version)}/{MARKER}")

    def tables_in(self, version: int) -> list[str]:
        return [n for n in list_names(self.spark, self.version_path(version))
                if not n.startswith("_")]

    def write(self, version: int, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write tables of a version that is not published yet; returns them as written."""
        for name, frame in tables.items():
            frame.write.mode("overwrite").parquet(f"{self.version_path(version)}/{name}")
        return {name: self.read(name, version) for name in tables}

    def publish(self, version: int, tables: dict[str, DataFrame], note: str = "") -> str:
        """Write every table of ``version``, then its completion marker.

        A version that is already marked complete is left untouched, which
        makes a replayed publish (for example a re-run micro-batch) a no-op.
        Unchanged tables can be carried by passing the previous version's
        frame; they are rewritten so that each version is self-contained.
        """
        base = self.version_path(version)
        if self.is_complete(version):
            return base
        self.write(version, tables)
        touch(self.spark, f"{base}/{MARKER}", note)
        return base

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.spark.read.parquet(f"{self.version_path(version)}/{name}")
