"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from guildhall.sources.snapshots import filesystem

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app: str = "guildhall",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    The session runs in UTC so that timestamps and calendar days match the
    stored microsecond values.  ``checkpoint_dir`` is applied only when the
    cluster has not named one already.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in _SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else set on the context.

    It must be storage that the driver and every executor reach.  A session on one
    machine (``local`` master) that has none gets a new private folder; on a cluster
    an unset folder is an error.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="guildhall-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return _configured_checkpoint_dir(spark)


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark).rstrip('/')}/guildhall/{job}/{uuid.uuid4().hex}"
    fs, folder = filesystem(spark, path)
    fs.mkdirs(folder)
    return path


def written_once(result: DataFrame, job: str) -> DataFrame:
    """Write a result that several others use, and read it from there.

    Unlike a checkpoint it has a known size, so that joins can send small results to all tasks.
    """
    path = f"{work_dir(result.sparkSession, job)}/result"
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)
