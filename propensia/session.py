"""Session helpers: table paths, checkpoint folder, bounded collects."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables.

    Uses the folder the session names in ``spark.checkpoint.dir``.  Only a
    local-mode session without one gets a fresh private folder, so that tests
    and single-machine runs work; a cluster session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="propensia-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for an intermediate table inside the shared checkpoint folder."""
    import uuid

    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds committed data.  A folder that can't be listed raises an error.

    Names that begin with ``_`` or ``.`` are marks of writers, not data, but for partition folders.
    """
    system, place = file_system(spark, path)
    names = [s.getPath().getName() for s in system.listStatus(place)] if system.exists(place) else []
    return any("=" in name or name[0] not in "_." for name in names)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that this run wrote under ``scratch_path``."""
    system, place = file_system(spark, path)
    system.delete(place, True)


def bounded_collect(df: DataFrame, limit: int, what: str) -> list:
    """Collect a table that must be small; raise instead of pulling an unbounded table."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is expected to be a small table")
    return rows
