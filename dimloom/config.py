"""Session-level settings shared by every job."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The fixed load time stamped on every row a load writes, so that results repeat.
LOAD_TIME = dt.datetime(2025, 2, 1, 0, 0, 0)

# Batches are calendar months: batch 1 is January 2022.
FIRST_BATCH_MONTH = dt.date(2022, 1, 1)


def ntz(moment: dt.datetime) -> Column:
    """A timestamp literal without a time zone, independent of the session and process zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "dimloom") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE re-plans joins and partition counts at runtime and splits skewed join
    partitions; timestamps carry no zone, so the session zone is pinned to UTC.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir``.  Only a local
    session without one gets a fresh scratch folder; a cluster session must name
    a shared folder, because executors on other hosts cannot see a local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="dimloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def stored_rows(df: DataFrame) -> DataFrame:
    """The same rows, written once as a table under the shared checkpoint folder.

    Its compressed columns take a fraction of a checkpoint, which keeps rows as they are in memory.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored_rows`` whose tables are deleted at the end of the block.

    Within the block Spark deletes the shuffle files of each query as soon as it has ended, so
    results that are read again should be stored.
    """
    paths = []

    def store(df: DataFrame) -> DataFrame:
        paths.append(scratch_path(spark, "passing"))
        df.write.parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield store
    finally:
        spark.conf.set(name, before)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
