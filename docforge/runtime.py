"""Session-level helpers: shared work folders and input parallelism.

Intermediate tables and streaming checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  A session without that
setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up on first use in local mode.

    The folder named by ``spark.checkpoint.dir`` is also made the context's checkpoint
    folder when the setting arrived after the context started.
    """
    sc = spark.sparkContext
    getter = getattr(sc, "getCheckpointDir", None)
    current = getter() if getter else None
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="docforge-")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/docforge/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a fresh shared folder and read from there.

    Cuts lineage like ``persist_cut``, and takes far less space where values repeat.
    """
    folder = work_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes rows to a folder of their own and reads them from there.

    The folders are removed at the end of the block, so nothing lazy may read them after it.
    """
    folders = []

    def store(rows: DataFrame) -> DataFrame:
        folder = work_dir(spark, name)
        folders.append(folder)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    try:
        yield store
    finally:
        for folder in folders:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def path_names(spark: SparkSession, path: str) -> list[str] | None:
    """Names of what lies in a folder that any of Spark's file systems reaches; none if it is missing."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in system.listStatus(place)] if system.exists(place) else None


def widen(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a narrow batch input over the cluster before CPU-heavy per-row work.

    Large inputs already arrive in many splits and are left alone; a handful of big row
    groups (or a single small file) is redistributed round-robin.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def persist_cut(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
