"""Where jobs write intermediate tables, models and reports, and how lineage is cut."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    Read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    When neither is set, a folder under the session's warehouse directory, which a cluster
    also configures as shared storage, is registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            path = f"{warehouse.rstrip('/')}/_tablesmith_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder below the work directory for one run's output."""
    return f"{work_dir(spark)}/tablesmith/{kind}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint directory and continue from the saved copy.

    Used where an iterative job would otherwise re-run a growing plan, and where a result
    is read several times; a lost executor then re-reads the saved files instead of
    recomputing from the start.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Removes a query's shuffle files when it ends, instead of when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, kind: str = "tables") -> DataFrame:
    """Write ``df`` as a table below the work directory and continue from there.

    For loops of joins: the table's true size lets Spark choose each round's join, and no
    plan facts of earlier rounds pile up, as they do on a checkpoint.  ``df`` is computed once
    and stored compressed.  The rows come back in other partitions.
    """
    return _write(df, new_path(df.sparkSession, kind))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that saves tables as ``saved`` does; they are removed at the end."""
    folder = new_path(spark, "passing")
    try:
        yield lambda df: _write(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def deal(df: DataFrame, rows_per_task: int = 200_000, least: int = 16) -> DataFrame:
    """``df`` saved in partitions that depend on its rows alone, not on the machine.

    Their number follows from the number of rows, a hash of each row deals them, and they are
    sorted.  So sampling by partition and position, as a random forest does it, draws the same
    rows on a laptop and on a cluster.
    """
    df = cut_lineage(df)
    parts = max(least, -(-df.count() // rows_per_task))
    return cut_lineage(df.repartition(parts, F.xxhash64(*df.columns)).sortWithinPartitions(*df.columns))
