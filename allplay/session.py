"""Spark session defaults used by the command-line entry points and tests."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "allplay",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, ANSI casts, adaptive execution with skew handling and
    partition coalescing. The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    When the setting is absent, the folder given to ``setCheckpointDir`` counts. A
    local run without either gets a fresh folder under the system temp directory,
    which every later call in this application uses too. On a cluster executors could
    not read each other's local folders, so one of the two is required there.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="allplay-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    path = os.path.join(base, f"{name}-{os.getpid()}-{os.urandom(4).hex()}")
    return path


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    This cuts the lineage (as ``checkpoint()`` does) but stores the rows in a
    columnar format, so later reads prune columns and push filters down.
    """
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that are no longer referenced."""
    spark._jvm.System.gc()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes a table and reads it back; its tables are deleted at the end of the block, to free the shared disk.

    What is needed later must be stored elsewhere by then.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir(spark, "scratch"))

    def written(df: DataFrame, name: str) -> DataFrame:
        own = f"{path.toString()}/{name}-{uuid.uuid4().hex}"
        df.write.parquet(own)
        free_shuffle_files(spark)
        return spark.read.schema(df.schema).parquet(own)

    try:
        yield written
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
