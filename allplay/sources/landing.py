"""Sinks: the landed log, the quarantine table and warehouse tables.

The landed log is partitioned by endpoint and URL season and keeps the body.
Appends skip request ids already landed, so replaying any input (after a
restart, or the same files again) adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.functions.columns import url_season_id
from allplay.plans.ingest import bad_responses, landed_rows
from allplay.sources.storage import path_exists

LANDED_PARTITIONS = ["endpoint", "season_id"]


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def append_landed(spark: SparkSession, logs: DataFrame, path: str, tag: str = "manual") -> DataFrame:
    """Append rows of ``logs`` whose (endpoint, request_id) is not yet landed.

    Appended rows carry ``landing_tag``; the rows landed under ``tag`` are
    returned (read back from the log). A stream passes its batch id as the
    tag, so a batch replayed after a failed attempt still finds the rows that
    attempt had already landed.
    """
    rows = landed_rows(logs, keep_body=True).withColumn("landing_tag", F.lit(tag))
    if path_exists(spark, path):
        seen = read_landed(spark, path).where(_partitions_of(logs)).select(
            "endpoint", "request_id")
        rows = rows.join(seen, ["endpoint", "request_id"], "left_anti")
    rows.write.mode("append").partitionBy(*LANDED_PARTITIONS).parquet(path)
    return read_landed(spark, path).where(F.col("landing_tag") == tag)


def _partitions_of(logs: DataFrame):
    """Filter on the landed log's (endpoint, season) partitions that ``logs`` can hit.

    A request id always belongs to one URL, hence to one partition, so looking
    for earlier copies only there is exact, and the scan is pruned to those
    partitions. The set is bounded by endpoints times seasons and is read from
    the URLs alone, without parsing bodies.
    """
    parts = logs.select("endpoint", url_season_id().alias("season_id")).distinct().collect()
    cond = F.lit(False)
    for p in parts:
        cond = cond | ((F.col("endpoint") == p.endpoint)
                       & F.col("season_id").eqNullSafe(F.lit(p.season_id)))
    return cond


def landed_as_logs(landed: DataFrame) -> DataFrame:
    """The landed log back in the raw envelope shape (plus endpoint)."""
    return landed.select("request_id", "ts_load", "request_url", "status_code", "res", "endpoint")


def write_quarantine(logs: DataFrame, path: str) -> None:
    """Write the rows that cannot be staged, with their reason, replacing earlier contents."""
    bad_responses(logs).write.mode("overwrite").partitionBy("endpoint").parquet(path)


def write_table(df: DataFrame, path: str, partition_by=None, dynamic: bool = False) -> None:
    """Replace a table (or, with ``dynamic``, only the partitions present in ``df``)."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode",
                                           "dynamic" if dynamic else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def league_bucket(league_col="league_id", buckets: int = 64):
    """A small, fixed number of league buckets used as a partition column."""
    return F.pmod(F.xxhash64(F.col(league_col)), F.lit(buckets)).cast("int")
