"""Upserted current state per league team, merged batch by batch.

The state table is keyed by (league, team) and partitioned by league bucket.
Each micro-batch reduces its team responses to the newest row per key, then
merges with the stored state of the touched buckets, keeping the newest by
(load time, request id): a replayed or older row never overwrites newer state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.functions.columns import round2, url_league_id
from allplay.operators.snapshots import newest, valid_rows
from allplay.session import materialize
from allplay.sources import payloads
from allplay.sources.landing import league_bucket, write_table
from allplay.sources.raw_logs import read_raw_log
from allplay.sources.storage import path_exists
from allplay.streaming.common import log_stream, run_until_caught_up

STATE_COLUMNS = ["league_id", "team_id", "season_id", "team_name", "primary_owner", "wins",
                 "losses", "ties", "points_for", "acquisitions", "as_of"]


def team_candidates(team_rows: DataFrame) -> DataFrame:
    """One candidate state per (league, team) listed in each valid team response."""
    body = valid_rows(team_rows).select(
        url_league_id().alias("league_id"), "ts_load", "request_id",
        F.from_json("res", payloads.TEAM_SCHEMA).alias("b"))
    t = body.select("league_id", "ts_load", "request_id", F.col("b.seasonId").alias("season_id"),
                    F.explode("b.teams").alias("t"))
    return t.select(
        "league_id", F.col("t.id").alias("team_id"), "season_id",
        F.col("t.name").alias("team_name"), F.col("t.primaryOwner").alias("primary_owner"),
        F.col("t.record.overall.wins").alias("wins"),
        F.col("t.record.overall.losses").alias("losses"),
        F.col("t.record.overall.ties").alias("ties"),
        round2("t.record.overall.pointsFor").alias("points_for"),
        F.col("t.transactionCounter.acquisitions").alias("acquisitions"),
        F.col("ts_load").alias("as_of"), "request_id")


def merge_newest(candidates: DataFrame) -> DataFrame:
    payload = [c for c in STATE_COLUMNS if c not in ("league_id", "team_id")] + ["request_id"]
    return newest(candidates, ["league_id", "team_id"], payload, ("as_of", "request_id"))


class TeamStateMerge:
    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.state_path = os.path.join(out_dir, "team_state")
        self.checkpoint = os.path.join(out_dir, "_checkpoint")
        self.max_files_per_trigger = max_files_per_trigger

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        cand = merge_newest(team_candidates(batch)).withColumn("league_bucket", league_bucket())
        cand = materialize(spark, cand, "team-state-batch")
        if cand.isEmpty():
            return
        touched = cand.select("league_bucket").distinct()
        merged = cand
        if path_exists(spark, self.state_path):
            old = spark.read.parquet(self.state_path).join(F.broadcast(touched),
                                                           "league_bucket", "left_semi")
            merged = merge_newest(old.unionByName(cand.drop("league_bucket"),
                                                  allowMissingColumns=True)
                                  .drop("league_bucket")).withColumn(
                "league_bucket", league_bucket())
        write_table(materialize(spark, merged, "team-state-merged"), self.state_path,
                    ["league_bucket"], dynamic=True)

    def run(self) -> DataFrame:
        stream = log_stream(self.spark, self.source_dir, "team", self.max_files_per_trigger)
        run_until_caught_up(stream, self.process_batch, self.checkpoint)
        return self.result()

    def result(self) -> DataFrame:
        if not path_exists(self.spark, self.state_path):
            return team_candidates(read_raw_log(self.spark, self.source_dir, "team")).select(*STATE_COLUMNS).limit(0)
        return self.spark.read.parquet(self.state_path).select(*STATE_COLUMNS)
