"""Properties: all-play equals a brute-force comparison, and leagues are independent."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from allplay import jobs
from tests.support import scale_dir, spark_rows


def test_all_play_equals_pairwise_comparison(spark):
    m = jobs.int_matchups(spark, scale_dir("sf0.01"))
    a, b = m.alias("a"), m.alias("b")
    keys = ["league_id", "season_id", "scoring_period_id"]
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [
        F.col("a.team_id") != F.col("b.team_id"), F.col("b.team_points").isNotNull()]
    brute = (a.where(F.col("team_points").isNotNull()).join(b, cond)
             .groupBy(*[F.col(f"a.{k}") for k in keys], F.col("a.team_id"))
             .agg(F.sum((F.col("a.team_points") > F.col("b.team_points")).cast("int")).alias("w"),
                  F.sum((F.col("a.team_points") < F.col("b.team_points")).cast("int")).alias("l"),
                  F.sum((F.col("a.team_points") == F.col("b.team_points")).cast("int")).alias("t")))
    got = {(r.league_id, r.season_id, r.scoring_period_id, r.team_id):
           (r.all_play_wins, r.all_play_losses, r.all_play_ties)
           for r in m.where(F.col("team_points").isNotNull()).collect()}
    want = {(r.league_id, r.season_id, r.scoring_period_id, r.team_id): (r.w, r.l, r.t)
            for r in brute.collect()}
    assert got == want
    sizes = m.where(F.col("team_points").isNotNull()).groupBy(*keys).count()
    check = m.join(sizes, keys).where(
        F.col("all_play_wins") + F.col("all_play_losses") + F.col("all_play_ties")
        != F.col("count") - 1)
    assert check.count() == 0


def test_other_leagues_do_not_change_a_league(spark):
    big = scale_dir("sf0.01")
    league = jobs.power_rankings_all_time(spark, big).select("league_id").first().league_id
    folder = tempfile.mkdtemp(prefix="allplay-one-league-")
    marker = f"/leagues/{league}?"
    for name in os.listdir(big):
        src = os.path.join(big, name)
        if name.startswith("raw_") and name != "raw_pro_schedules.parquet":
            t = pq.read_table(src)
            keep = [marker in u for u in t.column("request_url").to_pylist()]
            pq.write_table(t.filter(pa.array(keep)), os.path.join(folder, name))
        elif name.startswith(("raw_", "lookup_")):
            shutil.copyfile(src, os.path.join(folder, name))
    alone = jobs.power_rankings_all_time(spark, folder)
    together = jobs.power_rankings_all_time(spark, big).where(F.col("league_id") == league)
    assert alone.count() > 0
    assert spark_rows(alone) == spark_rows(together)
