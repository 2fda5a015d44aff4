"""Model-based reports: player clusters and live win probability.

Both are estimates rather than exact answers, so their tests check them on
inputs with a known answer (well-separated clusters, finished matchups).
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from allplay.functions.columns import round2, url_league_id
from allplay.operators.snapshots import valid_rows
from allplay.plans.layers import Layers
from allplay.sources import payloads

LW = ["league_id", "season_id", "scoring_period_id"]


# ---------------------------------------------------------------- clustering
def weekly_stat_profiles(layers: Layers) -> DataFrame:
    """Raw stat values of each player's own-week actual blocks, one row per
    (player, season, week, stat). A player's raw stats are the same in every
    league, so copies from different leagues collapse to one row."""
    e = layers.roster_entries_raw
    p = "e.playerPoolEntry.player"
    actual = F.filter(f"{p}.stats", lambda s: (s["statSplitTypeId"] == 1)
                      & (s["statSourceId"] == 0)
                      & (s["seasonId"] == F.col("season_id"))
                      & (s["scoringPeriodId"] == F.col("scoring_period_id")))
    blocks = e.select("season_id", "scoring_period_id", F.col(f"{p}.id").alias("player_id"),
                      F.col(f"{p}.fullName").alias("player_full_name"),
                      F.try_element_at(actual, F.lit(1))["stats"].alias("stats"))
    rows = blocks.where(F.col("stats").isNotNull()).select(
        "season_id", "scoring_period_id", "player_id", "player_full_name",
        F.explode("stats").alias("stat_key", "value"))
    return rows.groupBy("player_id", "season_id", "scoring_period_id",
                        F.col("stat_key").cast("int").alias("stat_id")).agg(
        F.max("value").cast("double").alias("value"),
        F.max("player_full_name").alias("player_full_name"))


def player_clustering(layers: Layers, k: int = 8, seed: int = 7,
                      min_weeks: int = 1) -> DataFrame:
    """Cluster players by their mean weekly raw value of each stat.

    Features are the stat ids of the stats lookup (a fixed, small set), each
    scaled to unit variance; k-means runs distributed in Spark ML.
    """
    profiles = weekly_stat_profiles(layers)
    stat_ids = sorted(r.id for r in layers.lookup("stats").select("id").collect())
    weeks = profiles.select("player_id", "season_id", "scoring_period_id").distinct().groupBy(
        "player_id").agg(F.count(F.lit(1)).alias("weeks"))
    totals = profiles.where(F.col("stat_id").isin(stat_ids)).groupBy("player_id").pivot(
        "stat_id", stat_ids).agg(F.sum("value"))
    names = profiles.groupBy("player_id").agg(
        F.max_by("player_full_name", F.struct("season_id", "scoring_period_id"))
        .alias("player_full_name"))
    feats = [f"f_{s}" for s in stat_ids]
    table = (weeks.where(F.col("weeks") >= min_weeks)
             .join(totals, "player_id", "left").join(names, "player_id", "left")
             .select("player_id", "player_full_name", "weeks",
                     *[(F.coalesce(F.col(f"`{s}`"), F.lit(0.0)) / F.col("weeks")).alias(f)
                       for s, f in zip(stat_ids, feats)]))
    vec = VectorAssembler(inputCols=feats, outputCol="raw").transform(table)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    out = model.transform(scaled)
    center_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    dist = F.sqrt(F.aggregate(
        F.arrays_zip(vector_to_array("features").alias("x"),
                     F.element_at(center_col, F.col("cluster") + 1).alias("c")),
        F.lit(0.0), lambda acc, z: acc + (z["x"] - z["c"]) * (z["x"] - z["c"])))
    return out.select("player_id", "player_full_name", "weeks",
                      F.col("cluster").cast("int").alias("cluster"),
                      dist.alias("distance_to_center"))


# ---------------------------------------------------------------- win probability
# Abramowitz and Stegun formula 7.1.26 for erf(x), x >= 0 (absolute error < 1.5e-7):
# erf(x) = 1 - (a1 t + a2 t^2 + a3 t^3 + a4 t^4 + a5 t^5) exp(-x^2), t = 1 / (1 + p x).
ERF_P = 0.3275911
ERF_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF from built-in functions."""
    x = F.abs(z) / math.sqrt(2.0)
    t = 1.0 / (1.0 + ERF_P * x)
    poly = t * (ERF_A[0] + t * (ERF_A[1] + t * (ERF_A[2] + t * (ERF_A[3] + t * ERF_A[4]))))
    erf = 1.0 - poly * F.exp(-x * x)
    return F.when(z >= 0, 0.5 * (1.0 + erf)).otherwise(0.5 * (1.0 - erf))


def matchup_polls(matchup_log: DataFrame) -> DataFrame:
    """Every valid poll of a matchup during its own week: scores as of the poll."""
    body = valid_rows(matchup_log).dropDuplicates(["request_id"]).select(
        url_league_id().alias("league_id"), "request_id", "ts_load",
        F.from_json("res", payloads.MATCHUP_SCHEMA).alias("b"))
    items = body.select("league_id", "request_id", "ts_load",
                        F.col("b.seasonId").alias("season_id"),
                        F.col("b.scoringPeriodId").alias("scoring_period_id"),
                        F.explode("b.schedule").alias("m"))
    return items.where((F.col("m.matchupPeriodId") == F.col("scoring_period_id"))
                       & F.col("m.away").isNotNull()).select(
        *LW, "request_id", "ts_load", F.col("m.id").alias("schedule_id"),
        F.col("m.home.teamId").alias("home_team_id"), F.col("m.away.teamId").alias("away_team_id"),
        round2("m.home.totalPoints").alias("home_points"),
        round2("m.away.totalPoints").alias("away_points"))


def live_win_probability(layers: Layers, default_player_sd: float = 7.0) -> DataFrame:
    """Home win probability of each matchup at each poll during play.

    Expected final margin = current margin + projections of the starters
    whose pro game has not kicked off by the poll. A game without a known kick-off counts
    as the last of its week, or as played if the week has none. The margin's spread is the per-player
    standard deviation of (actual - projected) in the league season, times the
    square root of the number of starters still to play. A matchup with no
    starter left to play is decided by its current score.
    """
    polls = matchup_polls(layers.raw("matchup_score"))
    lines = layers.int_player_stats.where(F.col("is_starter") == 1)
    kick = layers.stg_pro_games.groupBy("season_id", "game_id").agg(
        F.min("date_ms").alias("date_ms"))
    last = layers.stg_pro_games.groupBy("season_id", "scoring_period_id").agg(
        F.max("date_ms").alias("last_ms"))
    starters = (lines.groupBy(*LW, "team_id", "player_id", "game_id")
                .agg(F.sum("points_projected").alias("projected"))
                .join(kick, ["season_id", "game_id"], "left")
                .join(last, ["season_id", "scoring_period_id"], "left")
                .select(*LW, "team_id", "player_id", F.coalesce("projected", F.lit(0)).alias("projected"),
                        F.timestamp_millis(F.coalesce("date_ms", "last_ms")).alias("kickoff")))
    errors = (layers.int_player_stats.groupBy(*LW, "player_id")
              .agg(F.sum("points_actual").alias("a"), F.sum("points_projected").alias("p"))
              .where(F.col("a").isNotNull() & F.col("p").isNotNull())
              .groupBy("league_id", "season_id")
              .agg(F.stddev_samp((F.col("a") - F.col("p")).cast("double")).alias("player_sd")))
    sides = polls.select(*LW, "request_id", "schedule_id", "ts_load",
                         F.explode(F.array(
                             F.struct(F.lit(1).alias("home"), F.col("home_team_id").alias("team_id")),
                             F.struct(F.lit(0).alias("home"), F.col("away_team_id").alias("team_id"))))
                         .alias("s")).select(*LW, "request_id", "schedule_id", "ts_load", "s.*")
    remaining = (sides.join(starters, [*LW, "team_id"], "left")
                 .where(F.col("kickoff") > F.col("ts_load"))
                 .groupBy(*LW, "request_id", "schedule_id", "home")
                 .agg(F.sum("projected").alias("rem"), F.count("player_id").alias("n")))
    w = F.col("home") == 1
    rem = remaining.groupBy(*LW, "request_id", "schedule_id").agg(
        F.sum(F.when(w, F.col("rem"))).alias("home_remaining"),
        F.sum(F.when(~w, F.col("rem"))).alias("away_remaining"),
        F.sum("n").alias("players_left"))
    j = (polls.join(rem, [*LW, "request_id", "schedule_id"], "left")
         .join(errors, ["league_id", "season_id"], "left"))
    home_rem = F.coalesce("home_remaining", F.lit(0)).cast("decimal(28,2)")
    away_rem = F.coalesce("away_remaining", F.lit(0)).cast("decimal(28,2)")
    left = F.coalesce("players_left", F.lit(0))
    margin = (F.col("home_points") - F.col("away_points") + home_rem - away_rem).cast("double")
    sd = F.coalesce("player_sd", F.lit(default_player_sd)) * F.sqrt(left.cast("double"))
    decided = (F.when(F.col("home_points") > F.col("away_points"), 1.0)
               .when(F.col("home_points") < F.col("away_points"), 0.0).otherwise(0.5))
    prob = F.when(left == 0, decided).when(sd > 0, normal_cdf(margin / sd)).otherwise(decided)
    return j.select(*LW, "schedule_id", "request_id", "ts_load", "home_team_id", "away_team_id",
                    "home_points", "away_points", home_rem.alias("home_remaining_projection"),
                    away_rem.alias("away_remaining_projection"),
                    left.cast("bigint").alias("starters_left"),
                    prob.alias("home_win_probability"))
