"""Reports over the marts: latest week, current owners, records and rankings.

The ranking chain reduces facts to one row per owner and week before joining
matchup measures, so each week's result counts once whatever the number of
stat lines behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allplay.functions.columns import full_name, safe_ratio
from allplay.functions.ratios import round_ratio
from allplay.plans.layers import Layers

LEAGUE_WEEK = ["league_id", "season_id", "scoring_period_id"]


def team_week_summary(player_stats: DataFrame) -> DataFrame:
    """Stat lines reduced to one row per team-week: line counts and starter points.

    The ranking chain reads this one aggregate in several branches (latest
    scored week, teams with lines, starter points), so Spark computes its
    exchange once and reuses it.
    """
    starter = F.col("is_starter") == 1
    return player_stats.groupBy(*LEAGUE_WEEK, "team_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("points_actual").alias("actual_lines"),
        F.count(F.when(starter, 1)).alias("starter_lines"),
        F.sum(F.when(starter, F.col("points_actual"))).alias("starter_points"))


def latest_from_summary(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("actual_lines") > 0)
            .groupBy("league_id")
            .agg(F.max(F.struct("season_id", "scoring_period_id")).alias("w"))
            .select("league_id", "w.season_id", "w.scoring_period_id"))


def latest_scoring_period(player_stats: DataFrame) -> DataFrame:
    """Per league, the largest (season, week) with a non-null actual line."""
    return latest_from_summary(team_week_summary(player_stats))


def _summary(layers: Layers) -> DataFrame:
    if "_team_week_summary" not in layers.__dict__:
        layers.__dict__["_team_week_summary"] = team_week_summary(layers.int_player_stats)
    return layers.__dict__["_team_week_summary"]


def current_owners(layers: Layers) -> DataFrame:
    """Owners of a team with fact lines in their league's latest scored week."""
    summary = _summary(layers)
    latest = latest_from_summary(summary)
    teams_with_lines = summary.join(latest, LEAGUE_WEEK, "left_semi").select(
        *LEAGUE_WEEK, "team_id")
    teams = (layers.int_teams.join(latest, LEAGUE_WEEK, "left_semi")
             .join(teams_with_lines, [*LEAGUE_WEEK, "team_id"], "left_semi")
             .where(F.col("primary_owner").isNotNull()))
    owned = teams.groupBy(*LEAGUE_WEEK, F.col("primary_owner").alias("member_id")).agg(
        F.min(F.struct("team_id", "team_name")).alias("t"))
    members = layers.stg_members.join(latest, LEAGUE_WEEK, "left_semi").groupBy(
        *LEAGUE_WEEK, "member_id").agg(
        F.min(F.struct(full_name("first_name", "last_name").alias("member_name"))).alias("m"))
    return owned.join(members, [*LEAGUE_WEEK, "member_id"], "left").select(
        "league_id", "member_id", F.col("m.member_name").alias("member_name"),
        F.col("t.team_id").alias("team_id"), F.col("t.team_name").alias("team_name"),
        "season_id", "scoring_period_id",
    )


def owner_week_stats(layers: Layers) -> DataFrame:
    """One row per current owner and regular-season week up to the latest scored week."""
    summary = _summary(layers)
    latest = latest_from_summary(summary).select(
        "league_id", F.struct("season_id", "scoring_period_id").alias("_latest"))
    owners = current_owners(layers).select("league_id", "member_id")
    starter_weeks = summary.where(F.col("starter_lines") > 0).select(
        *LEAGUE_WEEK, "team_id", "starter_points")
    owned = (layers.team_owners.where(F.col("owner_id").isNotNull())
             .join(owners.withColumnRenamed("member_id", "owner_id"), ["league_id", "owner_id"],
                   "left_semi"))
    weeks = (owned.join(starter_weeks, [*LEAGUE_WEEK, "team_id"], "inner")
             .join(latest, "league_id", "inner")
             .where(F.struct("season_id", "scoring_period_id") <= F.col("_latest")))
    regular = layers.int_matchups.where(F.upper("playoff_tier_type") == "NONE")
    joined = weeks.join(regular, [*LEAGUE_WEEK, "team_id"], "inner")
    per_member = joined.groupBy("league_id", F.col("owner_id").alias("member_id"),
                                "season_id", "scoring_period_id").agg(
        F.min(F.struct(
            "team_id", F.col("starter_points").cast("decimal(18,2)").alias("starter_points"),
            "team_points", "opponent_points", "team_won", "team_lost", "team_tied",
            "all_play_wins", "all_play_losses", "all_play_ties")).alias("w"))
    return per_member.select("league_id", "member_id", "season_id", "scoring_period_id", "w.*")


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _record(w, l, t):
    return F.concat_ws("-", w.cast("string"), l.cast("string"), t.cast("string"))


def all_time_records(layers: Layers) -> DataFrame:
    """All-time actual and all-play records per current owner (grouped by member id)."""
    weeks = owner_week_stats(layers)
    agg = weeks.groupBy("league_id", "member_id").agg(
        F.sum(_zero("team_won")).cast("bigint").alias("wins"),
        F.sum(_zero("team_lost")).cast("bigint").alias("losses"),
        F.sum(_zero("team_tied")).cast("bigint").alias("ties"),
        F.sum(_zero("all_play_wins")).cast("bigint").alias("all_play_wins"),
        F.sum(_zero("all_play_losses")).cast("bigint").alias("all_play_losses"),
        F.sum(_zero("all_play_ties")).cast("bigint").alias("all_play_ties"),
        F.round(F.sum(F.coalesce("team_points", F.lit(0).cast("decimal(18,2)"))), 0)
        .cast("decimal(20,0)").alias("points_for"),
        F.round(F.sum(F.coalesce("opponent_points", F.lit(0).cast("decimal(18,2)"))), 0)
        .cast("decimal(20,0)").alias("points_against"),
    )
    names = current_owners(layers).select("league_id", "member_id", "member_name", "team_name")
    w, l, t = F.col("wins"), F.col("losses"), F.col("ties")
    aw, al, at = F.col("all_play_wins"), F.col("all_play_losses"), F.col("all_play_ties")
    return agg.join(names, ["league_id", "member_id"], "left").select(
        "league_id", "member_id", "member_name", "team_name", "points_for", "points_against",
        "wins", "losses", "ties", _record(w, l, t).alias("record"),
        safe_ratio(w + 0.5 * t, w + l + t).alias("win_pct"),
        "all_play_wins", "all_play_losses", "all_play_ties",
        _record(aw, al, at).alias("all_play_record"),
        safe_ratio(aw + 0.5 * at, aw + al + at).alias("all_play_pct"),
    )


def power_rankings_all_time(layers: Layers) -> DataFrame:
    """All-time power rank by all-play win rate, with a two-proportion z-score luck."""
    r = all_time_records(layers)
    n1 = (F.col("wins") + F.col("losses") + F.col("ties")).cast("double")
    n2 = (F.col("all_play_wins") + F.col("all_play_losses") + F.col("all_play_ties")).cast("double")
    a, b = F.col("win_pct"), F.col("all_play_pct")
    p = F.try_divide(a * n1 + b * n2, n1 + n2)
    se = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    luck = F.when(se > 0, F.round(F.try_divide(a - b, se), 1)).cast("decimal(10,1)")
    rank = F.rank().over(Window.partitionBy("league_id").orderBy(
        F.col("all_play_pct").desc_nulls_last(), F.col("points_for").desc_nulls_last()))
    return r.select(
        "league_id", "member_id", "member_name", "team_name", "points_for", "points_against",
        "record",
        round_ratio(2 * F.col("wins") + F.col("ties"),
                    2 * (F.col("wins") + F.col("losses") + F.col("ties"))).cast("decimal(3,2)")
        .alias("win_pct_2"),
        "all_play_record",
        round_ratio(2 * F.col("all_play_wins") + F.col("all_play_ties"),
                    2 * (F.col("all_play_wins") + F.col("all_play_losses")
                         + F.col("all_play_ties"))).cast("decimal(3,2)").alias("all_play_pct_2"),
        rank.cast("bigint").alias("power_rank"),
        luck.alias("luck"),
    )


def luck_report_simple(layers: Layers) -> DataFrame:
    """Percentages on a 0-100 scale and luck = 100 * round((actual - all-play) / 200, 2)."""
    r = all_time_records(layers)
    wp = (round_ratio(2 * F.col("wins") + F.col("ties"),
                      2 * (F.col("wins") + F.col("losses") + F.col("ties"))) * 100)
    ap = (round_ratio(2 * F.col("all_play_wins") + F.col("all_play_ties"),
                      2 * (F.col("all_play_wins") + F.col("all_play_losses")
                           + F.col("all_play_ties"))) * 100)
    base = r.select("league_id", "member_id", "member_name", "team_name", "points_for",
                    wp.cast("decimal(5,0)").alias("win_pct_100"),
                    ap.cast("decimal(5,0)").alias("all_play_pct_100"))
    diff = (F.col("win_pct_100") - F.col("all_play_pct_100")).cast("decimal(10,0)")
    luck = (F.round(diff / F.lit(200).cast("decimal(10,0)"), 2) * 100).cast("decimal(5,0)")
    rank = F.rank().over(Window.partitionBy("league_id").orderBy(
        F.col("all_play_pct_100").desc_nulls_last(), F.col("points_for").desc_nulls_last()))
    return base.select("league_id", "member_id", "member_name", "team_name", "points_for",
                       "win_pct_100", "all_play_pct_100", luck.alias("luck"),
                       rank.cast("bigint").alias("power_rank"))


def starter_points_per_week(layers: Layers) -> DataFrame:
    return (layers.int_player_stats.where(F.col("is_starter") == 1)
            .groupBy(*LEAGUE_WEEK, "team_id")
            .agg(F.sum("points_actual").alias("points_actual"),
                 F.sum("points_projected").alias("points_projected")))


def points_per_matchup(layers: Layers) -> DataFrame:
    opp = layers.int_matchups.groupBy(*LEAGUE_WEEK, "team_id").agg(
        F.min("opponent_team_id").alias("opponent_team_id"))
    starters = layers.int_player_stats.where(F.col("is_starter") == 1)
    return (starters.join(opp, [*LEAGUE_WEEK, "team_id"], "left")
            .groupBy(*LEAGUE_WEEK, "team_id", "opponent_team_id")
            .agg(F.sum("points_actual").alias("points_actual")))


def team_ownership_by_season(layers: Layers) -> DataFrame:
    lines = layers.int_player_stats.groupBy(*LEAGUE_WEEK, "team_id").agg(
        F.count(F.lit(1)).alias("n"))
    owned = lines.join(layers.team_owners, [*LEAGUE_WEEK, "team_id"], "left")
    names = layers.stg_members.groupBy(*LEAGUE_WEEK, F.col("member_id").alias("owner_id")).agg(
        F.min(full_name("first_name", "last_name")).alias("member_name"))
    return (owned.join(names, [*LEAGUE_WEEK, "owner_id"], "left")
            .groupBy("league_id", "season_id", "team_id",
                     F.col("owner_id").alias("member_id"), "member_name")
            .agg(F.sum("n").cast("bigint").alias("line_count")))
