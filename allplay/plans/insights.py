"""Insight reports: standings, luck, lineups, drafting, waivers and player views.

Every report starts from the intermediate layer (current snapshots only,
points rounded to cents before any sum) and reduces to small groups before
joining, so no report collects an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from allplay.functions import pyudf
from allplay.functions.columns import BENCH_SLOT, IR_SLOT, is_starter, round2, safe_ratio
from allplay.functions.columns import url_league_id
from allplay.operators.changes import valid_versions
from allplay.operators.ordering import with_previous
from allplay.operators.snapshots import newest, valid_rows, with_url_parts
from allplay.operators.totals import SUM_TYPE
from allplay.plans.intermediate import int_teams, player_stat_lines, pro_team_week_games
from allplay.plans.layers import Layers
from allplay.plans.staging import parse, roster_entries_raw
from allplay.sources import payloads

LW = ["league_id", "season_id", "scoring_period_id"]

optimal_lineup_udf = F.arrow_udf(pyudf.optimal_lineup_cents, LongType())


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def _decided(m: DataFrame) -> DataFrame:
    """Rows whose declared winner is not UNDECIDED."""
    return m.where(F.coalesce(F.col("winner_upper"), F.lit("")) != "UNDECIDED")


def _regular(m: DataFrame) -> DataFrame:
    return m.where(F.upper("playoff_tier_type") == "NONE")


def player_week_points(layers: Layers) -> DataFrame:
    """Per (league, week, player): summed actual and projected line values.

    They count for every team that lists the player.
    """
    return layers.int_player_stats.groupBy(*LW, "player_id").agg(
        F.sum("points_actual").cast(SUM_TYPE).alias("actual"),
        F.sum("points_projected").cast(SUM_TYPE).alias("projected"),
        F.count("points_actual").alias("n_actual"),
        F.count("points_projected").alias("n_projected"))


# ---------------------------------------------------------------- standings
def season_standings(layers: Layers) -> DataFrame:
    m = _decided(_regular(layers.int_matchups_full))
    agg = m.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(_zero("team_won")).cast("bigint").alias("wins"),
        F.sum(_zero("team_lost")).cast("bigint").alias("losses"),
        F.sum(_zero("team_tied")).cast("bigint").alias("ties"),
        F.sum("team_points").cast(SUM_TYPE).alias("points_for"),
        F.sum("opponent_points").cast(SUM_TYPE).alias("points_against"))
    w = Window.partitionBy("league_id", "season_id").orderBy(
        F.col("wins").desc(), F.col("points_for").desc_nulls_last())
    return agg.withColumn("place", F.rank().over(w).cast("bigint"))


def cumulative_standings(layers: Layers) -> DataFrame:
    m = _decided(_regular(layers.int_matchups_full)).select(
        *LW, "team_id", _zero("team_won").alias("w"), _zero("team_lost").alias("l"),
        _zero("team_tied").alias("t"), "team_points", "all_play_wins", "all_play_losses",
        "all_play_ties")
    w = (Window.partitionBy("league_id", "season_id", "team_id").orderBy("scoring_period_id")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    run = m.select(
        *LW, "team_id",
        F.sum("w").over(w).cast("bigint").alias("wins"),
        F.sum("l").over(w).cast("bigint").alias("losses"),
        F.sum("t").over(w).cast("bigint").alias("ties"),
        F.sum("team_points").over(w).cast(SUM_TYPE).alias("points_for"),
        F.sum("all_play_wins").over(w).cast("bigint").alias("all_play_wins"),
        F.sum("all_play_losses").over(w).cast("bigint").alias("all_play_losses"),
        F.sum("all_play_ties").over(w).cast("bigint").alias("all_play_ties"))
    place = Window.partitionBy(*LW).orderBy(F.col("wins").desc(),
                                            F.col("points_for").desc_nulls_last())
    return run.withColumn("place", F.rank().over(place).cast("bigint"))


def expected_wins_by_season(layers: Layers) -> DataFrame:
    m = _decided(_regular(layers.int_matchups_full)).where(F.col("team_points").isNotNull())
    agg = m.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        (F.sum(_zero("team_won")) + 0.5 * F.sum(_zero("team_tied"))).cast("double")
        .alias("actual_wins"),
        F.coalesce(F.sum("power_pct"), F.lit(0.0)).alias("expected_wins"))
    return agg.withColumn("luck_wins", F.col("actual_wins") - F.col("expected_wins"))


def schedule_strength(layers: Layers) -> DataFrame:
    m = (_decided(_regular(layers.int_matchups_full))
         .where(F.col("opponent_team_id").isNotNull() & F.col("team_points").isNotNull()
                & F.col("opponent_points").isNotNull()))
    per_team = m.groupBy("league_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.col("opponent_points").cast("double")).alias("opponent_avg"))
    league = m.groupBy("league_id", "season_id").agg(
        F.avg(F.col("team_points").cast("double")).alias("league_avg"))
    return per_team.join(league, ["league_id", "season_id"]).withColumn(
        "difference", F.col("opponent_avg") - F.col("league_avg"))


def close_games(layers: Layers, margin: float = 5.0) -> DataFrame:
    s = layers.stg_matchups.where(
        (F.col("matchup_period_id") == F.col("scoring_period_id"))
        & (F.col("away_team_id").isNotNull() | F.col("away_total_points").isNotNull())
        & F.upper("winner").isin("HOME", "AWAY", "TIE"))
    g = s.select(*LW, "schedule_id", "home_team_id", "away_team_id",
                 round2("home_total_points").alias("home_points"),
                 round2("away_total_points").alias("away_points"),
                 F.when(F.upper("playoff_tier_type") == "WINNERS_BRACKET", 1).otherwise(0)
                 .alias("is_playoffs"))
    g = g.withColumn("margin", F.abs(F.col("home_points") - F.col("away_points"))
                     .cast("decimal(18,2)"))
    return g.where(F.col("margin") <= F.lit(margin).cast("decimal(18,2)")).select(
        *LW, "schedule_id", "home_team_id", "away_team_id", "home_points", "away_points",
        "margin", "is_playoffs")


def head_to_head_records(layers: Layers) -> DataFrame:
    m = layers.int_matchups_full.where(F.col("opponent_team_id").isNotNull()
                                       & F.col("winner_upper").isin("HOME", "AWAY", "TIE"))
    owners = layers.team_owners
    me = owners.select(*LW, "team_id", F.col("owner_id").alias("member_id"))
    opp = owners.select(*LW, F.col("team_id").alias("opponent_team_id"),
                        F.col("owner_id").alias("opponent_member_id"))
    j = (m.join(me, [*LW, "team_id"], "inner").join(opp, [*LW, "opponent_team_id"], "inner")
         .where(F.col("member_id").isNotNull() & F.col("opponent_member_id").isNotNull()
                & (F.col("member_id") != F.col("opponent_member_id"))))
    return j.groupBy("league_id", "member_id", "opponent_member_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(_zero("team_won")).cast("bigint").alias("wins"),
        F.sum(_zero("team_lost")).cast("bigint").alias("losses"),
        F.sum(_zero("team_tied")).cast("bigint").alias("ties"),
        F.sum("team_points").cast(SUM_TYPE).alias("points_for"),
        F.sum("opponent_points").cast(SUM_TYPE).alias("points_against"))


def _settings_by_week(layers: Layers) -> DataFrame:
    """Current settings responses parsed, with the body's league season and week."""
    return parse(layers.current("settings"), payloads.SETTINGS_SCHEMA).select(
        "league_id", F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"), "ts_load", "request_id", "b")


def league_champions(layers: Layers) -> DataFrame:
    finals = _settings_by_week(layers).groupBy("league_id", "season_id").agg(
        F.max("b.status.finalScoringPeriod").alias("scoring_period_id"))
    s = layers.stg_matchups.where(
        (F.col("matchup_period_id") == F.col("scoring_period_id"))
        & (F.upper("playoff_tier_type") == "WINNERS_BRACKET")
        & (F.col("away_team_id").isNotNull() | F.col("away_total_points").isNotNull())
        & F.upper("winner").isin("HOME", "AWAY"))
    title = s.join(finals, LW, "inner")
    home_won = F.upper("winner") == "HOME"
    games = title.select(
        *LW,
        F.when(home_won, F.col("home_team_id")).otherwise(F.col("away_team_id"))
        .alias("champion_team_id"),
        F.when(home_won, F.col("away_team_id")).otherwise(F.col("home_team_id"))
        .alias("runner_up_team_id"),
        round2(F.when(home_won, F.col("home_total_points")).otherwise(F.col("away_total_points")))
        .alias("champion_points"),
        round2(F.when(home_won, F.col("away_total_points")).otherwise(F.col("home_total_points")))
        .alias("runner_up_points"))
    one = games.groupBy("league_id", "season_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*games.columns)).alias("g")).where(
        F.col("_n") == 1).select("g.*")
    owners = layers.team_owners.select(*LW, F.col("team_id").alias("champion_team_id"),
                                       F.col("owner_id").alias("champion_member_id"))
    return one.join(owners, [*LW, "champion_team_id"], "left").select(
        "league_id", "season_id", "champion_team_id", "runner_up_team_id", "champion_points",
        "runner_up_points", "champion_member_id")


def team_name_history(layers: Layers) -> DataFrame:
    t = layers.int_teams.groupBy(*LW, "team_id").agg(
        F.min(F.struct("team_name", "primary_owner")).alias("v")).select(
        *LW, "team_id", F.col("v.team_name").alias("team_name"),
        F.col("v.primary_owner").alias("member_id"))
    w = Window.partitionBy("league_id", "team_id").orderBy("season_id", "scoring_period_id")
    prev_name, prev_owner = F.lag("team_name").over(w), F.lag("member_id").over(w)
    first = F.row_number().over(w) == 1
    flagged = t.select("*", F.when(first, 1).when(
        prev_name.eqNullSafe(F.col("team_name")) & prev_owner.eqNullSafe(F.col("member_id")), 0)
        .otherwise(1).alias("_new"))
    runs = flagged.withColumn("_run", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("league_id", "team_id", "_run").agg(
        F.min(F.struct("season_id", "scoring_period_id")).alias("f"),
        F.max(F.struct("season_id", "scoring_period_id")).alias("t"),
        F.count(F.lit(1)).alias("weeks"),
        F.first("team_name").alias("team_name"), F.first("member_id").alias("member_id"),
    ).select("league_id", "team_id", F.col("f.season_id").alias("from_season"),
             F.col("f.scoring_period_id").alias("from_week"),
             F.col("t.season_id").alias("to_season"),
             F.col("t.scoring_period_id").alias("to_week"), "weeks", "team_name", "member_id")


# ---------------------------------------------------------------- players
def top_scorers_per_week(layers: Layers, top: int = 3) -> DataFrame:
    pw = layers.int_player_stats.groupBy(*LW, "player_id").agg(
        F.sum("points_actual").cast(SUM_TYPE).alias("points"),
        F.min(F.struct("team_id", "player_full_name", "lineup_slot_id")).alias("a")).where(
        F.col("points").isNotNull())
    w = Window.partitionBy(*LW).orderBy(F.col("points").desc())
    ranked = pw.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)
    return ranked.select(*LW, F.col("rank").cast("bigint").alias("rank"), "player_id",
                         "a.player_full_name", "a.team_id", "a.lineup_slot_id", "points")


def player_season_totals(layers: Layers) -> DataFrame:
    lines = layers.int_player_stats
    weeks = lines.groupBy(*LW, "player_id").agg(
        F.sum("points_actual").cast(SUM_TYPE).alias("a"),
        F.sum("points_projected").cast(SUM_TYPE).alias("p"),
        F.max("is_starter").alias("started"),
        F.min("player_full_name").alias("name"))
    return weeks.groupBy("league_id", "season_id", "player_id").agg(
        F.max_by("name", "scoring_period_id").alias("player_full_name"),
        F.count(F.lit(1)).alias("weeks_rostered"),
        F.count(F.when(F.col("started") == 1, 1)).alias("weeks_started"),
        F.sum("a").cast(SUM_TYPE).alias("points_actual"),
        F.sum(F.when(F.col("started") == 1, F.col("a"))).cast(SUM_TYPE).alias("starter_points"),
        F.sum("p").cast(SUM_TYPE).alias("points_projected"))


def player_roster_share(layers: Layers) -> DataFrame:
    e = layers.stg_roster_entries
    leagues = layers.roster_teams.groupBy("season_id", "scoring_period_id").agg(
        F.count_distinct("league_id").alias("leagues"))
    per_league = e.where(F.col("player_id").isNotNull()).groupBy(
        "season_id", "scoring_period_id", "player_id", "league_id").agg(
        F.max(is_starter("lineup_slot_id")).alias("started"))
    agg = per_league.groupBy("season_id", "scoring_period_id", "player_id").agg(
        F.count(F.lit(1)).alias("rostered_leagues"),
        F.count(F.when(F.col("started") == 1, 1)).alias("started_leagues"))
    return agg.join(leagues, ["season_id", "scoring_period_id"]).select(
        "season_id", "scoring_period_id", "player_id", "leagues", "rostered_leagues",
        "started_leagues",
        (F.col("rostered_leagues") / F.col("leagues")).alias("rostered_share"),
        (F.col("started_leagues") / F.col("leagues")).alias("started_share"))


def distinct_rostered_players_approx(layers: Layers, rsd: float = 0.005) -> DataFrame:
    e = layers.stg_roster_entries
    return e.groupBy("season_id", "scoring_period_id").agg(
        F.count_distinct("league_id").alias("league_count"),
        F.approx_count_distinct("player_id", rsd).alias("players_approx"))


def weekly_score_quantiles(layers: Layers) -> DataFrame:
    m = _decided(layers.int_matchups_full).where(F.col("team_points").isNotNull())
    q = F.percentile_approx("team_points", [0.1, 0.5, 0.9], 100000)
    return m.groupBy("season_id", "scoring_period_id").agg(
        F.count(F.lit(1)).alias("team_count"), q.alias("q")).select(
        "season_id", "scoring_period_id", "team_count",
        F.col("q")[0].cast("decimal(18,2)").alias("p10"),
        F.col("q")[1].cast("decimal(18,2)").alias("p50"),
        F.col("q")[2].cast("decimal(18,2)").alias("p90"))


def projection_accuracy(layers: Layers) -> DataFrame:
    full = layers.int_player_stats_full
    pw = full.groupBy(*LW, "player_id").agg(
        F.sum("points_actual").alias("a"), F.sum("points_projected").alias("p"),
        F.min("default_position_id").alias("default_position_id")).where(
        F.col("a").isNotNull() & F.col("p").isNotNull())
    pos = F.broadcast(layers.lookup("positions").select(
        F.col("id").alias("default_position_id"), F.col("abbrev").alias("position")))
    err = (F.col("a") - F.col("p")).cast("double")
    return pw.join(pos, "default_position_id", "left").groupBy(
        "league_id", "season_id", "position").agg(
        F.count(F.lit(1)).alias("player_weeks"),
        F.avg(err).alias("mean_error"),
        F.avg(F.abs(err)).alias("mean_abs_error"),
        F.avg(F.when(F.abs(err) <= 5, 1.0).otherwise(0.0)).alias("within_5"))


def kickoff_bucket_points(layers: Layers) -> DataFrame:
    starters = layers.int_player_stats.where(F.col("is_starter") == 1)
    games = F.broadcast(layers.int_games.select("season_id", "game_id", "game_tod", "game_dow"))
    j = starters.join(games, ["season_id", "game_id"], "left")
    agg = j.groupBy("league_id", "season_id", "game_tod", "game_dow").agg(
        F.count_distinct("scoring_period_id", "player_id").alias("player_weeks"),
        F.sum("points_actual").cast(SUM_TYPE).alias("points_actual"))
    return agg.withColumn("per_player_week", safe_ratio("points_actual", "player_weeks"))


def rescore_from_rules(layers: Layers) -> DataFrame:
    e = layers.roster_entries_raw.where(~F.coalesce("is_repeat", F.lit(False)))
    p = "e.playerPoolEntry.player"
    actual = F.filter(f"{p}.stats", lambda s: (s["statSplitTypeId"] == 1)
                      & (s["statSourceId"] == 0)
                      & (s["seasonId"] == F.col("season_id"))
                      & (s["scoringPeriodId"] == F.col("scoring_period_id")))
    blocks = e.select(*LW, F.col(f"{p}.id").alias("player_id"),
                      F.try_element_at(actual, F.lit(1)).alias("s")).where(F.col("s").isNotNull())
    keys = F.array_distinct(F.concat(F.coalesce(F.map_keys("s.stats"), F.array()),
                                     F.coalesce(F.map_keys("s.appliedStats"), F.array())))
    lines = blocks.select(*LW, "player_id", "s", F.explode(keys).alias("k")).select(
        *LW, "player_id", F.col("k").cast("int").alias("stat_id"),
        F.col("s.stats")[F.col("k")].alias("raw"),
        F.col("s.appliedStats")[F.col("k")].alias("applied"))
    items = _settings_by_week(layers).select(
        *LW, F.posexplode("b.settings.scoringSettings.scoringItems").alias("pos", "it"))
    rules = items.groupBy(*LW, F.col("it.statId").alias("stat_id")).agg(
        F.min_by("it.points", "pos").alias("rule"))
    j = lines.join(rules, [*LW, "stat_id"], "left").where(
        F.col("applied").isNotNull() | (F.col("raw").isNotNull() & F.col("rule").isNotNull()))
    # operands narrow enough for the product to keep all its places until it is rounded
    rescored = round2(F.col("raw").cast("decimal(18,9)") * F.col("rule").cast("decimal(18,9)"))
    out = j.select(*LW, "player_id", "stat_id", F.col("raw").cast("double").alias("raw_value"),
                   F.col("rule").cast("double").alias("rule_points"),
                   rescored.alias("rescored_points"), round2("applied").alias("applied_points"))
    return out.withColumn("diff", (F.col("applied_points") - F.col("rescored_points"))
                          .cast("decimal(18,2)"))


# ---------------------------------------------------------------- lineups
def lineup_mistakes(layers: Layers) -> DataFrame:
    e = layers.stg_roster_entries
    games = F.broadcast(pro_team_week_games(layers.int_games))
    starters = e.where(is_starter("lineup_slot_id") == 1)
    with_game = starters.join(games, ["season_id", "scoring_period_id", "pro_team_id"], "left")
    reason = (F.when(F.col("team_game_id").isNull(), "bye")
              .when(F.col("injury_status") == "OUT", "out"))
    flagged = with_game.select(*LW, "team_id", "player_id", "lineup_slot_id",
                               reason.alias("reason")).where(F.col("reason").isNotNull())
    points = player_week_points(layers).select(*LW, "player_id", "actual")
    bench = (e.where(F.col("lineup_slot_id") == BENCH_SLOT)
             .join(points, [*LW, "player_id"], "left")
             .select(*LW, "team_id", "actual",
                     F.explode(F.array_distinct("eligible_slots")).alias("lineup_slot_id"))
             .groupBy(*LW, "team_id", "lineup_slot_id")
             .agg(F.max("actual").cast(SUM_TYPE).alias("best_bench_points")))
    return flagged.join(bench, [*LW, "team_id", "lineup_slot_id"], "left").select(
        *LW, "team_id", "player_id", "lineup_slot_id", "reason", "best_bench_points")


def _cents_to_points(c: str):
    return (F.col(c).cast("decimal(28,0)") / 100).cast(SUM_TYPE)


def lineup_efficiency(layers: Layers) -> DataFrame:
    """Started points against the best lineup each team-week's roster allowed.

    A roster is bounded by league rules (tens of players), so each team-week's
    players are gathered into one array and the exact optimum is computed by
    a vectorised UDF that solves many team-weeks per Arrow batch.
    """
    e = layers.stg_roster_entries.where(
        F.coalesce(F.col("lineup_slot_id"), F.lit(-1)) != IR_SLOT)
    points = player_week_points(layers).select(*LW, "player_id", "actual")
    scored_weeks = layers.int_player_stats.where(F.col("points_actual").isNotNull()).select(
        *LW).distinct()
    counts = newest(_settings_by_week(layers), LW, ["b"]).select(
        *LW, F.col("b.settings.rosterSettings.lineupSlotCounts").alias("slot_counts"))
    cents = (F.coalesce(F.col("actual"), F.lit(0)) * 100).cast("bigint")
    players = (e.join(scored_weeks, LW, "left_semi")
               .join(points, [*LW, "player_id"], "left")
               .select(*LW, "team_id", "lineup_slot_id", "eligible_slots", cents.alias("cents")))
    teams = players.groupBy(*LW, "team_id").agg(
        F.sum(F.when(is_starter("lineup_slot_id") == 1, F.col("cents")).otherwise(0))
        .alias("actual_cents"),
        F.collect_list(F.struct("cents", "eligible_slots")).alias("roster"))
    solved = teams.join(counts, LW, "left").select(
        *LW, "team_id", "actual_cents",
        optimal_lineup_udf("roster", "slot_counts").alias("optimal_cents"))
    out = solved.select(*LW, "team_id", _cents_to_points("actual_cents").alias("actual_points"),
                        _cents_to_points("optimal_cents").alias("optimal_points"))
    return out.select("*", (F.col("optimal_points") - F.col("actual_points")).cast(SUM_TYPE)
                      .alias("points_left"),
                      safe_ratio("actual_points", "optimal_points").alias("efficiency"))


def manager_efficiency_by_season(layers: Layers) -> DataFrame:
    eff = lineup_efficiency(layers)
    owned = eff.join(layers.team_owners, [*LW, "team_id"], "inner").where(
        F.col("owner_id").isNotNull())
    agg = owned.groupBy("league_id", "season_id", F.col("owner_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.sum("actual_points").cast(SUM_TYPE).alias("actual_points"),
        F.sum("optimal_points").cast(SUM_TYPE).alias("optimal_points"))
    agg = agg.withColumn("efficiency", safe_ratio("actual_points", "optimal_points"))
    w = Window.partitionBy("league_id", "season_id").orderBy(F.col("efficiency").desc_nulls_last())
    return agg.withColumn("rank", F.rank().over(w).cast("bigint"))


def _latest_team_response(layers: Layers) -> DataFrame:
    """int_teams rows of the newest valid team response of each (league, URL season)."""
    v = with_url_parts(valid_rows(layers.raw("team")))
    latest = newest(v, ["league_id", "season_id"], ["request_url", "request_id", "ts_load", "res"])
    return int_teams(latest.select("request_url", "request_id", "ts_load", "res"))


def waiver_activity(layers: Layers) -> DataFrame:
    teams = _latest_team_response(layers)
    points = player_week_points(layers).select(*LW, "player_id", "actual")
    adds = (layers.stg_roster_entries
            .where((F.col("acquisition_type") == "ADD") & (is_starter("lineup_slot_id") == 1))
            .join(points, [*LW, "player_id"], "left")
            .groupBy("league_id", "season_id", "team_id")
            .agg(F.sum("actual").cast(SUM_TYPE).alias("added_starter_points")))
    return teams.join(adds, ["league_id", "season_id", "team_id"], "left").select(
        "league_id", "season_id", "team_id", F.col("primary_owner").alias("member_id"),
        "acquisitions", "drops", "trades", "paid", "added_starter_points")


def draft_value(layers: Layers) -> DataFrame:
    week1 = layers.roster_entries_raw.where(F.col("scoring_period_id") == 1)
    teams = layers.roster_teams.where(
        (F.col("scoring_period_id") == 1) & F.col("team_id").isNotNull()).select(
        "league_id", "season_id", "team_id").distinct()
    p = "e.playerPoolEntry.player"
    drafted = week1.where(F.col("e.acquisitionType") == "DRAFT").select(
        "league_id", "season_id", "team_id", F.col(f"{p}.id").alias("player_id")).distinct()
    weekly = layers.int_player_stats.groupBy(*LW, "player_id").agg(
        F.sum("points_actual").alias("actual"))
    season_points = weekly.groupBy("league_id", "season_id", "player_id").agg(
        F.sum("actual").alias("season_actual"))
    per_team = (drafted.join(season_points, ["league_id", "season_id", "player_id"], "left")
                .groupBy("league_id", "season_id", "team_id")
                .agg(F.count(F.lit(1)).alias("drafted_players"),
                     F.sum("season_actual").cast(SUM_TYPE).alias("draft_points")))
    out = teams.join(per_team, ["league_id", "season_id", "team_id"], "left").select(
        "league_id", "season_id", "team_id",
        F.coalesce("drafted_players", F.lit(0)).cast("bigint").alias("drafted_players"),
        "draft_points")
    w = Window.partitionBy("league_id", "season_id").orderBy(F.col("draft_points").desc_nulls_last())
    return out.withColumn("rank", F.rank().over(w).cast("bigint"))


# ---------------------------------------------------------------- corrections
def stat_corrections(layers: Layers) -> DataFrame:
    """Actual stat points that changed between successive valid bodies of a roster URL.

    Only consecutive pairs whose body text differs can hold a change, and each
    distinct body taking part in such a pair is parsed once.
    """
    log = layers.raw("roster").withColumn("endpoint", F.lit("roster"))
    pairs = with_previous(valid_versions(log), ["request_url"], ("ts_load", "request_id"),
                          ["request_id", "body_sha"]).select(
        "request_url", "request_id", "ts_load", "body_sha", "previous_request_id",
        "previous_body_sha",
    ).where(F.col("previous_body_sha").isNotNull()
            & (F.col("previous_body_sha") != F.col("body_sha")))
    needed = (pairs.select(F.col("body_sha").alias("sha"))
              .union(pairs.select(F.col("previous_body_sha").alias("sha"))).distinct())
    bodies = (valid_rows(log).select(F.sha2("res", 256).alias("sha"), "res")
              .join(needed, "sha", "left_semi").dropDuplicates(["sha"]))
    snap = bodies.select("sha", F.lit(None).cast("string").alias("request_url"),
                         F.lit(None).cast("bigint").alias("request_id"),
                         F.lit(None).cast("timestamp").alias("ts_load"), "res")
    entries = roster_entries_raw(snap, carry=("sha",))
    header = entries.select("sha", "season_id", "scoring_period_id").distinct()
    # every team that lists a player counts, so no entry is left out as a repeat
    lines = player_stat_lines(entries.withColumn("is_repeat", F.lit(False)), carry=("sha",)).where(
        F.col("points_actual").isNotNull()).groupBy("sha", "team_id", "player_id", "stat_id").agg(
        F.min("points_actual").alias("points_actual"))
    cur = pairs.join(lines.withColumnRenamed("sha", "body_sha"), "body_sha").select(
        "request_id", "team_id", "player_id", "stat_id", F.col("points_actual").alias("new_points"))
    prev = pairs.join(lines.withColumnRenamed("sha", "previous_body_sha"),
                      "previous_body_sha").select(
        "request_id", "team_id", "player_id", "stat_id", F.col("points_actual").alias("old_points"))
    diff = cur.join(prev, ["request_id", "team_id", "player_id", "stat_id"], "full").where(
        ~F.col("old_points").eqNullSafe(F.col("new_points")))
    meta = pairs.join(header.withColumnRenamed("sha", "body_sha"), "body_sha", "left").select(
        "request_id", "previous_request_id", "ts_load", "season_id", "scoring_period_id",
        url_league_id().alias("league_id"))
    return diff.join(meta, "request_id").select(
        "league_id", "season_id", "scoring_period_id", "request_id", "previous_request_id",
        "ts_load", "team_id", "player_id", "stat_id", "old_points", "new_points")
