"""Intermediate layer: typed, filtered and enriched rows built from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.functions.columns import IR_SLOT, is_starter, round2
from allplay.operators.allplay import all_play_record
from allplay.plans import staging

CHICAGO = "America/Chicago"


def int_teams(team_snapshots: DataFrame) -> DataFrame:
    """One typed row per team of each current team response."""
    return typed_teams(staging.stg_teams(team_snapshots))


def typed_teams(t: DataFrame) -> DataFrame:
    """Typed team columns from :func:`allplay.plans.staging.team_rows` output."""
    o = "t.record.overall"
    c = "t.transactionCounter"
    return t.select(
        "league_id", "season_id", "scoring_period_id",
        F.col("t.id").alias("team_id"),
        F.col("t.name").alias("team_name"),
        F.coalesce(F.col("t.abbrev"), F.col("t.name")).alias("team_abbrev"),
        F.col("t.primaryOwner").alias("primary_owner"),
        F.col(f"{o}.wins").alias("wins"),
        F.col(f"{o}.losses").alias("losses"),
        F.col(f"{o}.ties").alias("ties"),
        round2(f"{o}.pointsFor").alias("points_for"),
        round2(f"{o}.pointsAgainst").alias("points_against"),
        F.col(f"{c}.acquisitions").alias("acquisitions"),
        F.col(f"{c}.drops").alias("drops"),
        F.col(f"{c}.trades").alias("trades"),
        F.col(f"{c}.moveToIR").alias("move_to_ir"),
        F.col(f"{c}.misc").alias("misc"),
        round2(f"{c}.paid").alias("paid"),
    )


def int_games(pro_games: DataFrame) -> DataFrame:
    """One row per (season, game) with kick-off on the Chicago wall clock."""
    games = pro_games.groupBy("season_id", "game_id").agg(
        F.min(F.struct("scoring_period_id", "home_pro_team_id", "away_pro_team_id", "date_ms"))
        .alias("g"))
    with_secs = games.select(
        "season_id", "game_id", "g.scoring_period_id", "g.home_pro_team_id",
        "g.away_pro_team_id",
        F.expr("cast(g.date_ms div 1000 as bigint)").alias("_secs"),
    )
    local = with_secs.withColumn(
        "ts_game",
        F.expr(f"convert_timezone('UTC', '{CHICAGO}', "
               "timestampadd(SECOND, _secs, TIMESTAMP_NTZ'1970-01-01 00:00:00'))"),
    )
    hour = F.hour("ts_game")
    return local.select(
        "season_id", "game_id", "scoring_period_id", "home_pro_team_id", "away_pro_team_id",
        "ts_game",
        F.date_format("ts_game", "EEEE").alias("game_dow"),
        hour.alias("game_hour"),
        F.when(hour < 12, "morning").when(hour < 15, "early_afternoon")
        .when(hour < 18, "late_afternoon").when(hour.isNotNull(), "evening").alias("game_tod"),
    )


def int_scoring_periods(periods: DataFrame) -> DataFrame:
    """Every week from first to final inclusive of each league season."""
    ok = (F.col("first_scoring_period").isNotNull() & F.col("final_scoring_period").isNotNull()
          & (F.col("first_scoring_period") <= F.col("final_scoring_period")))
    return (
        periods.where(ok)
        .select("league_id", "season_id",
                F.explode(F.sequence("first_scoring_period", "final_scoring_period"))
                .alias("scoring_period_id"))
        .distinct()
    )


def matchup_sides(matchups: DataFrame) -> DataFrame:
    """Home and away views of each current-week schedule item as team/opponent rows."""
    cur = matchups.where(F.col("matchup_period_id") == F.col("scoring_period_id"))
    winner = F.upper("winner")
    home = F.struct(
        F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_team_id"),
        round2("home_total_points").alias("team_points"),
        round2("away_total_points").alias("opponent_points"),
        F.lit("HOME").alias("side"))
    away = F.struct(
        F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_team_id"),
        round2("away_total_points").alias("team_points"),
        round2("home_total_points").alias("opponent_points"),
        F.lit("AWAY").alias("side"))
    has_away = F.col("away_team_id").isNotNull() | F.col("away_total_points").isNotNull()
    sides = cur.select(
        "league_id", "season_id", "scoring_period_id", "schedule_id", "playoff_tier_type",
        winner.alias("_winner"),
        F.explode(F.when(has_away, F.array(home, away)).otherwise(F.array(home))).alias("s"),
    ).select("league_id", "season_id", "scoring_period_id", "schedule_id",
             "playoff_tier_type", "_winner", "s.*")
    decided = F.col("_winner").isin("HOME", "AWAY")
    tier = F.upper("playoff_tier_type")
    return sides.select(
        "league_id", "season_id", "scoring_period_id", "team_id", "schedule_id",
        "opponent_team_id", "playoff_tier_type",
        F.when(tier == "NONE", 1).otherwise(0).alias("is_regular_season"),
        F.when(tier == "WINNERS_BRACKET", 1).otherwise(0).alias("is_playoffs"),
        F.when(decided, F.when(F.col("_winner") == F.col("side"), 1).otherwise(0))
        .alias("team_won"),
        F.when(decided, F.when(F.col("_winner") != F.col("side"), 1).otherwise(0))
        .alias("team_lost"),
        F.when(~F.coalesce(decided, F.lit(False))
               & (F.col("team_points") == F.col("opponent_points")), 1)
        .otherwise(0).alias("team_tied"),
        "team_points", "opponent_points",
        F.col("_winner").alias("winner_upper"),
    )


INT_MATCHUP_COLUMNS = [
    "league_id", "season_id", "scoring_period_id", "team_id", "schedule_id", "opponent_team_id",
    "playoff_tier_type", "is_regular_season", "is_playoffs", "team_won", "team_lost",
    "team_tied", "team_points", "opponent_points", "all_play_wins", "all_play_losses",
    "all_play_ties", "power_pct", "power_rank",
]


def int_matchups_full(matchups: DataFrame) -> DataFrame:
    """int_matchups plus the upper-cased declared winner (``winner_upper``)."""
    sides = matchup_sides(matchups)
    return all_play_record(sides, ["league_id", "season_id", "scoring_period_id"], "team_points")


def int_matchups(matchups: DataFrame) -> DataFrame:
    return int_matchups_full(matchups).select(*INT_MATCHUP_COLUMNS)


def entry_blocks(roster_entries: DataFrame, carry=()) -> DataFrame:
    """Per roster entry: lineup attributes and the week's actual and projected maps.

    Only one-week blocks (split 1) of the body's own season and week count.
    Actual blocks have source 0 and carry the game id in ``externalId``;
    projections have source 1 and ``externalId`` = season then unpadded week.
    """
    p = "e.playerPoolEntry.player"
    actual = F.filter(f"{p}.stats", lambda s: (s["statSplitTypeId"] == 1)
                      & (s["seasonId"] == F.col("season_id"))
                      & (s["scoringPeriodId"] == F.col("scoring_period_id"))
                      & (s["statSourceId"] == 0))
    projected = F.filter(f"{p}.stats", lambda s: (s["statSplitTypeId"] == 1)
                         & (s["seasonId"] == F.col("season_id"))
                         & (s["scoringPeriodId"] == F.col("scoring_period_id"))
                         & (s["statSourceId"] == 1)
                         & (s["externalId"] == F.concat(F.col("season_id").cast("string"),
                                                        F.col("scoring_period_id").cast("string"))))
    return roster_entries.select(
        *carry, "league_id", "season_id", "scoring_period_id", "team_id",
        F.col(f"{p}.id").alias("player_id"),
        F.col(f"{p}.fullName").alias("player_full_name"),
        F.col("e.lineupSlotId").alias("lineup_slot_id"),
        F.col(f"{p}.proTeamId").alias("pro_team_id"),
        F.col(f"{p}.defaultPositionId").alias("default_position_id"),
        actual.alias("actual_blocks"),
        projected.alias("projected_blocks"),
    )


def _merged_map(blocks: str):
    """Union of the blocks' appliedStats (the first block wins a repeated stat).

    Nearly every player has one block of a kind, which is taken as it is: merging costs far more than reading it.
    """
    empty = F.create_map().cast("map<string,decimal(38,18)>")
    merged = F.aggregate(
        blocks, empty,
        lambda acc, b: F.map_concat(
            acc, F.map_filter(F.coalesce(b["appliedStats"], empty),
                              lambda k, v: ~F.array_contains(F.map_keys(acc), k))))
    return F.when(F.size(blocks) > 1, merged).otherwise(F.coalesce(F.get(blocks, F.lit(0))["appliedStats"], empty))


def player_stat_lines(roster_entries: DataFrame, carry=()) -> DataFrame:
    """Actual against projected points per (league, week, player, stat).

    Both sides come from the same roster entry, so the full outer match on
    stat id is a ``map_zip_with`` inside the row: no join and no shuffle.
    A player whom a response lists more than once counts once.
    """
    carry = list(carry)
    attributes = [*carry, "league_id", "season_id", "scoring_period_id", "team_id", "player_id",
                  "player_full_name", "lineup_slot_id", "pro_team_id", "default_position_id"]
    eb = entry_blocks(roster_entries.where(~F.coalesce("is_repeat", F.lit(False))), carry)
    game = F.try_element_at("actual_blocks", F.lit(1))["externalId"].try_cast("bigint")
    maps = eb.select(*attributes, game.alias("_game"), _merged_map("actual_blocks").alias("_actual"),
                     _merged_map("projected_blocks").alias("_projected"))
    zipped = F.map_zip_with("_actual", "_projected", lambda k, a, p: F.struct(a.alias("a"), p.alias("p")))
    return maps.select(
        *attributes, "_game", F.map_keys("_actual").alias("_actual_keys"), F.explode(zipped).alias("stat_key", "v"),
    ).select(
        *attributes,
        # the game is an attribute of the actual side: projection-only lines have none
        F.when(F.array_contains("_actual_keys", F.col("stat_key")), F.col("_game"))
        .alias("game_id_reported"),
        F.col("stat_key").cast("int").alias("stat_id"),
        round2("v.a").alias("points_actual"), round2("v.p").alias("points_projected"),
    )


def pro_team_week_games(games: DataFrame) -> DataFrame:
    """(season, week, pro team) -> game id, from both sides of each game."""
    sides = games.select(
        "season_id", "scoring_period_id", "game_id",
        F.explode(F.array("home_pro_team_id", "away_pro_team_id")).alias("pro_team_id"))
    return sides.where(F.col("pro_team_id").isNotNull()).groupBy(
        "season_id", "scoring_period_id", "pro_team_id").agg(F.min("game_id").alias("team_game_id"))


INT_PLAYER_STATS_COLUMNS = [
    "league_id", "season_id", "scoring_period_id", "team_id", "player_id", "player_full_name",
    "lineup_slot_id", "position_abbrev", "is_starter", "is_on_bench", "is_on_ir", "game_id",
    "game_id_imputed", "stat_id", "points_actual", "points_projected",
]


def int_player_stats_full(roster_entries: DataFrame, slots: DataFrame,
                          games: DataFrame) -> DataFrame:
    """int_player_stats plus pro_team_id and default_position_id."""
    lines = player_stat_lines(roster_entries)
    slot_lookup = F.broadcast(slots.select(
        F.col("id").alias("lineup_slot_id"), F.col("abbrev").alias("position_abbrev"),
        F.col("bench").alias("is_on_bench")))
    # One row per (season, week, pro team): its size is bounded by the seasons on
    # record times the pro teams and weeks of a season, whatever the number of
    # leagues, so it is broadcast and the stat lines are never shuffled for it.
    team_games = F.broadcast(pro_team_week_games(games))
    joined = (lines.join(slot_lookup, "lineup_slot_id", "left")
              .join(team_games, ["season_id", "scoring_period_id", "pro_team_id"], "left"))
    imputed = F.col("game_id_reported").isNull() & F.col("team_game_id").isNotNull()
    return joined.select(
        "league_id", "season_id", "scoring_period_id", "team_id", "player_id",
        "player_full_name", "lineup_slot_id", "position_abbrev",
        is_starter("lineup_slot_id").alias("is_starter"),
        "is_on_bench",
        (F.col("lineup_slot_id") == IR_SLOT).alias("is_on_ir"),
        F.coalesce("game_id_reported", "team_game_id").alias("game_id"),
        imputed.alias("game_id_imputed"),
        "stat_id", "points_actual", "points_projected",
        "pro_team_id", "default_position_id",
    )


def int_player_stats(roster_entries: DataFrame, slots: DataFrame, games: DataFrame) -> DataFrame:
    return int_player_stats_full(roster_entries, slots, games).select(*INT_PLAYER_STATS_COLUMNS)
