"""Marts: six keyed dimensions, the time dimension, the fact table and the OBT.

Keys are MD5 surrogate keys of natural columns (see
:func:`allplay.functions.columns.surrogate_key`). Dimensions are de-duplicated
on their key so that joins from the fact never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.functions.columns import full_name, surrogate_key

LEAGUE_WEEK = ("league_id", "season_id", "scoring_period_id")


def dim_games(games: DataFrame) -> DataFrame:
    return games.select(
        surrogate_key("game_id").alias("game_key"), "game_id", "season_id", "scoring_period_id",
        "home_pro_team_id", "away_pro_team_id", "ts_game", "game_dow", "game_hour", "game_tod",
    ).dropDuplicates(["game_key"])


def dim_matchups(matchups: DataFrame) -> DataFrame:
    return matchups.select(
        surrogate_key(*LEAGUE_WEEK, "team_id").alias("matchup_key"),
        *LEAGUE_WEEK, "team_id", "opponent_team_id", "playoff_tier_type", "is_regular_season",
        "is_playoffs", "team_won", "team_lost", "team_tied", "team_points", "opponent_points",
        "all_play_wins", "all_play_losses", "all_play_ties", "power_rank",
    ).dropDuplicates(["matchup_key"])


def dim_members(members: DataFrame) -> DataFrame:
    return members.select(
        surrogate_key(*LEAGUE_WEEK, "member_id").alias("member_key"),
        *LEAGUE_WEEK, "member_id", "display_name", "first_name", "last_name",
        full_name("first_name", "last_name").alias("member_name"),
    ).dropDuplicates(["member_key"])


def dim_players(player_stats: DataFrame) -> DataFrame:
    cols = ["team_id", "player_full_name", "lineup_slot_id", "position_abbrev", "is_starter",
            "is_on_bench", "is_on_ir"]
    natural = [*LEAGUE_WEEK, "game_id", "player_id"]
    players = player_stats.groupBy(*natural).agg(F.min(F.struct(*cols)).alias("p"))
    return players.select(surrogate_key(*natural).alias("player_key"), *natural, "p.*")


def dim_teams(teams: DataFrame) -> DataFrame:
    return teams.select(
        surrogate_key(*LEAGUE_WEEK, "team_id").alias("team_key"),
        *LEAGUE_WEEK, "team_id", "team_name", "team_abbrev", "primary_owner", "wins", "losses",
        "ties", "points_for", "points_against", "acquisitions", "drops", "trades", "move_to_ir",
        "paid",
    ).dropDuplicates(["team_key"])


def dim_stats(player_stats: DataFrame, stats_lookup: DataFrame) -> DataFrame:
    distinct = player_stats.select("season_id", "scoring_period_id", "game_id", "stat_id").distinct()
    labels = F.broadcast(stats_lookup.select(
        F.col("id").alias("stat_id"), F.col("displayAbbrev").alias("stat_abbrev"),
        F.col("statCategoryId").alias("stat_category_id"),
        F.col("statTypeId").alias("stat_type_id")))
    return distinct.join(labels, "stat_id", "left").select(
        surrogate_key("season_id", "scoring_period_id", "game_id", "stat_id").alias("stat_key"),
        "season_id", "scoring_period_id", "game_id", "stat_id", "stat_abbrev",
        "stat_category_id", "stat_type_id",
    )


def dim_time(spine: DataFrame) -> DataFrame:
    return spine.select(
        surrogate_key(*LEAGUE_WEEK).alias("time_key"), *LEAGUE_WEEK,
    ).dropDuplicates(["time_key"])


def team_owner_bridge(teams: DataFrame) -> DataFrame:
    """(league, season, week, team) -> primary owner, one row per team-week."""
    return teams.groupBy(*LEAGUE_WEEK, "team_id").agg(F.min("primary_owner").alias("owner_id"))


FACT_COLUMNS = [
    "league_id", "season_id", "scoring_period_id", "player_id", "stat_id", "time_key",
    "stat_key", "game_key", "player_key", "team_key", "matchup_key", "member_key",
    "points_actual", "points_projected",
]


def fact_keys() -> dict:
    """The keys of a fact, from a stat line with its team's ``owner_id``."""
    return {
        "time_key": surrogate_key(*LEAGUE_WEEK),
        "stat_key": surrogate_key("season_id", "scoring_period_id", "game_id", "stat_id"),
        "game_key": surrogate_key("game_id"),
        "player_key": surrogate_key(*LEAGUE_WEEK, "game_id", "player_id"),
        "team_key": surrogate_key(*LEAGUE_WEEK, "team_id"),
        "matchup_key": surrogate_key(*LEAGUE_WEEK, "team_id"),
        "member_key": surrogate_key(*LEAGUE_WEEK, "owner_id"),
    }


def fct_points(player_stats: DataFrame, owners: DataFrame) -> DataFrame:
    """One row per stat line with the six dimension keys and the time key."""
    lines = player_stats.join(owners, [*LEAGUE_WEEK, "team_id"], "left")
    keys = [key.alias(name) for name, key in fact_keys().items()]
    return lines.select(*LEAGUE_WEEK, "player_id", "stat_id", *keys, "points_actual", "points_projected")


OBT_COLUMNS = [
    "league_id", "season_id", "scoring_period_id", "stat_id", "stat_abbrev", "points_actual",
    "points_projected", "game_id", "ts_game", "game_dow", "game_tod", "player_full_name",
    "position_abbrev", "is_starter", "is_on_bench", "is_on_ir", "team_id", "team_name",
    "member_id", "member_name", "opponent_team_id", "is_regular_season", "is_playoffs",
    "team_won", "team_lost", "team_tied", "team_points", "opponent_points", "all_play_wins",
    "all_play_losses", "all_play_ties", "power_rank",
]


def team_week_attributes(owners: DataFrame, dims: dict) -> DataFrame:
    """Team, matchup and member attributes of each team-week, keyed by team_key.

    ``team_key`` and ``matchup_key`` hash the same values, and every fact line of
    a team-week carries the key of its one owner (``owners``, see
    :func:`team_owner_bridge`), so the three team-week dimensions become one table
    and the fact needs one join for them instead of three.
    """
    t = dims["teams"].select(F.col("team_key").alias("k"), F.col("team_id").alias("_team_team"),
                             "team_name")
    m = dims["matchups"].select(
        F.col("matchup_key").alias("k"), F.col("team_id").alias("_matchup_team"),
        "opponent_team_id", "is_regular_season", "is_playoffs", "team_won", "team_lost",
        "team_tied", "team_points", "opponent_points", "all_play_wins", "all_play_losses",
        "all_play_ties", "power_rank")
    keyed = owners.select(surrogate_key(*LEAGUE_WEEK, "team_id").alias("k"),
                          surrogate_key(*LEAGUE_WEEK, "owner_id").alias("member_key"))
    members = keyed.join(dims["members"].select("member_key", "member_id", "member_name"),
                          "member_key", "left").drop("member_key")
    return t.join(m, "k", "full").join(members, "k", "full").withColumnRenamed("k", "team_key")


# Columns of the wide table by where they come from; the team's id may come from three dimensions.
LINE_COLUMNS = [*LEAGUE_WEEK, "stat_id", "points_actual", "points_projected"]
GAME_COLUMNS = ["game_id", "ts_game", "game_dow", "game_tod"]
STAT_COLUMNS = ["stat_abbrev"]
PLAYER_COLUMNS = ["player_full_name", "position_abbrev", "is_starter", "is_on_bench", "is_on_ir", "team_id"]
TEAM_WEEK_COLUMNS = [c for c in OBT_COLUMNS if c not in (*LINE_COLUMNS, *GAME_COLUMNS, *STAT_COLUMNS, *PLAYER_COLUMNS)] + ["team_id"]


def dims_for(columns) -> list[str]:
    """The dimensions that some of these wide-table columns come from."""
    sources = [(GAME_COLUMNS, ["games"]), (STAT_COLUMNS, ["stats"]), (PLAYER_COLUMNS, ["players"]),
               (TEAM_WEEK_COLUMNS, ["teams", "matchups", "members"])]
    return [d for source, dims in sources if set(source) & set(columns) for d in dims]


def used_attributes(facts: dict, dims: dict, owners: DataFrame) -> list[DataFrame]:
    """The attributes that the wide table shows, in a few narrow tables: rows of the dimensions whose keys some fact has.

    ``facts`` has a table with the keys of the facts for each dimension. The result's columns hold the same different
    values as the wide table's, without a row per fact.
    """
    tables = {"games": ("game_key", dims["games"].select("game_key", *GAME_COLUMNS)), "stats": ("stat_key", dims["stats"].select("stat_key", *STAT_COLUMNS)),
              "players": ("player_key", dims["players"].select("player_key", *PLAYER_COLUMNS)),
              "teams": ("team_key", team_week_attributes(owners, dims).select("team_key", *[c for c in TEAM_WEEK_COLUMNS if c != "team_id"]))}
    return [t.join(facts[d].select(k).distinct(), k, "left_semi").drop(k) for d, (k, t) in tables.items()]


def _short_keys(table: DataFrame) -> DataFrame:
    """The table with each hex key as its 16 bytes: a shuffle moves half as much, as hashes do not compress."""
    return table.select(*[F.unhex(c).alias(c) if c.endswith("_key") else c for c in table.columns])


def obt(fact: DataFrame, dims: dict, owners: DataFrame, columns=tuple(OBT_COLUMNS)) -> DataFrame:
    """The fact widened with the attributes of its six dimensions (left joins).

    With fewer ``columns``, ``dims`` needs and the plan joins only the dimensions they come from (see :func:`dims_for`).

    Players join on their key; teams, matchups and members join once, as one
    team-week table. Games and stats grow with the seasons, not with the leagues,
    so adaptive execution normally finds them small enough to broadcast.
    """
    wide = _short_keys(fact)
    if "games" in dims:
        wide = wide.join(_short_keys(dims["games"].select("game_key", *GAME_COLUMNS)), "game_key", "left")
    if "stats" in dims:
        wide = wide.join(_short_keys(dims["stats"].select("stat_key", *STAT_COLUMNS)), "stat_key", "left")
    if "players" in dims:
        players = dims["players"].select("player_key", *PLAYER_COLUMNS).withColumnRenamed("team_id", "_player_team")
        wide = wide.join(_short_keys(players), "player_key", "left")
    if "teams" in dims:
        wide = wide.join(_short_keys(team_week_attributes(owners, dims)), "team_key", "left")
    if "team_id" in columns:
        wide = wide.withColumn("team_id", F.coalesce("_player_team", "_team_team", "_matchup_team"))
    return wide.select(*columns)
