"""Staging: current snapshots flattened into typed rows.

Each function takes the current snapshots of one endpoint (as returned by
:func:`allplay.operators.snapshots.current_snapshots`) and parses the body once
with a narrow schema. Arrays are exploded with ``explode`` (not
``explode_outer``): an empty or missing array yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from allplay.functions import pyudf
from allplay.functions.columns import url_league_id, url_season_id
from allplay.sources import payloads


def parse(snapshots: DataFrame, schema: str, carry=()) -> DataFrame:
    """League from the URL and the parsed body ``b``."""
    return snapshots.select(
        *carry, "request_url", "request_id", "ts_load",
        url_league_id().alias("league_id"),
        F.from_json("res", schema).alias("b"),
    )


def stg_matchups(matchup_snapshots: DataFrame) -> DataFrame:
    """One row per schedule item of each current matchup-score response."""
    items = parse(matchup_snapshots, payloads.MATCHUP_SCHEMA).select(
        "league_id",
        F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"),
        F.explode("b.schedule").alias("m"),
    )
    return items.select(
        "league_id", "season_id", "scoring_period_id",
        F.col("m.id").alias("schedule_id"),
        F.col("m.matchupPeriodId").alias("matchup_period_id"),
        F.col("m.winner").alias("winner"),
        F.col("m.playoffTierType").alias("playoff_tier_type"),
        F.col("m.home.teamId").alias("home_team_id"),
        F.col("m.home.totalPoints").alias("home_total_points"),
        F.col("m.away.teamId").alias("away_team_id"),
        F.col("m.away.totalPoints").alias("away_total_points"),
    )


def stg_pro_games(pro_snapshots: DataFrame) -> DataFrame:
    """Game listings: pro team, then week, then game. A game appears under both teams."""
    teams = pro_snapshots.select(
        url_season_id().alias("season_id"),
        F.explode(F.from_json("res", payloads.PRO_SCHEDULE_SCHEMA)["settings"]["proTeams"]).alias("t"),
    )
    weeks = teams.select(
        "season_id", F.col("t.id").alias("listing_pro_team_id"),
        F.explode("t.proGamesByScoringPeriod").alias("week_key", "games"),
    )
    games = weeks.select(
        "season_id", "listing_pro_team_id", F.col("week_key").cast("int").alias("week_key"),
        F.explode("games").alias("g"),
    )
    return games.select(
        "season_id", "listing_pro_team_id", "week_key",
        F.col("g.id").alias("game_id"),
        F.col("g.scoringPeriodId").alias("scoring_period_id"),
        F.col("g.date").alias("date_ms"),
        F.col("g.homeProTeamId").alias("home_pro_team_id"),
        F.col("g.awayProTeamId").alias("away_pro_team_id"),
    )


def roster_entries_raw(roster_snapshots: DataFrame, carry=()) -> DataFrame:
    """The entries of :func:`roster_listing`."""
    return listed_entries(roster_listing(roster_snapshots, carry))


def listed_entries(listing: DataFrame) -> DataFrame:
    return listing.where("place is not null").drop("place")


def listed_teams(listing: DataFrame) -> DataFrame:
    """:func:`roster_teams` from a :func:`roster_listing`, so that bodies are parsed once for both."""
    return listing.where("place is null or place = 0").select("league_id", "season_id", "scoring_period_id", "team_id")


def roster_listing(roster_snapshots: DataFrame, carry=()) -> DataFrame:
    """teams[] x roster.entries[] with the body's season and week (struct ``e``) and each entry's ``place`` in its team.

    A team without entries, and a response without teams, has one row without a place.

    A response can list a player more than once, on two teams for example. ``is_repeat``
    marks all but one of these entries; the one kept has stats, if any has, and the smallest
    team id. The entries are compared inside the response, so nothing is shuffled for it.
    """
    keep = [*carry, "league_id", "request_url", "request_id", "ts_load", "season_id",
            "scoring_period_id"]
    bodies = parse(roster_snapshots, payloads.ROSTER_SCHEMA, list(carry)).select(
        *keep[:-2], F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"), F.col("b.teams").alias("teams"))
    listed = F.transform("teams", lambda t: F.transform(
        t["roster"]["entries"], lambda e, i: _entry_rank(t["id"], e, i)))
    ranked = bodies.select("*", F.array_sort(F.flatten(F.filter(
        listed, lambda entries: entries.isNotNull()))).alias("ranked"))
    repeats = F.filter("ranked", lambda r, i: (i > 0) & (
        r["player_id"] == F.get("ranked", i - 1)["player_id"]))
    teams = ranked.select(*keep, repeats.alias("repeats"), F.explode_outer("teams").alias("t"))
    entries = teams.select(*keep, "repeats", F.col("t.id").alias("team_id"),
                           F.posexplode_outer("t.roster.entries").alias("place", "e"))
    return entries.select(
        *keep, "team_id", "e", "place",
        F.array_contains("repeats", _entry_rank(F.col("team_id"), F.col("e"), F.col("place")))
        .alias("is_repeat"))


def _entry_rank(team_id, entry, place):
    """Sorts the entries of one player: those with stats first, then by team and place."""
    player = entry["playerPoolEntry"]["player"]
    return F.struct(player["id"].alias("player_id"),
                    (F.coalesce(F.size(player["stats"]), F.lit(0)) <= 0).alias("no_stats"),
                    team_id.alias("team_id"), place.alias("place"))


def roster_teams(roster_snapshots: DataFrame) -> DataFrame:
    """One row per team of each roster snapshot, empty rosters included (NULL team_id: no teams)."""
    schema = "seasonId int, scoringPeriodId int, teams array<struct<id: int>>"
    return parse(roster_snapshots, schema).select(
        "league_id", F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"),
        F.explode_outer("b.teams.id").alias("team_id"))


def stg_roster_entries(roster_snapshots: DataFrame) -> DataFrame:
    """One row per rostered player per league team week."""
    return roster_entry_rows(roster_entries_raw(roster_snapshots))


def roster_entry_rows(e: DataFrame) -> DataFrame:
    """Typed entry columns from :func:`roster_entries_raw` output."""
    p = "e.playerPoolEntry.player"
    return e.select(
        "league_id", "season_id", "scoring_period_id", "team_id",
        F.col(f"{p}.id").alias("player_id"),
        F.col(f"{p}.fullName").alias("full_name"),
        F.col("e.lineupSlotId").alias("lineup_slot_id"),
        F.col("e.acquisitionType").alias("acquisition_type"),
        F.timestamp_millis(F.col("e.acquisitionDate")).alias("acquisition_ts"),
        F.col("e.injuryStatus").alias("injury_status"),
        F.col(f"{p}.defaultPositionId").alias("default_position_id"),
        F.col(f"{p}.proTeamId").alias("pro_team_id"),
        F.col(f"{p}.injured").alias("injured"),
        F.col(f"{p}.eligibleSlots").alias("eligible_slots"),
    )


def stg_player_stats(roster_snapshots: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per stat block of each rostered player, with the lineup slot looked up."""
    return player_stat_blocks(roster_entries_raw(roster_snapshots), slots)


def player_stat_blocks(e: DataFrame, slots: DataFrame) -> DataFrame:
    """Stat blocks with slot labels from :func:`roster_entries_raw` output."""
    p = "e.playerPoolEntry.player"
    blocks = e.select(
        "league_id", "season_id", "scoring_period_id", "team_id",
        F.col("e.lineupSlotId").alias("lineup_slot_id"),
        F.col(f"{p}.id").alias("player_id"),
        F.col(f"{p}.fullName").alias("player_full_name"),
        F.explode(f"{p}.stats").alias("s"),
    )
    slot_lookup = F.broadcast(slots.select(
        F.col("id").alias("lineup_slot_id"), F.col("abbrev").alias("slot_abbrev"),
        F.col("name").alias("slot_name"), F.col("bench").alias("is_bench")))
    return blocks.join(slot_lookup, "lineup_slot_id", "left").select(
        "league_id", "season_id", "scoring_period_id", "team_id", "lineup_slot_id",
        "slot_abbrev", "slot_name", "is_bench", "player_id", "player_full_name",
        F.col("s.seasonId").alias("stat_season_id"),
        F.col("s.scoringPeriodId").alias("stat_scoring_period_id"),
        F.col("s.externalId").alias("external_id"),
        F.col("s.statSourceId").alias("stat_source_id"),
        F.col("s.statSplitTypeId").alias("stat_split_type_id"),
        F.col("s.appliedTotal").alias("applied_total"),
        F.col("s.appliedStats").alias("applied_stats"),
    )


def stg_scoring_periods(settings_snapshots: DataFrame) -> DataFrame:
    """Distinct (league, season, first week, final week) of current settings responses."""
    return parse(settings_snapshots, payloads.SETTINGS_SCHEMA).select(
        "league_id",
        F.col("b.seasonId").alias("season_id"),
        F.col("b.status.firstScoringPeriod").alias("first_scoring_period"),
        F.col("b.status.finalScoringPeriod").alias("final_scoring_period"),
    ).distinct()


canonical_member_json = F.pandas_udf(pyudf.sorted_json_text, StringType())


def team_bodies(team_snapshots: DataFrame) -> DataFrame:
    """Current team responses parsed once: league from the URL and the body ``b``."""
    return parse(team_snapshots, payloads.TEAM_SCHEMA)


def stg_members(team_snapshots: DataFrame) -> DataFrame:
    """One row per member of each current team response."""
    return member_rows(team_bodies(team_snapshots))


def member_rows(bodies: DataFrame) -> DataFrame:
    """Members of parsed team responses (see :func:`team_bodies`)."""
    rows = bodies.select(
        "league_id",
        F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"),
        F.explode("b.members").alias("member_text"),
    )
    m = F.from_json("member_text", payloads.MEMBER_SCHEMA)
    return rows.select(
        "league_id", "season_id", "scoring_period_id",
        m["id"].alias("member_id"),
        m["displayName"].alias("display_name"),
        m["firstName"].alias("first_name"),
        m["lastName"].alias("last_name"),
        canonical_member_json("member_text").alias("member_json"),
    )


def stg_teams(team_snapshots: DataFrame) -> DataFrame:
    """teams[] of each current team response as a struct column ``t``."""
    return team_rows(team_bodies(team_snapshots))


def team_rows(bodies: DataFrame) -> DataFrame:
    """teams[] of parsed team responses as a struct column ``t``."""
    return bodies.select(
        "league_id", "request_url", "request_id", "ts_load",
        F.col("b.seasonId").alias("season_id"),
        F.col("b.scoringPeriodId").alias("scoring_period_id"),
        F.explode("b.teams").alias("t"),
    )


def stg_scoring_rules(settings_snapshots: DataFrame, stats_lookup: DataFrame) -> DataFrame:
    """Points per unit of each stat, from the newest current settings response of each
    league season; the first item of a repeated stat id counts."""
    from allplay.operators.snapshots import newest
    p = parse(settings_snapshots, payloads.SETTINGS_SCHEMA).select(
        "league_id", F.col("b.seasonId").alias("season_id"), "ts_load", "request_id", "b")
    latest = newest(p, ["league_id", "season_id"], ["b"])
    items = latest.select("league_id", "season_id",
                          F.posexplode("b.settings.scoringSettings.scoringItems").alias("pos", "it"))
    rules = items.groupBy("league_id", "season_id", F.col("it.statId").alias("stat_id")).agg(
        F.min_by(F.col("it.points").cast("double"), "pos").alias("points"))
    labels = F.broadcast(stats_lookup.select(F.col("id").alias("stat_id"),
                                             F.col("abbrev").alias("stat_abbrev")))
    return rules.where(F.col("stat_id").isNotNull()).join(labels, "stat_id", "left").select(
        "league_id", "season_id", "stat_id", "points", "stat_abbrev")
