"""Records from matchups: with other teams' schedules, of a league's history, and the odds of a season in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allplay.functions import pyudf
from allplay.functions.columns import round2, url_league_id
from allplay.operators.snapshots import newest, valid_rows
from allplay.plans.layers import Layers
from allplay.sources import payloads

LW = ["league_id", "season_id", "scoring_period_id"]
PLAYED = ("HOME", "AWAY", "TIE")


def _played(layers: Layers) -> DataFrame:
    """Decided games with two teams and both scores, from each team's side."""
    return layers.int_matchups_full.where(
        F.col("winner_upper").isin(*PLAYED) & F.col("opponent_team_id").isNotNull() & F.col("team_points").isNotNull() & F.col("opponent_points").isNotNull())


def schedule_swap_records(layers: Layers) -> DataFrame:
    """Each team's regular-season record had it played the schedule of each other team of its league, or its own.

    The games of a league week, a few by the size of a league, are gathered in one row and paired there.
    """
    games = _played(layers).where(F.upper("playoff_tier_type") == "NONE").groupBy(*LW).agg(
        F.collect_list(F.struct("team_id", "opponent_team_id", "team_points", "opponent_points")).alias("games"))
    pairs = games.select(*LW[:2], F.explode("games").alias("a"), "games").select(*LW[:2], "a", F.explode("games").alias("b"))
    meets_itself = (F.col("b.opponent_team_id") == F.col("a.team_id")) & (F.col("b.team_id") != F.col("a.team_id"))
    against = F.when(meets_itself, F.col("b.team_points")).otherwise(F.col("b.opponent_points"))
    own = F.col("a.team_points")
    return pairs.groupBy(*LW[:2], F.col("a.team_id").alias("team_id"), F.col("b.team_id").alias("schedule_team_id")).agg(
        F.count("*").alias("games"), F.count_if(own > against).alias("wins"), F.count_if(own < against).alias("losses"),
        F.count_if(own == against).alias("ties"))


def league_record_book(layers: Layers) -> DataFrame:
    """Best and worst scores, widest win and longest streaks of each league, with all who share a record."""
    played = _played(layers)
    won, lost = F.col("team_won") == 1, F.col("team_lost") == 1
    # (record, games that count, value, whether the largest counts)
    kinds = [("highest_score", F.lit(True), F.col("team_points"), 1), ("lowest_score", F.lit(True), F.col("team_points"), -1),
             ("highest_losing_score", lost, F.col("team_points"), 1), ("lowest_winning_score", won, F.col("team_points"), -1),
             ("biggest_win", won, F.col("team_points") - F.col("opponent_points"), 1)]
    entry = lambda name, value, sign: F.struct(F.lit(name).alias("record"), value.cast("decimal(18,2)").alias("value"), F.lit(sign).alias("sign"))
    found = F.filter(F.array(*(F.when(counts, entry(name, value, sign)) for name, counts, value, sign in kinds)), lambda r: r.isNotNull())
    singles = played.select(*LW, "team_id", "opponent_team_id", F.explode(found).alias("r")).select(*LW, "team_id", "opponent_team_id", "r.*")

    season = Window.partitionBy("league_id", "season_id", "team_id").orderBy("scoring_period_id", "schedule_id")
    result = F.when(won, "longest_winning_streak").when(lost, "longest_losing_streak").otherwise("tie")
    games = played.select(*LW, "team_id", "schedule_id", result.alias("record"))
    starts = F.coalesce((F.lag("record").over(season) != F.col("record")).cast("int"), F.lit(1))
    runs = games.withColumn("starts", starts).withColumn("run", F.sum("starts").over(season)).where("record <> 'tie'")
    streaks = runs.groupBy("league_id", "season_id", "team_id", "record", "run").agg(
        F.max("scoring_period_id").alias("scoring_period_id"), F.count("*").cast("decimal(18,2)").alias("value"))
    streaks = streaks.select(*LW, "team_id", F.lit(None).cast("int").alias("opponent_team_id"), "record", "value", F.lit(1).alias("sign"))

    rows = singles.unionByName(streaks)
    best = F.max(F.col("value") * F.col("sign")).over(Window.partitionBy("league_id", "record"))
    return rows.withColumn("best", best).where(F.col("value") * F.col("sign") == F.col("best")).select(
        "league_id", "record", *LW[1:], "team_id", "opponent_team_id", "value")


def playoff_odds(layers: Layers) -> DataFrame:
    """The chance of each team of a season in progress to reach the playoffs.

    In every game left both teams score one of their own earlier scores, all equally likely. Each league season is a small table
    of its own: its remaining games are drawn 20,000 times in numpy, many league seasons per batch.
    """
    def latest(endpoint: str, schema: str, season):
        rows = valid_rows(layers.raw(endpoint)).select(
            url_league_id().alias("league_id"), F.from_json("res", "seasonId int")["seasonId"].alias("season_id"), "ts_load", "request_id", "res")
        return newest(rows, ["league_id", "season_id"], ["res"]).select("league_id", "season_id", season(F.from_json("res", schema)))

    places = latest("settings", "settings struct<scheduleSettings:struct<playoffTeamCount:int>>",
                    lambda b: b["settings"]["scheduleSettings"]["playoffTeamCount"].alias("places")).where("places is not null")
    schedules = latest("matchup_score", payloads.MATCHUP_SCHEMA, lambda b: b["schedule"].alias("schedule"))
    regular = F.filter("schedule", lambda m: (F.upper(m["playoffTierType"]) == "NONE") & m["home"]["teamId"].isNotNull() & m["away"]["teamId"].isNotNull()
                       & F.upper(m["winner"]).isin(*PLAYED, "UNDECIDED"))
    side = lambda m, a: F.struct(m[a]["teamId"].alias("team"), F.coalesce(round2(m[a]["totalPoints"]), F.lit(0)).cast("double").alias("points"))
    games = F.transform(regular, lambda m: F.struct(F.upper(m["winner"]).alias("winner"), side(m, "home").alias("home"), side(m, "away").alias("away")))
    seasons = schedules.join(places, ["league_id", "season_id"]).select("league_id", "season_id", "places", games.alias("games")).where(
        F.exists("games", lambda g: g["winner"] == "UNDECIDED") & F.exists("games", lambda g: g["winner"] != "UNDECIDED"))
    odds = F.pandas_udf(pyudf.playoff_chances, "array<struct<team_id:int,wins:bigint,points_for:double,games_left:bigint,playoff_odds:double>>")
    return seasons.select("league_id", "season_id", F.explode(odds("games", "places", F.xxhash64("league_id", "season_id"))).alias("t")).select(
        "league_id", "season_id", "t.team_id", "t.wins", F.col("t.points_for").cast("decimal(28,2)").alias("points_for"), "t.games_left", "t.playoff_odds")
