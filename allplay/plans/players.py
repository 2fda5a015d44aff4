"""Players over a season: moves between teams, and ratios of season totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allplay.plans.layers import Layers

LEAGUE_SEASON = ["league_id", "season_id"]
LW = [*LEAGUE_SEASON, "scoring_period_id"]


def roster_moves(layers: Layers) -> DataFrame:
    """Players who joined ('in') or left ('out') a team since the latest earlier week with a snapshot.

    The weeks of a league season are numbered, so one sort per player and team shows where a stay begins and ends:
    no week is joined with another.
    """
    weeks = layers.roster_teams.where("scoring_period_id is not null").groupBy(*LEAGUE_SEASON).agg(
        F.array_sort(F.collect_set("scoring_period_id")).alias("weeks"))
    players = layers.stg_roster_entries.where("player_id is not null").groupBy(*LW, "team_id", "player_id").agg(
        F.min("acquisition_type").alias("acquisition_type"))
    listed = players.join(weeks, LEAGUE_SEASON).withColumn("n", F.array_position("weeks", F.col("scoring_period_id")).cast("int")).where("n > 0")
    stay = Window.partitionBy(*LEAGUE_SEASON, "team_id", "player_id").orderBy("n")
    joined = (F.col("n") > 1) & ~F.lag("n").over(stay).eqNullSafe(F.col("n") - 1)
    left = (F.col("n") < F.size("weeks")) & ~F.lead("n").over(stay).eqNullSafe(F.col("n") + 1)
    moves = listed.select("*", joined.alias("joined"), left.alias("left")).select(
        *LEAGUE_SEASON, "team_id", "player_id", "weeks", F.explode(F.filter(F.array(
            F.when(F.col("joined"), F.struct("n", F.lit("in").alias("move"), "acquisition_type")),
            F.when(F.col("left"), F.struct((F.col("n") + 1).alias("n"), F.lit("out").alias("move"), F.lit(None).cast("string").alias("acquisition_type"))),
        ), lambda m: m.isNotNull())).alias("m"))
    moves = moves.select(
        *LEAGUE_SEASON, F.get("weeks", F.col("m.n") - 1).alias("scoring_period_id"), "team_id", "player_id", "m.move",
        F.get("weeks", F.col("m.n") - 2).alias("previous_scoring_period_id"), "m.acquisition_type")
    same = Window.partitionBy(*LW, "player_id")
    other = {way: F.min(F.when(F.col("move") == way, F.col("team_id"))).over(same) for way in ("in", "out")}
    return moves.withColumn("other_team_id", F.when(F.col("move") == "in", other["out"]).otherwise(other["in"])).select(
        *LW, "team_id", "player_id", "move", "previous_scoring_period_id", "other_team_id", "acquisition_type")


def derived_stats_by_season(layers: Layers) -> DataFrame:
    """The ratio stats that the stat lookup defines, such as yards per carry, from each player's season totals.

    A player-week is taken from the latest response that has actual stats of the player, whatever the league. Only the
    stats that some ratio needs (a few, as the lookup has a fixed size) are read, and one aggregate finds their latest values.
    """
    told = F.from_json(F.replace(F.translate("statDerivation", "'", '"'), F.lit("None"), F.lit("null")),
                       "numerator int, denominator int, scale double, floor double")
    ratios = layers.lookup("stats").where("statDerivation is not null").select("id", "abbrev", told.alias("d")).select("id", "abbrev", "d.*").collect()
    needed = sorted({i for r in ratios for i in (r["numerator"], r["denominator"])})

    blocks = F.filter("e.playerPoolEntry.player.stats", lambda s: (s["statSourceId"] == 0) & (s["statSplitTypeId"] == 1)
                      & (s["seasonId"] == F.col("season_id")) & (s["scoringPeriodId"] == F.col("scoring_period_id")))
    entries = layers.roster_entries_raw.select(
        "season_id", "scoring_period_id", F.col("e.playerPoolEntry.player.id").alias("player_id"), F.struct("ts_load", "request_id").alias("at"),
        F.coalesce("is_repeat", F.lit(False)).alias("is_repeat"), blocks.alias("blocks")).where("player_id is not null and size(blocks) > 0")

    def first_value(stat: int):
        values = F.transform("blocks", lambda s: F.try_element_at(s["stats"], F.lit(str(stat))))
        return F.get(F.filter(values, lambda v: v.isNotNull()), F.lit(0)).cast("decimal(28,10)")

    entries = entries.select("season_id", "scoring_period_id", "player_id", "at", "is_repeat", *(first_value(i).alias(f"s{i}") for i in needed))

    def latest(stat: int):
        value = F.col(f"s{stat}")
        order = F.when(value.isNotNull(), F.struct("at", ~F.col("is_repeat")))
        return F.max_by(F.struct("at", value.alias("value")), order).alias(f"s{stat}")

    weeks = entries.groupBy("season_id", "scoring_period_id", "player_id").agg(F.max("at").alias("at"), *map(latest, needed))
    totals = weeks.groupBy("season_id", "player_id").agg(*(
        F.coalesce(F.sum(F.when(F.col(f"s{i}.at") == F.col("at"), F.col(f"s{i}.value"))), F.lit(0)).cast("double").alias(f"s{i}") for i in needed))
    rows = [F.struct(
        F.lit(r["id"]).alias("stat_id"), F.lit(r["abbrev"]).alias("stat_abbrev"), F.col(f"s{r['numerator']}").alias("numerator"),
        F.col(f"s{r['denominator']}").alias("denominator"), F.lit(r["scale"]).alias("scale"), F.lit(r["floor"]).cast("double").alias("floor")) for r in ratios]
    kind = "array<struct<stat_id:int,stat_abbrev:string,numerator:double,denominator:double,scale:double,floor:double>>"
    lines = totals.select("season_id", "player_id", F.explode(F.array(*rows).cast(kind)).alias("r")).select("season_id", "player_id", "r.*")
    value = F.try_divide(F.col("scale") * F.col("numerator"), F.col("denominator"))
    return lines.where("numerator <> 0 or denominator <> 0").select(
        "season_id", "player_id", "stat_id", "stat_abbrev", "numerator", "denominator",
        F.when(value.isNotNull(), F.greatest(value, "floor")).alias("value"))
