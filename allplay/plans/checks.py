"""Reconciliation between layers and data-quality checks on current responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.functions.columns import round2
from allplay.operators.explore import filter_domains
from allplay.operators.snapshots import newest, valid_rows, with_url_parts
from allplay.operators.totals import SUM_TYPE, control_totals
from allplay.plans import marts
from allplay.plans.intermediate import int_teams
from allplay.plans.layers import Layers
from allplay.plans.staging import parse
from allplay.session import materialize
from allplay.sources import payloads

LEAGUE_WEEK = ["league_id", "season_id", "scoring_period_id"]
MEASURES = ["points_actual", "points_projected"]
DIM_KEYS = {
    "games": "game_key", "players": "player_key", "stats": "stat_key",
    "teams": "team_key", "matchups": "matchup_key", "members": "member_key",
}


def _text_grouping(totals: DataFrame) -> DataFrame:
    g = (F.when(F.col("grouping").isNull(), F.lit("all"))
         .when(F.col("control") == "points_scoring_period",
               F.lpad(F.col("grouping").cast("string"), 2, "0"))
         .otherwise(F.col("grouping").cast("string")))
    return totals.withColumn("grouping", g)


def reconcile_obt(layers: Layers) -> DataFrame:
    control = _text_grouping(control_totals(layers.int_player_stats))
    tested = _text_grouping(control_totals(layers.obt))
    c = control.select("league_id", "control", "grouping",
                       F.col("points_actual").alias("control_actual"),
                       F.col("points_projected").alias("control_projected"))
    t = tested.select("league_id", "control", "grouping",
                      F.col("points_actual").alias("obt_actual"),
                      F.col("points_projected").alias("obt_projected"))
    j = c.join(t, ["league_id", "control", "grouping"], "full")
    return j.select(
        "league_id", "control", "grouping", "control_actual", "obt_actual",
        (F.col("obt_actual") - F.col("control_actual")).cast("decimal(29,2)").alias("diff_actual"),
        "control_projected", "obt_projected",
        (F.col("obt_projected") - F.col("control_projected")).cast("decimal(29,2)")
        .alias("diff_projected"))


def _weekly(lines: DataFrame, keys=LEAGUE_WEEK) -> DataFrame:
    return lines.groupBy(*keys).agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in MEASURES])


def _rename(df: DataFrame, prefix: str, keys) -> DataFrame:
    return df.select(*keys, *[F.col(m).alias(f"{prefix}_{m.split('_')[1]}")
                             for m in MEASURES])


def _compare(control: DataFrame, tested: DataFrame, tested_prefix: str, keys=tuple(LEAGUE_WEEK)) -> DataFrame:
    keys = list(keys)
    c = _rename(control, "control", keys)
    t = _rename(tested, tested_prefix, keys)
    j = c.join(t, keys, "full")
    cols = [*keys]
    for m in ("actual", "projected"):
        cols += [f"control_{m}", f"{tested_prefix}_{m}",
                 (F.col(f"{tested_prefix}_{m}") - F.col(f"control_{m}"))
                 .cast("decimal(29,2)").alias(f"diff_{m}")]
    return j.select(*cols)


def reconcile_by_period(layers: Layers) -> DataFrame:
    fact = layers.fct_points.select("league_id", "time_key", *MEASURES)
    time = layers.dim_time.select("time_key", F.col("league_id").alias("_l"), "season_id",
                                  "scoring_period_id")
    tested = (fact.join(time, "time_key", "left")
              .select(F.coalesce("_l", "league_id").alias("league_id"), "season_id",
                      "scoring_period_id", *MEASURES))
    return _compare(_weekly(layers.int_player_stats), _weekly(tested), "fact")


def _summed_facts(layers: Layers) -> dict[str, DataFrame]:
    """For each dimension, the facts summed as far as they surely share its key, with their number ``fact_lines``.

    A player's many lines of a week differ only in the stat, so keys are made for one row in place of all of them.
    """
    lines = layers.int_player_stats
    sums = [*[F.sum(m).cast(SUM_TYPE).alias(m) for m in MEASURES], F.count("*").alias("fact_lines")]
    players = lines.groupBy(*LEAGUE_WEEK, "team_id", "game_id", "player_id").agg(*sums)
    players = materialize(layers.spark, players.join(layers.team_owners, [*LEAGUE_WEEK, "team_id"], "left"), "player-weeks")
    stats = lines.groupBy(*LEAGUE_WEEK, "game_id", "stat_id").agg(*sums)
    keys = marts.fact_keys()
    return {d: (stats if d == "stats" else players).select(*LEAGUE_WEEK, keys[k].alias(k), *MEASURES, "fact_lines") for d, k in DIM_KEYS.items()}


def _key_weeks(facts: DataFrame, key: str) -> DataFrame:
    """Facts summed per key and week, so that far fewer rows than facts meet the dimension."""
    return facts.groupBy(key, *LEAGUE_WEEK).agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in MEASURES])


def reconcile_by_dim(layers: Layers, dims=None) -> DataFrame:
    """Weekly totals of the stat lines against those of the facts that a dimension matches, for each dimension.

    A fact counts once per row of the dimension with its key, so lost keys and repeated ones both show.
    """
    dims = list(dims or DIM_KEYS)
    facts = _summed_facts(layers)
    tested = reduce(DataFrame.unionByName, [
        _weekly(_key_weeks(facts[d], DIM_KEYS[d]).join(getattr(layers, f"dim_{d}").select(DIM_KEYS[d]), DIM_KEYS[d])).withColumn("dim", F.lit(d))
        for d in dims])
    control = _weekly(layers.int_player_stats).select("*", F.explode(F.array(*map(F.lit, dims))).alias("dim"))
    return _compare(control, tested, "tested", ["dim", *LEAGUE_WEEK])


def unmatched_dim_keys(layers: Layers, dims=None) -> DataFrame:
    """Keys that only the facts or only a dimension has."""
    facts, frames = _summed_facts(layers), []
    week = F.struct("season_id", "scoring_period_id")
    for d in dims or DIM_KEYS:
        key = DIM_KEYS[d]
        used = facts[d].groupBy(key).agg(F.min(week).alias("fact_week"), F.sum("fact_lines").alias("fact_lines"), F.sum("points_actual").cast(SUM_TYPE).alias("points_actual"))
        held = getattr(layers, f"dim_{d}").groupBy(key).agg(F.min(week).alias("dim_week"))
        first = F.coalesce("fact_week", "dim_week")
        frames.append(used.join(held, key, "full").where("fact_week is null or dim_week is null").select(
            F.lit(d).alias("dim"), F.when(F.col("dim_week").isNull(), "fact_only").otherwise("dim_only").alias("side"), F.col(key).alias("dim_key"),
            first["season_id"].alias("season_id"), first["scoring_period_id"].alias("scoring_period_id"),
            F.coalesce("fact_lines", F.lit(0).cast("bigint")).alias("fact_lines"), "points_actual"))
    return reduce(DataFrame.unionByName, frames)


def _latest_settings(layers: Layers) -> DataFrame:
    """Newest current settings response per (league, body season), parsed."""
    p = parse(layers.current("settings"), payloads.SETTINGS_SCHEMA).select(
        "league_id", F.col("b.seasonId").alias("season_id"), "ts_load", "request_id",
        F.col("b.settings.size").alias("size"),
        F.col("b.status.finalScoringPeriod").alias("final_week"))
    return newest(p, ["league_id", "season_id"], ["size", "final_week"])


def cardinality_checks(layers: Layers) -> DataFrame:
    settings = _latest_settings(layers)
    teams = parse(layers.current("team"), payloads.TEAM_SCHEMA).select(
        "request_url", "league_id", F.col("b.seasonId").alias("season_id"),
        F.size(F.coalesce("b.teams", F.array())).cast("bigint").alias("observed"))
    teams = teams.join(settings, ["league_id", "season_id"], "left").select(
        F.lit("teams_per_response").alias("check"), F.col("request_url").alias("subject"),
        "observed", F.col("size").cast("bigint").alias("low"),
        F.col("size").cast("bigint").alias("high"))
    entries = parse(layers.current("roster"), payloads.ROSTER_SCHEMA).select(
        "request_url", "league_id", F.col("b.seasonId").alias("season_id"),
        F.aggregate(F.coalesce("b.teams", F.array()), F.lit(0).cast("bigint"),
                    lambda acc, t: acc + F.coalesce(F.size(t["roster"]["entries"]), F.lit(0))
                    .cast("bigint")).alias("observed"))
    entries = entries.join(settings, ["league_id", "season_id"], "left").select(
        F.lit("entries_per_response").alias("check"), F.col("request_url").alias("subject"),
        "observed", F.lit(1).cast("bigint").alias("low"),
        (F.col("size") * 19).cast("bigint").alias("high"))
    max_final = settings.groupBy("season_id").agg(F.max("final_week").alias("final_week"))
    games = (layers.stg_pro_games.groupBy("season_id", "listing_pro_team_id")
             .agg(F.count_distinct("game_id").alias("observed"))
             .join(max_final, "season_id", "left")
             .select(F.lit("games_per_pro_team").alias("check"),
                     F.concat_ws(":", F.col("season_id").cast("string"),
                                 F.col("listing_pro_team_id").cast("string")).alias("subject"),
                     "observed", F.lit(1).cast("bigint").alias("low"),
                     F.coalesce(F.col("final_week") + 1, F.lit(18)).cast("bigint").alias("high")))
    allc = teams.unionByName(entries).unionByName(games)
    return allc.select("*", ((F.col("low") <= F.col("observed"))
                             & (F.col("observed") <= F.col("high"))).alias("passed"))


def applied_total_check(layers: Layers) -> DataFrame:
    e = layers.roster_entries_raw
    p = "e.playerPoolEntry.player"
    blocks = e.select("league_id", "season_id", "scoring_period_id", "team_id",
                      F.col(f"{p}.id").alias("player_id"), F.explode(f"{p}.stats").alias("s"))
    zero = F.lit(0).cast("decimal(38,2)")
    stat_sum = F.aggregate(F.map_values("s.appliedStats"), zero,
                           lambda acc, v: acc + F.round(v, 2)).cast("decimal(18,2)")
    rows = blocks.select(
        "league_id", "season_id", "scoring_period_id", "team_id", "player_id",
        F.col("s.statSourceId").alias("stat_source_id"),
        F.col("s.statSplitTypeId").alias("stat_split_type_id"),
        F.col("s.seasonId").alias("block_season_id"),
        F.col("s.scoringPeriodId").alias("block_scoring_period_id"),
        round2("s.appliedTotal").alias("applied_total"),
        stat_sum.alias("stat_sum"))
    rows = rows.withColumn("diff", (F.col("applied_total") - F.col("stat_sum"))
                           .cast("decimal(18,2)"))
    return rows.where(F.col("diff").isNull() | (F.abs("diff") > 0.01))


def starter_points_vs_matchup_score(layers: Layers) -> DataFrame:
    m = layers.int_matchups_full.where(F.coalesce(F.col("winner_upper"), F.lit("")) != "UNDECIDED")
    starters = (layers.int_player_stats.where(F.col("is_starter") == 1)
                .groupBy(*LEAGUE_WEEK, "team_id")
                .agg(F.sum("points_actual").cast(SUM_TYPE).alias("starter_points")))
    return m.join(starters, [*LEAGUE_WEEK, "team_id"], "left").select(
        *LEAGUE_WEEK, "team_id", "team_points", "starter_points",
        (F.col("team_points") - F.col("starter_points")).cast("decimal(29,2)").alias("diff"))


def team_record_check(layers: Layers) -> DataFrame:
    team_valid = with_url_parts(valid_rows(layers.raw("team")))
    latest = newest(team_valid, ["league_id", "season_id"], ["request_url", "request_id", "ts_load", "res"])
    reported = int_teams(latest.select("request_url", "request_id", "ts_load", "res")).select(
        "league_id", "season_id", "team_id", F.col("wins").alias("reported_wins"),
        F.col("losses").alias("reported_losses"), F.col("ties").alias("reported_ties"))
    m = layers.int_matchups_full.where(
        (F.upper("playoff_tier_type") == "NONE")
        & F.col("winner_upper").isin("HOME", "AWAY", "TIE"))
    computed = m.groupBy("league_id", "season_id", "team_id").agg(
        F.sum(F.coalesce("team_won", F.lit(0))).cast("bigint").alias("computed_wins"),
        F.sum(F.coalesce("team_lost", F.lit(0))).cast("bigint").alias("computed_losses"),
        F.sum(F.coalesce("team_tied", F.lit(0))).cast("bigint").alias("computed_ties"))
    j = (reported.withColumn("_reported", F.lit(True))
         .join(computed.withColumn("_computed", F.lit(True)),
               ["league_id", "season_id", "team_id"], "full"))
    matches = (F.col("reported_wins").eqNullSafe(F.col("computed_wins"))
               & F.col("reported_losses").eqNullSafe(F.col("computed_losses"))
               & F.col("reported_ties").eqNullSafe(F.col("computed_ties")))
    present = F.col("_reported").isNotNull() & F.col("_computed").isNotNull()
    return j.select(
        "league_id", "season_id", "team_id", "reported_wins", "reported_losses",
        "reported_ties", "computed_wins", "computed_losses", "computed_ties",
        F.when(present, matches).alias("matches"))


def wide_table_domains(layers: Layers) -> DataFrame:
    """The values that a filter offers for each column of the wide table (see :func:`allplay.operators.explore.filter_domains`)."""
    lines = layers.int_player_stats.select(*marts.LINE_COLUMNS)
    tables = [lines, *marts.used_attributes(_summed_facts(layers), layers.dims, layers.team_owners)]
    return reduce(DataFrame.unionByName, map(filter_domains, tables))
