"""Lineup efficiency on real tables against an independent dynamic-programming optimum."""

from decimal import Decimal
from functools import lru_cache

from pyspark.sql import functions as F

from allplay import jobs
from allplay.plans.layers import Layers
from tests.support import scale_dir


def dp_optimum(players, counts):
    """Best total by dynamic programming over remaining slot counts (players in order)."""
    slots = sorted(counts)
    start = tuple(counts[s] for s in slots)

    @lru_cache(maxsize=None)
    def best(i, remaining):
        if i == len(players):
            return 0
        value, eligible = players[i]
        top = best(i + 1, remaining)
        for j, s in enumerate(slots):
            if remaining[j] > 0 and s in eligible:
                nxt = remaining[:j] + (remaining[j] - 1,) + remaining[j + 1:]
                top = max(top, value + best(i + 1, nxt))
        return top

    return best(0, start)


def test_optimal_lineups_match_dynamic_programming(spark):
    base = scale_dir("sf0.01")
    layers = Layers(spark, base)
    got = {(r.league_id, r.season_id, r.scoring_period_id, r.team_id): r
           for r in jobs.lineup_efficiency(spark, base).collect()}
    lines = layers.int_player_stats
    points = {(r.league_id, r.season_id, r.scoring_period_id, r.team_id, r.player_id): r.a
              for r in lines.groupBy("league_id", "season_id", "scoring_period_id", "team_id",
                                     "player_id").agg(F.sum("points_actual").alias("a")).collect()}
    scored = {(r.league_id, r.season_id, r.scoring_period_id) for r in
              lines.where(F.col("points_actual").isNotNull())
              .select("league_id", "season_id", "scoring_period_id").distinct().collect()}
    settings = layers.current("settings").select(
        "request_url", F.from_json("res", "seasonId int, scoringPeriodId int, settings struct<"
                                   "rosterSettings:struct<lineupSlotCounts:map<string,int>>>")
        .alias("b")).collect()
    counts = {}
    for r in settings:
        league = int(r.request_url.split("/leagues/")[1].split("?")[0])
        c = r.b.settings.rosterSettings.lineupSlotCounts or {}
        counts[(league, r.b.seasonId, r.b.scoringPeriodId)] = {
            int(k): v for k, v in c.items() if int(k) not in (20, 21) and v}
    teams = {}
    for e in layers.stg_roster_entries.collect():
        week = (e.league_id, e.season_id, e.scoring_period_id)
        if week not in scored or e.lineup_slot_id == 21:
            continue
        pts = points.get((*week, e.team_id, e.player_id)) or Decimal(0)
        teams.setdefault((*week, e.team_id), []).append(
            (int(pts * 100), frozenset(e.eligible_slots or [])))
    assert set(teams) == set(got)
    for key, players in teams.items():
        want = dp_optimum(tuple(players), counts.get(key[:3], {}))
        assert int(got[key].optimal_points * 100) == want, key
        assert got[key].optimal_points >= got[key].actual_points
