"""Model-based reports on inputs with a known answer."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from allplay.plans.layers import Layers
from allplay.plans.models import live_win_probability, normal_cdf, player_clustering
from tests.builders import LogWriter, league_url, pro_url
from tests.support import scale_dir


def test_normal_cdf(spark):
    xs = [-4.0, -1.5, -0.3, 0.0, 0.2, 1.0, 2.5]
    df = spark.createDataFrame([(x,) for x in xs], "z double")
    got = [r.p for r in df.select(normal_cdf(F.col("z")).alias("p")).collect()]
    for x, p in zip(xs, got):
        assert abs(p - 0.5 * (1 + math.erf(x / math.sqrt(2)))) < 1e-6


def _player(pid, team, stats_raw, season=2023, week=1, slot=0, projected=None, game=None):
    # made-up player with one actual block (raw stats) and an optional projection
    blocks = [{"seasonId": season, "scoringPeriodId": week, "statSourceId": 0, "statSplitTypeId": 1,
               "externalId": str(game or 1), "appliedTotal": 1.0,
               "appliedStats": {k: 1.0 for k in stats_raw}, "stats": stats_raw}]
    if projected is not None:
        blocks.append({"seasonId": season, "scoringPeriodId": week, "statSourceId": 1,
                       "statSplitTypeId": 1, "externalId": f"{season}{week}",
                       "appliedTotal": projected, "appliedStats": {"1": projected}})
    return {"lineupSlotId": slot, "playerPoolEntry": {"player": {
        "id": pid, "fullName": f"Player {pid}", "proTeamId": 1, "stats": blocks}}}


def test_clusters_separate_profiles(spark):
    w = LogWriter()
    entries = []
    for i in range(6):
        entries.append(_player(100 + i, 1, {"1": 300.0 + i, "3": 1.0}))
        entries.append(_player(200 + i, 1, {"42": 100.0 + i, "53": 8.0}))
    for league in (7, 8):
        w.add("roster", league_url("roster", 2023, league, 1),
              {"seasonId": 2023, "scoringPeriodId": 1,
               "teams": [{"id": 1, "roster": {"entries": entries}}]})
    w.add("pro_schedules", pro_url(2023), {"settings": {"proTeams": []}})
    folder = w.write(tempfile.mkdtemp(prefix="allplay-clusters-"), lookups_from=scale_dir("sf0.001"))
    rows = player_clustering(Layers(spark, folder, reuse=True), k=2).collect()
    assert len(rows) == 12 and len({r.player_id for r in rows}) == 12
    groups = {}
    for r in rows:
        groups.setdefault(r.player_id // 100, set()).add(r.cluster)
    assert all(len(c) == 1 for c in groups.values()) and groups[1] != groups[2]


def _game(season, week, gid, home, away, kickoff):
    return {"id": gid, "scoringPeriodId": week, "homeProTeamId": home, "awayProTeamId": away,
            "date": int(kickoff.timestamp() * 1000)}


def test_win_probability_before_and_after(spark):
    w = LogWriter()
    kickoff = dt.datetime(2023, 9, 10, 17, 0, tzinfo=dt.timezone.utc)
    pro = {"settings": {"proTeams": [
        {"id": 1, "proGamesByScoringPeriod": {"1": [_game(2023, 1, 11, 1, 2, kickoff)]}},
        {"id": 2, "proGamesByScoringPeriod": {"1": [_game(2023, 1, 11, 1, 2, kickoff)]}}]}}
    w.add("pro_schedules", pro_url(2023), pro)
    roster = {"seasonId": 2023, "scoringPeriodId": 1, "teams": [
        {"id": 1, "roster": {"entries": [_player(1, 1, {"1": 1.0}, projected=20.0, game=11)]}},
        {"id": 2, "roster": {"entries": [_player(2, 2, {"1": 1.0}, projected=20.0, game=11)]}}]}
    w.add("roster", league_url("roster", 2023, 7, 1), roster)

    def poll(home_pts, away_pts, winner, when):
        body = {"seasonId": 2023, "scoringPeriodId": 1, "schedule": [{
            "id": 1, "matchupPeriodId": 1, "winner": winner, "playoffTierType": "NONE",
            "home": {"teamId": 1, "totalPoints": home_pts},
            "away": {"teamId": 2, "totalPoints": away_pts}}]}
        return w.add("matchup_score", league_url("matchup_score", 2023, 7, 1), body, ts=when)

    before = poll(0, 0, "UNDECIDED", kickoff - dt.timedelta(hours=2))
    after = poll(30, 10, "HOME", kickoff + dt.timedelta(hours=5))
    folder = w.write(tempfile.mkdtemp(prefix="allplay-live-"), lookups_from=scale_dir("sf0.001"))
    got = {r.request_id: r for r in live_win_probability(Layers(spark, folder, reuse=True)).collect()}
    assert got[before].starters_left == 2
    assert got[before].home_win_probability == pytest.approx(0.5)
    assert got[after].starters_left == 0 and got[after].home_win_probability == 1.0
