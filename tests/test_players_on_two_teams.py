"""A player whom one response lists on two teams: points count for both teams, keys stay unique."""

import copy
import json
import os

import pytest

from allplay import jobs
from allplay.functions import pyudf
from allplay.streaming.team_state import TeamStateMerge
from tests.builders import LogWriter, league_url, worked_example_logs
from tests.support import scale_dir


@pytest.fixture()
def source(workdir):
    """Week 1: player 103 (80 points) stands on team 3 and is added to team 1, whose own player 101 scores 100."""
    logs = worked_example_logs()
    body = json.loads(logs.rows["roster"][0]["res"])
    for team in body["teams"]:
        team["roster"]["entries"][0]["playerPoolEntry"]["player"]["stats"][0]["stats"] = {"3": 5}
    second = copy.deepcopy(body["teams"][2]["roster"]["entries"][0]) | {"acquisitionType": "ADD"}
    logs.add("roster", league_url("roster", 2023, 7, 1), body)
    body["teams"][0]["roster"]["entries"].append(second)
    logs.add("roster", league_url("roster", 2023, 7, 1), body)
    changed = json.loads(json.dumps(body).replace('"3": 80', '"3": 82'))
    logs.add("roster", league_url("roster", 2023, 7, 1), changed)
    return logs.write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))


def test_points_count_for_each_team_that_lists_the_player(spark, source):
    weeks = {r.team_id: r for r in jobs.lineup_efficiency(spark, source).where("scoring_period_id = 1").collect()}
    assert {t: float(r.actual_points) for t, r in weeks.items()} == {1: 182.0, 2: 90.0, 3: 82.0, 4: 70.0}
    assert {t: float(r.optimal_points) for t, r in weeks.items()} == {1: 100.0, 2: 90.0, 3: 82.0, 4: 70.0}
    seasons = {r.member_id: float(r.actual_points) for r in jobs.manager_efficiency_by_season(spark, source).collect()}
    assert seasons["{OWNER-1}"] == 182 + 60 + 75 and seasons["{OWNER-3}"] == 82 + 95 + 120
    added = {r.team_id: r.added_starter_points for r in jobs.waiver_activity(spark, source).collect()}
    assert float(added[1]) == 82 and added[3] is None


def test_rescored_lines_have_unique_keys(spark, source):
    rows = jobs.rescore_from_rules(spark, source).where("scoring_period_id = 1").collect()
    assert sorted(r.player_id for r in rows) == [101, 102, 103, 104]


def test_corrections_are_told_per_team(spark, source):
    found = {(r.team_id, r.player_id, r.old_points, r.new_points) for r in jobs.stat_corrections(spark, source).collect()}
    assert {(t, p, o and float(o), n and float(n)) for t, p, o, n in found} == {(1, 103, None, 80.0), (1, 103, 80.0, 82.0), (3, 103, 80.0, 82.0)}


def test_large_numbers_compare_by_value():
    a, b, c = ('{"n": 1e20}', '{"n": 100000000000000000000}', '{"n": 100000000000000000001}')
    forms = [pyudf.equivalence_form(json.loads(t)) for t in (a, b, c)]
    assert forms[0] == forms[1] != forms[2]


def test_team_state_without_valid_responses_is_empty(spark, workdir):
    logs = LogWriter()
    logs.add("team", league_url("team", 2023, 7, 1), None, status=500)
    source = logs.write(os.path.join(workdir, "logs"))
    assert TeamStateMerge(spark, source, os.path.join(workdir, "out")).run().collect() == []
