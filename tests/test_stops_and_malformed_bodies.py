"""Bodies that are almost JSON, streams stopped between two writes, empty rosters and pivots over flags."""

import os
import shutil

import pytest

from allplay import jobs
from allplay.functions.columns import is_json_object
from allplay.operators.explore import self_service_pivot
from tests.builders import league_url, worked_example_logs
from tests.support import scale_dir


def test_only_whole_json_objects_are_valid(spark):
    # Deliberately malformed bodies, made up for this test.
    cases = {'{"a":1}': True, ' {"a": {"b": [1, null]}} ': True, "{}": True, '{"a":1} x': False, '{"a":1}}': False, "{'a':1}": False,
             '{"a":1}, {"b":2}': False, '{"a":': False, "[1]": False, "1": False, "": False, None: False}
    rows = spark.createDataFrame(list(enumerate(cases)), "i int, res string")
    found = {r.res: r.ok for r in rows.select("res", is_json_object().alias("ok")).collect()}
    assert found == cases


def test_leagues_and_teams_with_empty_rosters_count(spark, workdir):
    logs = worked_example_logs()
    logs.add("roster", league_url("roster", 2023, 8, 1), {
        "seasonId": 2023, "scoringPeriodId": 1, "teams": [{"id": 1, "roster": {"entries": []}}, {"id": 2}]})
    source = logs.write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    shares = jobs.player_roster_share(spark, source).where("scoring_period_id = 1").collect()
    assert shares and all((r.leagues, r.rostered_leagues) == (2, 1) for r in shares)
    teams = {(r.league_id, r.team_id): r.drafted_players for r in jobs.draft_value(spark, source).collect()}
    assert teams == {(7, 1): 1, (7, 2): 1, (7, 3): 1, (7, 4): 1, (8, 1): 0, (8, 2): 0}


def test_pivot_over_flags_and_many_levels(spark):
    rows = spark.createDataFrame([("a", True, 1, 1.0), ("a", False, 2, 2.0), (None, True, 3, 4.0)], "k string, flag boolean, n int, points_actual double")
    found = self_service_pivot(rows, ["k"], ["flag"], levels=[(True,), (False,)]).collect()
    assert [tuple(r) for r in found] == [("a", 1.0, 2.0)]
    many = spark.range(1100).selectExpr("'a' k", "id n", "1D points_actual")
    assert len(self_service_pivot(many, ["k"], ["n"]).columns) == 1101
