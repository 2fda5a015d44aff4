"""Batches that arrive later: change log, refreshed tables, players on two teams, samples and unknown kick-offs."""

import copy
import json
import os

from allplay import jobs
from allplay.plans.layers import Layers
from allplay.plans.models import live_win_probability
from tests.builders import LogWriter, league_url, worked_example_logs
from tests.support import scale_dir

LOOKUPS = scale_dir("sf0.001")


def roster_body(logs, week=1):
    return json.loads(logs.rows["roster"][week - 1]["res"])


def test_change_log_grows_by_what_changed(spark, workdir):
    log = os.path.join(workdir, "log")
    logs = worked_example_logs()
    first = logs.write(os.path.join(workdir, "first"), LOOKUPS)
    before = jobs.snapshot_change_log(spark, first, log_path=log).collect()
    assert {r.change_kind for r in before} == {"new"}
    assert len(jobs.snapshot_change_log(spark, first, log_path=log).collect()) == len(before)

    later = LogWriter()
    later.next_id, later.clock = logs.next_id, logs.clock
    url, body = league_url("roster", 2023, 7, 1), roster_body(logs)
    later.add("roster", url, dict(reversed(body.items())))
    changed = later.add("roster", url, body | {"teams": []})
    later.add("roster", url, body | {"teams": []})
    second = later.write(os.path.join(workdir, "second"), LOOKUPS)
    after = jobs.snapshot_change_log(spark, second, log_path=log).collect()
    assert [(r.request_id, r.change_kind) for r in set(after) - set(before)] == [(changed, "changed")]


def test_player_on_two_teams_counts_once(spark, workdir):
    logs = worked_example_logs()
    body = roster_body(logs)
    twice = copy.deepcopy(body["teams"][2]["roster"]["entries"][0])
    without_stats = copy.deepcopy(body["teams"][3]["roster"]["entries"][0])
    without_stats["playerPoolEntry"]["player"]["stats"] = []
    body["teams"][0]["roster"]["entries"] += [twice, without_stats]
    body["teams"].append({"id": 5})
    logs.add("roster", league_url("roster", 2023, 7, 1), body)
    source = logs.write(os.path.join(workdir, "logs"), LOOKUPS)
    lines = jobs.int_player_stats(spark, source).where("scoring_period_id = 1").collect()
    assert sorted((r.player_id, r.team_id) for r in lines) == [(101, 1), (102, 2), (103, 1), (104, 4)]
    assert jobs.stg_roster_entries(spark, source).where("scoring_period_id = 1").count() == 6


def test_marts_from_the_sample_use_only_its_responses(spark, workdir):
    source = worked_example_logs().write(os.path.join(workdir, "logs"), LOOKUPS)
    weeks = lambda n: {r.scoring_period_id for r in Layers.of_sample(spark, source, n).fct_points.collect()}
    assert weeks(1) == {1} and weeks(2) == {1, 2} and weeks(None) == {1, 2, 3}


def test_starters_without_a_known_kickoff_do_not_stay_to_play(spark, workdir):
    source = worked_example_logs().write(os.path.join(workdir, "logs"), LOOKUPS)
    found = live_win_probability(Layers(spark, source, reuse=True)).where("home_points > away_points").collect()
    assert found and all((r.starters_left, r.home_win_probability) == (0, 1.0) for r in found)
