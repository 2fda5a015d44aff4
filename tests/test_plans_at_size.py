"""What is shuffled, written and held at once stays small: bodies and hex keys are not moved, files do not grow with tasks."""

import os

import pyarrow as pa
import pytest

from allplay.functions import pyudf
from allplay.operators.snapshots import current_snapshots, current_snapshots_in_place
from allplay.plans import checks
from allplay.plans.layers import Layers
from allplay.plans.warehouse import rebuild
from allplay.session import materialize
from tests.builders import LogWriter, league_url
from tests.support import scale_dir, spark_rows


def _polls(folder, weeks=3):
    """Made-up rosters: changed, broken and copied responses, and a team without players."""
    logs = LogWriter()
    for week in range(1, weeks + 1):
        url = league_url("roster", 2023, 7, week)
        for teams in ([], [{"id": 1, "roster": {"entries": []}}, {"id": 2, "roster": {"entries": [{"lineupSlotId": 2}, {"lineupSlotId": 20}]}}]):
            logs.add("roster", url, {"seasonId": 2023, "scoringPeriodId": week, "teams": teams})
        logs.add("roster", url, '{"teams": [')
    logs.rows["roster"] += logs.rows["roster"][1:2] * 2
    return logs.write(folder, scale_dir("sf0.001"))


def test_newest_rosters_are_found_without_a_shuffle_of_bodies(spark, workdir):
    log = Layers(spark, _polls(workdir)).raw("roster")
    found = current_snapshots_in_place(log, lambda df, name: materialize(spark, df, name))
    assert spark_rows(found) == spark_rows(current_snapshots(log), found.columns) and found.count() == 3


def test_a_roster_log_is_parsed_once_for_entries_and_teams(spark, workdir):
    folder = _polls(workdir)
    stored, plain = Layers(spark, folder, reuse=True), Layers(spark, folder)
    assert spark_rows(stored.roster_teams) == spark_rows(plain.roster_teams)
    assert stored.roster_teams.count() == 6 and stored.roster_entries_raw.count() == 6
    assert not any("raw_roster" in path for path in stored.roster_teams.inputFiles())


def test_the_wide_table_is_joined_by_short_keys(spark):
    plan = Layers(spark, scale_dir("sf0.001")).obt._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line and "player_key" in line]
    assert joins and "unhex(" in plan


def test_lineups_are_solved_from_arrow_rows():
    rosters = pa.array([[{"cents": 500, "eligible_slots": [0, 20]}, {"cents": 700, "eligible_slots": [0]}], None])
    counts = pa.array([[("0", 1), ("20", 5)], None], pa.map_(pa.string(), pa.int32()))
    assert pyudf.optimal_lineup_cents(rosters, counts).to_pylist() == [700, 0]


def test_rosters_are_stored_only_when_more_than_the_stat_lines_need_them(spark, workdir):
    names = []

    def store(df, name):
        names.append(name)
        return materialize(spark, df, name)

    layers = Layers(spark, scale_dir("sf0.001"), reuse=True, store=store)
    assert spark_rows(layers.int_player_stats) == spark_rows(Layers(spark, scale_dir("sf0.001")).int_player_stats)
    assert "stat-lines" in names and "roster-entries" not in names
    names.clear()
    rebuild(spark, "", os.path.join(workdir, "warehouse"), Layers(spark, scale_dir("sf0.001"), reuse=True, store=store))
    assert "roster-entries" in names and "stat-lines" not in names


@pytest.mark.parametrize("check", [checks.unmatched_dim_keys, checks.reconcile_by_dim, checks.wide_table_domains])
def test_keys_are_made_once_per_player_and_week(spark, monkeypatch, check):
    counts = []

    def stored(session, df, name):
        table = materialize(session, df, name)
        counts.append(table.count())
        return table

    monkeypatch.setattr(checks, "materialize", stored)
    layers = Layers(spark, scale_dir("sf0.001"))
    check(layers)
    players = layers.int_player_stats.select("league_id", "season_id", "scoring_period_id", "team_id", "game_id", "player_id").distinct()
    assert counts == [players.count()] and counts[0] < layers.int_player_stats.count()
