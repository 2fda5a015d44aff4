"""The four-team worked example: weekly all-play, all-time records, rank and luck."""

from decimal import Decimal

import pytest

from allplay import jobs
from tests.builders import worked_example_logs
from tests.support import scale_dir


@pytest.fixture(scope="module")
def league_dir(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="allplay-worked-")
    return worked_example_logs().write(folder, lookups_from=scale_dir("sf0.001"))


def test_week_two_all_play(spark, league_dir):
    rows = {r.team_id: r for r in jobs.int_matchups(spark, league_dir)
            .where("scoring_period_id = 2").collect()}
    assert (rows[3].all_play_wins, rows[3].all_play_losses, rows[3].all_play_ties) == (3, 0, 0)
    assert rows[3].power_rank == 1 and rows[3].power_pct == 1.0
    for t in (2, 4):
        assert (rows[t].all_play_wins, rows[t].all_play_losses, rows[t].all_play_ties) == (1, 1, 1)
        assert rows[t].power_rank == 2
    assert (rows[1].all_play_wins, rows[1].all_play_losses) == (0, 3) and rows[1].power_rank == 4
    assert rows[2].team_tied == 1 and rows[2].team_won is None


def test_power_rankings(spark, league_dir):
    got = {r.member_id: r for r in jobs.power_rankings_all_time(spark, league_dir).collect()}
    expected = {
        1: ("2-1-0", "0.67", "4-5-0", "0.44", 3, "0.7", 235, 255),
        2: ("0-2-1", "0.17", "5-3-1", "0.61", 2, "-1.3", 285, 305),
        3: ("3-0-0", "1.00", "7-2-0", "0.78", 1, "0.9", 295, 240),
        4: ("0-2-1", "0.17", "1-7-1", "0.17", 4, "0.0", 225, 240),
    }
    assert len(got) == 4
    for team, (rec, wp, aprec, app, rank, luck, pf, pa) in expected.items():
        r = got["{OWNER-%d}" % team]
        assert r.record == rec and r.all_play_record == aprec
        assert r.win_pct_2 == Decimal(wp) and r.all_play_pct_2 == Decimal(app)
        assert r.power_rank == rank
        assert r.luck == Decimal(luck)
        assert r.points_for == pf and r.points_against == pa
        assert r.member_name == f"First{team} Last{team}"


def test_simple_luck(spark, league_dir):
    got = {r.member_id: r for r in jobs.luck_report_simple(spark, league_dir).collect()}
    assert {t: int(got["{OWNER-%d}" % t].luck) for t in range(1, 5)} == {1: 12, 2: -22, 3: 11, 4: 0}
    assert int(got["{OWNER-1}"].win_pct_100) == 67 and int(got["{OWNER-1}"].all_play_pct_100) == 44


def test_starter_points_match_scores(spark, league_dir):
    rows = jobs.starter_points_vs_matchup_score(spark, league_dir).collect()
    assert len(rows) == 12 and all(r.diff == 0 for r in rows)


def test_season_standings(spark, league_dir):
    got = {r.team_id: r for r in jobs.season_standings(spark, league_dir).collect()}
    assert got[3].place == 1 and (got[3].wins, got[3].losses) == (3, 0)
    assert got[1].place == 2
    assert (got[2].ties, got[4].ties) == (1, 1)
