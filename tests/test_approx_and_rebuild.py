"""Approximate reports against exact answers, and the rebuild against each table's job."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from allplay import jobs
from allplay.plans.layers import Layers
from allplay.plans.warehouse import BUILD_ORDER, _changes
from allplay.session import checkpoint_dir
from allplay.sources.releases import Releases
from tests.builders import league_url, worked_example_logs
from tests.support import scale_dir, spark_rows


def test_quantiles_within_rank_error(spark):
    base = scale_dir("sf0.1")
    got = {(r.season_id, r.scoring_period_id): r for r in jobs.weekly_score_quantiles(spark, base).collect()}
    m = jobs.int_matchups(spark, base)
    undecided = jobs.stg_matchups(spark, base).where(F.upper("winner") == "UNDECIDED").select(
        "league_id", "season_id", "scoring_period_id", F.col("schedule_id"))
    values = (m.join(undecided, ["league_id", "season_id", "scoring_period_id", "schedule_id"],
                     "left_anti")
              .where(F.col("team_points").isNotNull())
              .groupBy("season_id", "scoring_period_id")
              .agg(F.sort_array(F.collect_list("team_points")).alias("v")).collect())
    assert len(values) == len(got)
    for row in values:
        v = row.v
        n = len(v)
        g = got[(row.season_id, row.scoring_period_id)]
        assert g.team_count == n
        for q, val in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks, (q, val)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_players_within_two_percent(spark):
    base = scale_dir("sf0.1")
    got = {(r.season_id, r.scoring_period_id): r
           for r in jobs.distinct_rostered_players_approx(spark, base).collect()}
    exact = jobs.stg_roster_entries(spark, base).groupBy("season_id", "scoring_period_id").agg(
        F.countDistinct("player_id").alias("n"), F.countDistinct("league_id").alias("l")).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.season_id, r.scoring_period_id)]
        assert g.league_count == r.l
        assert abs(g.players_approx - r.n) <= 0.02 * r.n


def test_rebuild_counts_equal_each_job(spark, workdir):
    base = scale_dir("sf0.001")
    out = os.path.join(workdir, "wh")
    counts = {r.table_name: r.row_count for r in jobs.warehouse_rebuild(spark, base, out).collect()}
    assert list(counts) == BUILD_ORDER or set(counts) == set(BUILD_ORDER)
    for name in BUILD_ORDER:
        assert counts[name] == getattr(jobs, name)(spark, base).count(), name
    again = {r.table_name: r.row_count for r in jobs.warehouse_rebuild(spark, base, out).collect()}
    assert again == counts
    assert Releases(spark, out).table("fct_points").count() == counts["fct_points"]


def test_a_failed_rebuild_leaves_the_tables_whole(spark, workdir, monkeypatch):
    source = worked_example_logs().write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    out = os.path.join(workdir, "wh")
    jobs.warehouse_rebuild(spark, source, out)
    before = {name: spark_rows(Releases(spark, out).table(name)) for name in ("dim_teams", "obt")}
    with monkeypatch.context() as patched:
        patched.setattr(Layers, "fct_points", property(lambda _: (_ for _ in ()).throw(OSError("stopped"))))
        with pytest.raises(OSError, match="stopped"):
            jobs.warehouse_rebuild(spark, scale_dir("sf0.001"), out)
    assert {name: spark_rows(Releases(spark, out).table(name)) for name in before} == before


def test_monthly_releases(spark, workdir):
    logs = worked_example_logs()  # all logged in December 2023
    renamed = json.loads(logs.rows["team"][2]["res"].replace("Team 1", "New name"))
    logs.add("team", league_url("team", 2023, 7, 3), renamed, ts=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    source = logs.write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    out = os.path.join(workdir, "releases")
    rows = {(str(r.release_date), r.table_name): tuple(r)[2:] for r in jobs.warehouse_releases(spark, source, out).collect()}
    assert {day for day, _ in rows} == {"2024-01-01", "2024-03-01"} and len(rows) == 18
    assert rows["2024-01-01", "dim_teams"] == (12, 12, 0) and rows["2024-03-01", "dim_teams"] == (12, 1, 1)
    assert rows["2024-03-01", "obt"] == (12, 1, 1) and rows["2024-03-01", "fct_points"] == (12, 0, 0)
    assert rows["2024-01-01", "dim_games"] == (0, 0, 0)
    releases = Releases(spark, out)
    assert jobs.warehouse_releases(spark, source, out).count() == 18 and releases.numbers() == [1, 2]
    first = releases.table("dim_teams", releases.named()["2024-01-01"])
    assert {r.team_name for r in first.collect()} == {"Team 1", "Team 2", "Team 3", "Team 4"}


def test_releases_leave_no_scratch_tables(spark, workdir):
    source = worked_example_logs().write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    before = set(os.listdir(checkpoint_dir(spark)))
    jobs.warehouse_releases(spark, source, os.path.join(workdir, "releases"))
    assert set(os.listdir(checkpoint_dir(spark))) <= before


def test_changed_rows_tell_null_from_its_place(spark):
    new = spark.createDataFrame([(1, None), (1, None), (None, None)], "a int, b int")
    old = spark.createDataFrame([(None, 1), (1, None)], "a int, b int")
    assert tuple(_changes(new, old).first()) == (3, 2, 1)


def test_reports_over_rebuilt_warehouse(spark, workdir):
    from allplay.plans import reports

    base = scale_dir("sf0.001")
    out = os.path.join(workdir, "wh2")
    jobs.warehouse_rebuild(spark, base, out)
    layers = Layers.from_warehouse(spark, out, base)
    assert "wh2" in layers.int_player_stats.inputFiles()[0]
    got = reports.power_rankings_all_time(layers)
    assert spark_rows(got) == spark_rows(jobs.power_rankings_all_time(spark, base))
