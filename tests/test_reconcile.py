"""Reconciliation reports zero on clean data and exposes injected faults."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from allplay.plans import checks
from allplay.plans.layers import Layers
from tests.support import scale_dir


@pytest.fixture()
def layers(spark):
    return Layers(spark, scale_dir("sf0.001"))


def test_clean_data_reconciles(spark, layers):
    obt = checks.reconcile_obt(layers)
    assert obt.where("diff_actual <> 0 OR diff_projected <> 0").count() == 0
    assert obt.where("diff_actual IS NULL").count() == 0
    period = checks.reconcile_by_period(layers)
    assert period.where("diff_actual <> 0").count() == 0
    by_dim = checks.reconcile_by_dim(layers, ["players", "teams"])
    assert by_dim.where("diff_actual <> 0").count() == 0


def test_dropped_and_duplicated_dimension_rows(spark, layers):
    players = layers.dim_players
    lines = layers.fct_points.groupBy("player_key").agg(
        F.sum("points_actual").alias("pts"), F.count(F.lit(1)).alias("n"))
    picks = (players.join(lines, "player_key").where("pts > 0")
             .orderBy("player_key").limit(2).collect())
    dropped, doubled = picks[0].player_key, picks[1].player_key
    faulty = (players.where(F.col("player_key") != dropped)
              .unionByName(players.where(F.col("player_key") == doubled)))
    layers.__dict__["dim_players"] = faulty
    diffs = checks.reconcile_by_dim(layers, ["players"]).where("diff_actual <> 0").collect()
    signs = sorted(r.diff_actual > 0 for r in diffs)
    assert signs == [False, True] or (len(diffs) == 1 and diffs[0].diff_actual != 0)
    missing = checks.unmatched_dim_keys(layers, ["players"]).where("side = 'fact_only'").collect()
    assert [r.dim_key for r in missing] == [dropped]
    assert missing[0].points_actual == Decimal(picks[0].pts)


def test_control_totals_shape(spark, layers):
    from allplay.operators.totals import control_totals
    totals = control_totals(layers.int_player_stats)
    per_league = totals.groupBy("league_id").count().collect()
    seasons = layers.int_player_stats.groupBy("league_id").agg(
        F.countDistinct("season_id").alias("s"), F.countDistinct("scoring_period_id").alias("w"))
    expected = {r.league_id: r.s + r.w + 3 for r in seasons.collect()}
    assert {r.league_id: r["count"] for r in per_league} == expected
    nulls = totals.where("grouping IS NULL").groupBy("league_id").agg(
        F.countDistinct("points_actual").alias("k")).collect()
    assert all(r.k == 1 for r in nulls)
