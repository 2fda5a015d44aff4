"""Column helpers: keys, URL parts, validity, rounding and kick-off buckets."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from allplay.functions.columns import (
    is_starter, is_valid_response, round2, surrogate_key, url_league_id, url_scoring_period_id,
    url_season_id,
)
from allplay.functions.ratios import round_ratio
from allplay.plans.intermediate import int_games


def test_surrogate_key(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit(2023), F.lit(1), F.lit(7)).alias("k"),
        surrogate_key(F.lit(None).cast("int")).alias("n")).first()
    assert row.k == "5e379ec5efbdb7b6caf0954d120d9fdf"
    import hashlib
    assert row.n == hashlib.md5(b"_dbt_utils_surrogate_key_null_").hexdigest()


def test_url_parts(spark):
    df = spark.createDataFrame([
        ("https://example.invalid/seasons/2023/segments/0/leagues/7?scoringPeriodId=12&view=mTeam",),
        ("https://example.invalid/seasons/2023?view=proTeamSchedules_wl",)], "request_url string")
    rows = df.select(url_league_id().alias("l"), url_season_id().alias("s"),
                     url_scoring_period_id().alias("w")).collect()
    assert (rows[0].l, rows[0].s, rows[0].w) == (7, 2023, 12)
    assert (rows[1].l, rows[1].s, rows[1].w) == (None, 2023, None)


def test_validity(spark):
    # made-up bodies: a good object, a truncated one, a list, a scalar, an empty text and none
    df = spark.createDataFrame([
        (200, '{"a": 1}'), (200, '{"a": [1, 2'), (200, "[1, 2]"), (200, '"x"'), (200, ""),
        (200, None), (500, '{"a": 1}'), (204, "{}")], "status_code int, res string")
    got = [r.v for r in df.select(is_valid_response().alias("v")).collect()]
    assert got == [True, False, False, False, False, False, False, True]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("2.675"),), (Decimal("-2.675"),), (Decimal("1.005"),)],
                               "x decimal(38,18)")
    assert [r.r for r in df.select(round2("x").alias("r")).collect()] == [
        Decimal("2.68"), Decimal("-2.68"), Decimal("1.01")]


def test_round_ratio(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (5, 8), (0, 0), (-1, 8)], "n int, d int")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("0.67"), Decimal("0.13"), Decimal("0.63"), None, Decimal("-0.13")]


def test_starter_flag(spark):
    df = spark.createDataFrame([(0,), (20,), (21,), (99,), (None,)], "lineup_slot_id int")
    assert [r.s for r in df.select(is_starter().alias("s")).collect()] == [1, 0, 0, 1, 1]


def test_kickoff_buckets(spark):
    games = spark.createDataFrame([
        (2023, 1, 1, 1, 2, 1694132400999), (2023, 2, 1, 1, 2, 1694365200000),
        (2023, 3, 1, 1, 2, 1694377500000), (2023, 4, 9, 1, 2, 1699194600000),
        (2023, 5, 9, 1, 2, None)],
        "season_id int, game_id bigint, scoring_period_id int, home_pro_team_id int, "
        "away_pro_team_id int, date_ms bigint")
    rows = {r.game_id: r for r in int_games(games.withColumn("listing_pro_team_id", F.lit(1))
                                            .withColumn("week_key", F.col("scoring_period_id")))
            .collect()}
    assert rows[1].ts_game == dt.datetime(2023, 9, 7, 19, 20)
    assert (rows[1].game_dow, rows[1].game_tod) == ("Thursday", "evening")
    assert (rows[2].ts_game.hour, rows[2].game_tod) == (12, "early_afternoon")
    assert (rows[3].ts_game, rows[3].game_tod) == (dt.datetime(2023, 9, 10, 15, 25), "late_afternoon")
    assert (rows[4].ts_game, rows[4].game_tod) == (dt.datetime(2023, 11, 5, 8, 30), "morning")
    assert rows[5].ts_game is None and rows[5].game_tod is None and rows[5].game_dow is None
