"""Ingestion: landing, quarantine, freshness, sampling and request manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from allplay.functions.columns import is_valid_response
from allplay.operators.snapshots import newest, valid_rows, with_url_parts
from allplay.sources import payloads
from allplay.sources.raw_logs import LEAGUE_ENDPOINTS, league_url, pro_schedule_url

DEFAULT_FINAL_WEEK = 17


def landed_rows(logs: DataFrame, keep_body: bool = False) -> DataFrame:
    """One typed row per (endpoint, request_id), validity flagged, body hashed."""
    cols = [
        "endpoint", "request_id", "ts_load", "request_url", "league_id", "season_id",
        "scoring_period_id", "status_code",
        is_valid_response("status_code", "res").alias("is_valid"),
        F.sha2("res", 256).alias("body_sha256"),
    ]
    if keep_body:
        cols.append("res")
    return with_url_parts(logs).select(*cols).dropDuplicates(["endpoint", "request_id"])


BAD_COLUMNS = ["endpoint", "request_id", "request_url", "ts_load", "league_id", "season_id",
               "scoring_period_id", "status_code", "reason", "body_prefix"]


def bad_responses(logs: DataFrame) -> DataFrame:
    """Rows that cannot be staged, with the first reason that applies."""
    status_ok = F.col("status_code").between(200, 299)
    reason = (F.when(~status_ok, "http_status")
              .when(F.col("res").isNull(), "no_body")
              .when(~is_valid_response("status_code", "res"), "invalid_json"))
    return (with_url_parts(logs)
            .select("endpoint", "request_id", "request_url", "ts_load", "league_id", "season_id",
                    "scoring_period_id", "status_code", reason.alias("reason"),
                    F.substring("res", 1, 200).alias("body_prefix"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["endpoint", "request_id"]))


def latest_snapshots(logs: DataFrame) -> DataFrame:
    """Newest valid response per (endpoint, URL) and how many valid ids the URL has."""
    light = valid_rows(logs).select("endpoint", "request_url", "request_id", "ts_load")
    agg = light.groupBy("endpoint", "request_url").agg(
        F.max_by(F.struct("request_id", "ts_load"), F.struct("ts_load", "request_id")).alias("n"),
        F.count_distinct("request_id").alias("valid_count"))
    return with_url_parts(agg.select("endpoint", "request_url", "n.*", "valid_count")).select(
        "endpoint", "request_url", "request_id", "ts_load", "league_id", "season_id",
        "scoring_period_id", "valid_count")


def distinct_calls(logs: DataFrame) -> DataFrame:
    """Envelope, URL parts and validity; one row per (endpoint, request_id)."""
    return with_url_parts(logs).select(
        "endpoint", "request_id", "request_url", "ts_load", "status_code", "league_id",
        "season_id", "scoring_period_id",
        is_valid_response("status_code", "res").alias("is_valid"),
    ).dropDuplicates(["endpoint", "request_id"])


def snapshot_freshness(league_logs: DataFrame) -> DataFrame:
    calls = distinct_calls(league_logs)
    agg = calls.groupBy("league_id", "endpoint").agg(
        F.max("ts_load").alias("last_call"),
        F.max(F.when(F.col("is_valid"), F.col("ts_load"))).alias("last_valid"),
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid_calls"),
        F.count_distinct("request_url").alias("urls"),
    )
    return agg.select("*", ((F.col("calls") - F.col("valid_calls")) / F.col("calls"))
                      .alias("error_rate"))


def sampled_logs(logs: DataFrame, n: int | None = 100) -> DataFrame:
    """Rows of the ``n`` smallest distinct request ids of each log (all rows when n is None).

    ``dense_rank`` with a ``<= n`` filter lets Spark insert a per-task group
    limit before the shuffle, so only ``n`` rows per endpoint leave each task.
    """
    if n is None:
        return logs
    w = Window.partitionBy("endpoint").orderBy("request_id")
    return logs.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n).drop("_r")


def dev_sample(logs: DataFrame, n: int | None = 100) -> DataFrame:
    """The responses of the development sample, without their bodies.

    :meth:`allplay.plans.layers.Layers.of_sample` builds every later table from the same ones.
    """
    light = logs.select("endpoint", "request_id", "request_url", "ts_load")
    return sampled_logs(light, n).dropDuplicates(["endpoint", "request_id"])


def _latest_final_week(settings_log: DataFrame) -> DataFrame:
    """(league, URL season) -> finalScoringPeriod of the newest valid settings row."""
    v = with_url_parts(valid_rows(settings_log))
    latest = newest(v, ["league_id", "season_id"], ["res"])
    return latest.select(
        "league_id", "season_id",
        F.from_json("res", payloads.SETTINGS_SCHEMA)["status"]["finalScoringPeriod"]
        .alias("final_week"))


def _weeks(final_col) -> F.Column:
    f = F.coalesce(final_col, F.lit(DEFAULT_FINAL_WEEK))
    return F.when(f >= 1, F.sequence(F.lit(1), f)).otherwise(F.array().cast("array<int>"))


def league_seasons(team_log: DataFrame) -> DataFrame:
    """(league, season) pairs a full load covers: previousSeasons of the newest valid
    team row of the league's largest URL season, plus that season."""
    v = with_url_parts(valid_rows(team_log))
    current = v.groupBy("league_id").agg(F.max("season_id").alias("current_season"))
    in_current = v.join(current, "league_id").where(F.col("season_id") == F.col("current_season"))
    latest = newest(in_current, ["league_id"], ["res", "current_season"])
    prev = F.from_json("res", payloads.TEAM_SCHEMA)["status"]["previousSeasons"]
    return latest.select(
        "league_id",
        F.explode(F.array_distinct(F.concat(F.coalesce(prev, F.array().cast("array<int>")),
                                            F.array("current_season")))).alias("season_id"),
    )


def _league_requests(league_weeks: DataFrame, endpoints) -> DataFrame:
    eps = F.array(*[F.lit(e) for e in endpoints])
    rows = league_weeks.select("league_id", "season_id", F.explode("weeks").alias(
        "scoring_period_id")).select("*", F.explode(eps).alias("endpoint"))
    return rows.select("league_id", "endpoint", "season_id", "scoring_period_id",
                       league_url(F.col("endpoint"), F.col("season_id"), F.col("league_id"),
                                  F.col("scoring_period_id")).alias("request_url"))


def full_load_manifest(team_log: DataFrame, settings_log: DataFrame) -> DataFrame:
    seasons = league_seasons(team_log)
    finals = _latest_final_week(settings_log)
    weeks = seasons.join(finals, ["league_id", "season_id"], "left").select(
        "league_id", "season_id", _weeks(F.col("final_week")).alias("weeks"))
    league_reqs = _league_requests(weeks, ["team", "roster", "matchup_score", "settings"])
    pro = seasons.select("league_id", F.lit("pro_schedules").alias("endpoint"), "season_id",
                         F.lit(0).alias("scoring_period_id"),
                         pro_schedule_url(F.col("season_id")).alias("request_url"))
    return league_reqs.unionByName(pro)


def load_mode(league_logs: DataFrame) -> DataFrame:
    """'incremental' when the league has a valid row in each league log, else 'initial'."""
    calls = with_url_parts(league_logs).select(
        "league_id", "endpoint", is_valid_response("status_code", "res").alias("is_valid"))
    leagues = calls.where(F.col("league_id").isNotNull()).groupBy("league_id").agg(
        F.collect_set(F.when(F.col("is_valid"), F.col("endpoint"))).alias("present"))
    expected = F.array(*[F.lit(e) for e in sorted(LEAGUE_ENDPOINTS)])
    missing = F.array_sort(F.array_except(expected, F.col("present")))
    return leagues.select(
        "league_id",
        F.when(F.size(missing) == 0, "incremental").otherwise("initial").alias("load_mode"),
        missing.alias("missing_endpoints"))


def incremental_manifest(league_logs: DataFrame, settings_log: DataFrame) -> DataFrame:
    modes = load_mode(league_logs).where(F.col("load_mode") == "incremental")
    v = with_url_parts(valid_rows(league_logs))
    current = v.groupBy("league_id").agg(F.max("season_id").alias("season_id"))
    finals = _latest_final_week(settings_log)
    weeks = (current.join(modes.select("league_id"), "league_id", "left_semi")
             .join(finals, ["league_id", "season_id"], "left")
             .select("league_id", "season_id", _weeks(F.col("final_week")).alias("weeks")))
    return _league_requests(weeks, ["team", "roster", "matchup_score", "settings"])


def manifest_gaps(logs: DataFrame, team_log: DataFrame, settings_log: DataFrame) -> DataFrame:
    expected = full_load_manifest(team_log, settings_log)
    light = logs.select("endpoint", "request_url", "request_id", "ts_load", "status_code",
                        is_valid_response("status_code", "res").alias("is_valid"))
    per_url = light.groupBy("endpoint", "request_url").agg(
        F.max(F.col("is_valid").cast("int")).alias("has_valid"),
        F.max_by("status_code", F.struct("ts_load", "request_id")).alias("last_status"))
    joined = expected.join(per_url, ["endpoint", "request_url"], "left")
    return joined.where(F.coalesce(F.col("has_valid"), F.lit(0)) == 0).select(
        "league_id", "endpoint", "season_id", "scoring_period_id", "request_url", "last_status")


def league_directory(league_logs: DataFrame, settings_log: DataFrame,
                     stats_lookup: DataFrame) -> DataFrame:
    calls = with_url_parts(league_logs).select(
        "league_id", "season_id", "ts_load",
        is_valid_response("status_code", "res").alias("is_valid"))
    per_league = calls.where(F.col("league_id").isNotNull()).groupBy("league_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("is_valid"), F.col("season_id"))))
        .alias("seasons"),
        F.min("ts_load").alias("first_call"), F.max("ts_load").alias("last_call"))
    latest = newest(with_url_parts(valid_rows(settings_log)), ["league_id"], ["res"])
    body = latest.select("league_id", F.from_json("res", payloads.SETTINGS_SCHEMA).alias("b"))
    named = body.select("league_id", F.col("b.settings.name").alias("name"),
                        F.col("b.settings.size").alias("size"),
                        F.col("b.settings.scoringSettings.scoringItems").alias("items"))
    items = named.select("league_id", F.posexplode("items").alias("pos", "it"))
    rec = F.broadcast(stats_lookup.where(F.col("abbrev") == "REC").select(
        F.col("id").alias("stat_id")))
    rec_points = (items.join(rec, F.col("it.statId") == F.col("stat_id"))
                  .groupBy("league_id").agg(F.min_by(F.col("it.points").cast("double"), "pos").alias("rec_points")))
    return (per_league.join(named.drop("items"), "league_id", "left")
            .join(rec_points, "league_id", "left")
            .select("league_id", "name", "size", "seasons",
                    F.coalesce("rec_points", F.lit(0.0)).alias("reception_points"),
                    "first_call", "last_call"))
