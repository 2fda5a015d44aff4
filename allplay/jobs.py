"""Runnable jobs: one function per query, each taking (spark, base_dir).

``base_dir`` is a folder holding the raw logs (``raw_<endpoint>.parquet``) and
lookups (``lookup_<name>.parquet``). Every job returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from allplay.operators import changes, explore, totals
from allplay.plans import (
    checks, ingest, insights, models, players, profiles, records, reports, staging, warehouse,
)
from allplay.session import scratch_dir
from allplay.sources.landing import append_landed, write_quarantine, write_table
from allplay.streaming import change_stream, refresh, team_state
from allplay.plans.layers import Layers
from allplay.sources.lookups import lookup_listing, read_lookup
from allplay.sources.raw_logs import (
    ALL_ENDPOINTS, LEAGUE_ENDPOINTS, LOGGED_ENDPOINTS, read_raw_log, read_raw_logs,
)


def _layers(spark: SparkSession, base_dir: str) -> Layers:
    """Layers for a job that reads one table's lineage once."""
    return Layers(spark, base_dir)


def _shared_layers(spark: SparkSession, base_dir: str) -> Layers:
    """Layers for a job that reads the stat lines in several branches."""
    return Layers(spark, base_dir, reuse=True)


# staging
def stg_matchups(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_matchups


def stg_pro_games(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_pro_games


def stg_player_stats(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_player_stats


def stg_roster_entries(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_roster_entries


def stg_scoring_periods(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_scoring_periods


def stg_members(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).stg_members


# intermediate
def int_teams(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).int_teams


def int_games(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).int_games


def int_scoring_periods(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).int_scoring_periods


def int_matchups(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).int_matchups


def int_player_stats(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).int_player_stats


# marts
def dim_games(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_games


def dim_matchups(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_matchups


def dim_members(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_members


def dim_players(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_players


def dim_teams(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_teams


def dim_stats(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_stats


def dim_time(spark, base_dir) -> DataFrame:
    return _layers(spark, base_dir).dim_time


def fct_points(spark, base_dir, table_path: str | None = None) -> DataFrame:
    """Write the fact table, partitioned by season, and return it."""
    return _written_by_season(_layers(spark, base_dir).fct_points,
                              table_path or scratch_dir(spark, "fct-points"))


def obt(spark, base_dir, table_path: str | None = None) -> DataFrame:
    """Write the wide table, partitioned by season, and return it."""
    return _written_by_season(_shared_layers(spark, base_dir).obt,
                              table_path or scratch_dir(spark, "obt"))


def _written_by_season(table: DataFrame, path: str) -> DataFrame:
    write_table(table, path, ["season_id"])
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


# reports
def latest_scoring_period(spark, base_dir) -> DataFrame:
    return reports.latest_scoring_period(_layers(spark, base_dir).int_player_stats)


def current_owners(spark, base_dir) -> DataFrame:
    return reports.current_owners(_shared_layers(spark, base_dir)).select(
        "league_id", "member_id", "member_name", "team_id", "team_name")


def owner_week_stats(spark, base_dir) -> DataFrame:
    return reports.owner_week_stats(_shared_layers(spark, base_dir))


def all_time_records(spark, base_dir) -> DataFrame:
    return reports.all_time_records(_shared_layers(spark, base_dir))


def power_rankings_all_time(spark, base_dir) -> DataFrame:
    return reports.power_rankings_all_time(_shared_layers(spark, base_dir))


def luck_report_simple(spark, base_dir) -> DataFrame:
    return reports.luck_report_simple(_shared_layers(spark, base_dir))


def starter_points_per_week(spark, base_dir) -> DataFrame:
    return reports.starter_points_per_week(_layers(spark, base_dir))


def points_per_matchup(spark, base_dir) -> DataFrame:
    return reports.points_per_matchup(_shared_layers(spark, base_dir))


def team_ownership_by_season(spark, base_dir) -> DataFrame:
    return reports.team_ownership_by_season(_shared_layers(spark, base_dir))


# ingestion
def _logs(spark, base_dir, endpoints=ALL_ENDPOINTS) -> DataFrame:
    return read_raw_logs(spark, base_dir, endpoints)


LANDED_COLUMNS = ["endpoint", "request_id", "ts_load", "request_url", "league_id", "season_id",
                  "scoring_period_id", "status_code", "is_valid", "body_sha256"]


def landed_responses(spark, base_dir, landed_path: str | None = None) -> DataFrame:
    """Append the logs to a landed log (replays add nothing) and return its rows."""
    path = landed_path or scratch_dir(spark, "landed")
    append_landed(spark, _logs(spark, base_dir), path, tag="landing")
    return spark.read.parquet(path).select(*LANDED_COLUMNS)


def bad_responses(spark, base_dir, quarantine_path: str | None = None) -> DataFrame:
    """Write the responses that cannot be staged to a quarantine table and return it."""
    path = quarantine_path or scratch_dir(spark, "quarantine")
    write_quarantine(_logs(spark, base_dir), path)
    return spark.read.parquet(path).select(*ingest.BAD_COLUMNS)


def latest_snapshots(spark, base_dir) -> DataFrame:
    return ingest.latest_snapshots(_logs(spark, base_dir))


def snapshot_freshness(spark, base_dir) -> DataFrame:
    return ingest.snapshot_freshness(_logs(spark, base_dir, LEAGUE_ENDPOINTS))


def dev_sample(spark, base_dir, n: int | None = 100) -> DataFrame:
    return ingest.dev_sample(_logs(spark, base_dir), n)


def snapshot_change_log(spark, base_dir, force: bool = False,
                        log_path: str | None = None) -> DataFrame:
    """Append the responses that changed to a change log and return the log."""
    return changes.append_changes(_logs(spark, base_dir), log_path or scratch_dir(spark, "change-log"), force)


def snapshot_diff(spark, base_dir) -> DataFrame:
    return changes.snapshot_diff(_logs(spark, base_dir))


def full_load_manifest(spark, base_dir) -> DataFrame:
    return ingest.full_load_manifest(read_raw_log(spark, base_dir, "team"),
                                     read_raw_log(spark, base_dir, "settings"))


def load_mode(spark, base_dir) -> DataFrame:
    return ingest.load_mode(_logs(spark, base_dir, LEAGUE_ENDPOINTS))


def incremental_manifest(spark, base_dir) -> DataFrame:
    return ingest.incremental_manifest(_logs(spark, base_dir, LEAGUE_ENDPOINTS),
                                       read_raw_log(spark, base_dir, "settings"))


def manifest_gaps(spark, base_dir) -> DataFrame:
    return ingest.manifest_gaps(_logs(spark, base_dir), read_raw_log(spark, base_dir, "team"),
                                read_raw_log(spark, base_dir, "settings"))


def league_directory(spark, base_dir) -> DataFrame:
    return ingest.league_directory(_logs(spark, base_dir, LEAGUE_ENDPOINTS),
                                   read_raw_log(spark, base_dir, "settings"),
                                   read_lookup(spark, base_dir, "stats"))


def payload_profile(spark, base_dir) -> DataFrame:
    return profiles.payload_profile(_logs(spark, base_dir, LOGGED_ENDPOINTS))


def lookup_load(spark, base_dir) -> DataFrame:
    return lookup_listing(spark, base_dir)


# reconciliation and checks
def control_totals(spark, base_dir) -> DataFrame:
    return totals.control_totals(_layers(spark, base_dir).int_player_stats)


def reconcile_obt(spark, base_dir) -> DataFrame:
    return checks.reconcile_obt(_shared_layers(spark, base_dir))


def reconcile_by_period(spark, base_dir) -> DataFrame:
    return checks.reconcile_by_period(_shared_layers(spark, base_dir))


def reconcile_by_dim(spark, base_dir, dims=None) -> DataFrame:
    return checks.reconcile_by_dim(_shared_layers(spark, base_dir), dims)


def unmatched_dim_keys(spark, base_dir, dims=None) -> DataFrame:
    return checks.unmatched_dim_keys(_shared_layers(spark, base_dir), dims)


def cardinality_checks(spark, base_dir) -> DataFrame:
    return checks.cardinality_checks(_shared_layers(spark, base_dir))


def applied_total_check(spark, base_dir) -> DataFrame:
    return checks.applied_total_check(_shared_layers(spark, base_dir))


def starter_points_vs_matchup_score(spark, base_dir) -> DataFrame:
    return checks.starter_points_vs_matchup_score(_shared_layers(spark, base_dir))


def team_record_check(spark, base_dir) -> DataFrame:
    return checks.team_record_check(_layers(spark, base_dir))


# insights
def season_standings(spark, base_dir) -> DataFrame:
    return insights.season_standings(_layers(spark, base_dir))


def cumulative_standings(spark, base_dir) -> DataFrame:
    return insights.cumulative_standings(_layers(spark, base_dir))


def expected_wins_by_season(spark, base_dir) -> DataFrame:
    return insights.expected_wins_by_season(_layers(spark, base_dir))


def schedule_strength(spark, base_dir) -> DataFrame:
    return insights.schedule_strength(_layers(spark, base_dir))


def close_games(spark, base_dir) -> DataFrame:
    return insights.close_games(_layers(spark, base_dir))


def head_to_head_records(spark, base_dir) -> DataFrame:
    return insights.head_to_head_records(_layers(spark, base_dir))


def league_champions(spark, base_dir) -> DataFrame:
    return insights.league_champions(_layers(spark, base_dir))


def team_name_history(spark, base_dir) -> DataFrame:
    return insights.team_name_history(_layers(spark, base_dir))


def top_scorers_per_week(spark, base_dir) -> DataFrame:
    return insights.top_scorers_per_week(_shared_layers(spark, base_dir))


def player_season_totals(spark, base_dir) -> DataFrame:
    return insights.player_season_totals(_shared_layers(spark, base_dir))


def player_roster_share(spark, base_dir) -> DataFrame:
    return insights.player_roster_share(_shared_layers(spark, base_dir))


def distinct_rostered_players_approx(spark, base_dir) -> DataFrame:
    return insights.distinct_rostered_players_approx(_shared_layers(spark, base_dir))


def weekly_score_quantiles(spark, base_dir) -> DataFrame:
    return insights.weekly_score_quantiles(_layers(spark, base_dir))


def projection_accuracy(spark, base_dir) -> DataFrame:
    return insights.projection_accuracy(_shared_layers(spark, base_dir))


def kickoff_bucket_points(spark, base_dir) -> DataFrame:
    return insights.kickoff_bucket_points(_shared_layers(spark, base_dir))


def rescore_from_rules(spark, base_dir) -> DataFrame:
    return insights.rescore_from_rules(_shared_layers(spark, base_dir))


def lineup_mistakes(spark, base_dir) -> DataFrame:
    return insights.lineup_mistakes(_shared_layers(spark, base_dir))


def lineup_efficiency(spark, base_dir) -> DataFrame:
    return insights.lineup_efficiency(_shared_layers(spark, base_dir))


def manager_efficiency_by_season(spark, base_dir) -> DataFrame:
    return insights.manager_efficiency_by_season(_shared_layers(spark, base_dir))


def waiver_activity(spark, base_dir) -> DataFrame:
    return insights.waiver_activity(_shared_layers(spark, base_dir))


def draft_value(spark, base_dir) -> DataFrame:
    return insights.draft_value(_shared_layers(spark, base_dir))


def stat_corrections(spark, base_dir) -> DataFrame:
    return insights.stat_corrections(_layers(spark, base_dir))


def roster_moves(spark, base_dir) -> DataFrame:
    return players.roster_moves(_shared_layers(spark, base_dir))


def derived_stats_by_season(spark, base_dir) -> DataFrame:
    return players.derived_stats_by_season(_layers(spark, base_dir))


def schedule_swap_records(spark, base_dir) -> DataFrame:
    return records.schedule_swap_records(_layers(spark, base_dir))


def league_record_book(spark, base_dir) -> DataFrame:
    return records.league_record_book(_layers(spark, base_dir))


def playoff_odds(spark, base_dir) -> DataFrame:
    return records.playoff_odds(_layers(spark, base_dir))


def stg_scoring_rules(spark, base_dir) -> DataFrame:
    layers = _layers(spark, base_dir)
    return staging.stg_scoring_rules(layers.current("settings"), layers.lookup("stats"))


# exploration
def filter_domains(spark, base_dir) -> DataFrame:
    return checks.wide_table_domains(_shared_layers(spark, base_dir))


def self_service_totals(spark, base_dir, rows=("league_id", "season_id", "scoring_period_id"),
                        values=("points_actual",), value_filters=None,
                        range_filters=None) -> DataFrame:
    wide = _shared_layers(spark, base_dir).wide([*rows, *values, *(value_filters or {}), *(range_filters or {})])
    return explore.self_service_totals(wide, rows, values, value_filters, range_filters)


def self_service_pivot(spark, base_dir, rows=("league_id", "season_id"),
                       columns=("is_starter",), values=("points_actual",),
                       levels=((0,), (1,))) -> DataFrame:
    wide = _shared_layers(spark, base_dir).wide([*rows, *columns, *values])
    return explore.self_service_pivot(wide, rows, columns, values, levels)


DEFAULT_MART_SQL = """
SELECT league_id, season_id, team_name, SUM(points_actual) AS points_actual
FROM obt
WHERE is_starter = 1
GROUP BY league_id, season_id, team_name
"""


def mart_sql(spark, base_dir, sql: str = DEFAULT_MART_SQL) -> DataFrame:
    layers = _shared_layers(spark, base_dir)
    tables = {**{f"dim_{k}": v for k, v in layers.dims.items()},
              "dim_time": layers.dim_time, "fct_points": layers.fct_points, "obt": layers.obt}
    return explore.mart_sql(spark, tables, sql)


# warehouse and streaming
def warehouse_rebuild(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    return warehouse.rebuild(spark, base_dir, out_dir or scratch_dir(spark, "warehouse"),
                             _shared_layers(spark, base_dir))


def warehouse_releases(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    return warehouse.monthly_releases(spark, base_dir, out_dir or scratch_dir(spark, "releases"))


def incremental_refresh(spark, base_dir, warehouse_dir: str | None = None) -> DataFrame:
    return refresh.IncrementalRefresh(
        spark, base_dir, warehouse_dir or scratch_dir(spark, "refresh")).run()


def incremental_marts_refresh(spark, base_dir, warehouse_dir: str | None = None) -> DataFrame:
    """Bring every table of a warehouse up to date with the logs and return the wide table."""
    job = refresh.IncrementalRefresh(spark, base_dir, warehouse_dir or scratch_dir(spark, "refresh"))
    job.run()
    return job.table("obt")


def snapshot_change_stream(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    return change_stream.ChangeStream(
        spark, base_dir, out_dir or scratch_dir(spark, "changes")).run()


def current_team_state(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    return team_state.TeamStateMerge(
        spark, base_dir, out_dir or scratch_dir(spark, "team-state")).run()


# model-based reports
def player_clustering(spark, base_dir, k: int = 8) -> DataFrame:
    return models.player_clustering(_shared_layers(spark, base_dir), k=k)


def live_win_probability(spark, base_dir) -> DataFrame:
    return models.live_win_probability(_shared_layers(spark, base_dir))
