"""Raw response logs: one append-only table per API endpoint.

Every call's response is appended, changed or not. Rows that share a
``request_id`` are exact copies written twice after a restart.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Endpoint names and the log table each is stored in.
LEAGUE_ENDPOINTS = ("roster", "team", "matchup_score", "settings")
ALL_ENDPOINTS = LEAGUE_ENDPOINTS + ("pro_schedules",)
# All logs, those included that no table is built from.
LOGGED_ENDPOINTS = ALL_ENDPOINTS + ("live_scoring",)

RAW_LOG_SCHEMA = (
    "request_id bigint, ts_load timestamp, request_url string, status_code int, res string"
)

# View names used in request URLs, per endpoint.
ENDPOINT_VIEWS = {
    "team": "mTeam",
    "roster": "mRoster",
    "matchup_score": "mMatchupScore",
    "settings": "mSettings",
    "pro_schedules": "proTeamSchedules_wl",
}

URL_HOST = "https://example.invalid"


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_raw_log(spark: SparkSession, base_dir: str, endpoint: str) -> DataFrame:
    """Read the log of one endpoint with the fixed envelope schema."""
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(table_path(base_dir, f"raw_{endpoint}"))


def read_raw_logs(spark: SparkSession, base_dir: str, endpoints=ALL_ENDPOINTS) -> DataFrame:
    """All requested logs stacked, with an ``endpoint`` column."""
    frames = [
        read_raw_log(spark, base_dir, ep).withColumn("endpoint", F.lit(ep)) for ep in endpoints
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def league_url(endpoint_col, season_col, league_col, week_col):
    """Request URL of a league endpoint in the logs' exact format."""
    view = F.create_map(*[x for ep, v in ENDPOINT_VIEWS.items() for x in (F.lit(ep), F.lit(v))])
    return F.format_string(
        URL_HOST + "/seasons/%d/segments/0/leagues/%d?scoringPeriodId=%d&view=%s",
        season_col, league_col, week_col, view[endpoint_col],
    )


def pro_schedule_url(season_col):
    return F.format_string(URL_HOST + "/seasons/%d?view=" + ENDPOINT_VIEWS["pro_schedules"],
                           season_col)
