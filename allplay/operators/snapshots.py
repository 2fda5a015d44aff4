"""Snapshot handling over append-only response logs.

A log holds every response ever fetched for a URL. Later layers stage only the
*current* snapshot of each URL: the newest valid response, newest by
``ts_load`` and then by ``request_id``.

The newest row per URL is taken with a ``max_by`` aggregate rather than a
window: partial aggregation keeps at most one body per URL per map task, so
the shuffle moves one body per URL and task instead of every body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allplay.functions.columns import (
    is_valid_response, url_league_id, url_scoring_period_id, url_season_id,
)


def with_url_parts(df: DataFrame, url: str = "request_url") -> DataFrame:
    """Add league_id, season_id and scoring_period_id parsed from the URL."""
    return df.select(
        "*",
        url_league_id(url).alias("league_id"),
        url_season_id(url).alias("season_id"),
        url_scoring_period_id(url).alias("scoring_period_id"),
    )


def valid_rows(df: DataFrame) -> DataFrame:
    """Only valid rows (the status test runs first and is pushed to the scan)."""
    return df.where(F.col("status_code").between(200, 299) & F.col("res").isNotNull()).where(
        is_valid_response("status_code", "res"))


def newest(df: DataFrame, keys, payload_cols, order_cols=("ts_load", "request_id")) -> DataFrame:
    """One row per ``keys``: the payload of the row with the largest ``order_cols``."""
    keys = list(keys)
    payload = F.struct(*payload_cols)
    order = F.struct(*order_cols)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(payload, order).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def bodies_at(log: DataFrame, places: DataFrame, keys=("request_id",)) -> DataFrame:
    """The rows of ``log`` with these ids, one for each, without a shuffle of their bodies.

    ``places`` is a stored table of ids and the number of copies that the log holds of each. Being small it is
    broadcast, so rows are picked where they are read; only those with copies are shuffled to keep one.
    """
    found = log.join(places, list(keys))
    return found.where("copies = 1").unionByName(found.where("copies > 1").dropDuplicates(list(keys))).drop("copies")


def current_snapshots_in_place(log: DataFrame, store) -> DataFrame:
    """:func:`current_snapshots` for large bodies: finds the newest ids first, then reads only the bodies of these.

    ``store`` writes a small table of one id per URL and reads it back.
    """
    ids = valid_rows(log).groupBy("request_url", "ts_load", "request_id").agg(F.count(F.lit(1)).alias("copies"))
    places = store(newest(ids, ["request_url"], ["request_id", "copies"]).select("request_id", "copies"), "newest-responses")
    return bodies_at(log.select("request_url", "request_id", "ts_load", "res"), places)


def current_snapshots(log: DataFrame, keys=("request_url",)) -> DataFrame:
    """The newest valid response of each URL: request_url, request_id, ts_load, res."""
    return newest(valid_rows(log), keys, ["request_id", "ts_load", "res"])
