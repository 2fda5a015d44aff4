"""Full rebuilds of the warehouse from the raw logs, published as releases.

Layers are written in dependency order; once a table is written, later layers
read it back instead of recomputing it, which cuts the lineage at every layer
and lets a failure stop the rebuild at the first failing table. Readers see the
new tables only when all are written (see :mod:`allplay.sources.releases`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.plans.layers import Layers
from allplay.session import free_shuffle_files, scratch_tables
from allplay.sources.raw_logs import read_raw_logs
from allplay.sources.releases import Part, Releases

BUILD_ORDER = [
    "stg_matchups", "stg_pro_games", "stg_player_stats", "stg_scoring_periods", "stg_members",
    "int_teams", "int_games", "int_scoring_periods", "int_matchups", "int_player_stats",
    "dim_games", "dim_matchups", "dim_members", "dim_players", "dim_teams", "dim_stats",
    "dim_time", "fct_points", "obt",
]


#: The tables that readers of a dated release use.
MARTS = ["dim_games", "dim_matchups", "dim_members", "dim_players", "dim_teams", "dim_stats", "dim_time", "fct_points", "obt"]


def _write(part: Part, layers: Layers, names: Sequence[str]) -> None:
    for name in names:
        layers.__dict__[name] = part.write(name, layers.unstored(name))
        free_shuffle_files(layers.spark)


def rebuild(spark: SparkSession, base_dir: str, out_dir: str,
            layers: Layers | None = None) -> DataFrame:
    """Write every staging, intermediate and mart table and publish them in place of the ones before.

    Season-grained tables are partitioned by ``season_id``. Returns (table_name, row_count) for each
    table. ``Releases(spark, out_dir).table(name)`` reads one.
    """
    layers = layers or Layers(spark, base_dir)
    releases = Releases(spark, out_dir)
    part = releases.new_part()
    _write(part, layers, BUILD_ORDER)
    counts = [(name, getattr(layers, name).count()) for name in BUILD_ORDER]
    releases.publish(part)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _row_mark(columns: Sequence[str]) -> list[Column]:
    """128 bits that stand for a row: they tell null from any value, and which column holds it."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(*columns, nulls).alias("_mark"), F.xxhash64(nulls, *reversed(columns)).alias("_mark2")]


def _changes(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Rows of ``new``, and how many it has more and fewer than ``old``; equal rows count as often as they occur.

    Rows are compared by 128 bits each, so a shuffle moves these and not the wide rows.
    """
    marks = _row_mark(new.columns)
    rows = new.select(*marks, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
    if old is not None:
        rows = rows.unionByName(old.select(*marks, F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    times = rows.groupBy("_mark", "_mark2").agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    more = lambda a, b: F.coalesce(F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))), F.lit(0)).cast("bigint")
    return times.agg(F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("row_count"), more("_new", "_old").alias("rows_added"), more("_old", "_new").alias("rows_removed"))


def monthly_releases(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Publish the marts as they stood at the end of each month with responses, and report what each release changed.

    A release is named by the first day of the next month (UTC) and holds what was logged before it. It is published
    once: a later run adds only the months that are new. Returns release_date, table_name, row_count, rows_added and rows_removed.
    """
    releases = Releases(spark, out_dir)
    logs = read_raw_logs(spark, base_dir)
    loaded = F.convert_timezone(None, F.lit("UTC"), F.col("ts_load").cast("timestamp_ntz"))  # whatever the session's time zone
    months = logs.select(F.date_format(F.add_months(F.trunc(loaded, "month"), 1), "yyyy-MM-dd").alias("day")).distinct()
    dates = sorted(r["day"] for r in months.collect())
    known = releases.named()
    for day in dates:
        if day not in known:
            part = releases.new_part()
            before = logs.where(loaded < F.lit(day).cast("timestamp_ntz"))
            with scratch_tables(spark) as scratch:
                _write(part, Layers(spark, base_dir, logs=before, reuse=True, store=scratch), MARTS)
            known[day] = releases.publish(part, name=day)
    found, old = [], dict.fromkeys(MARTS)
    for day in sorted(known):  # one release at a time, so that the disk holds the shuffle files of one comparison
        new = {name: releases.table(name, known[day]) for name in MARTS}
        changes = [_changes(new[name], old[name]).select(F.lit(day).cast("date"), F.lit(name), "*") for name in MARTS]
        found += reduce(DataFrame.union, changes).collect()
        free_shuffle_files(spark)
        old = new
    return spark.createDataFrame(found, "release_date date, table_name string, row_count bigint, rows_added bigint, rows_removed bigint")
