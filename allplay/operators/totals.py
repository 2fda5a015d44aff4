"""Control totals of a layer.

Totals are taken in two steps: lines are first summed to (scope, season,
week) with map-side partial aggregation, then one ``groupingSets`` pass over
that small result yields the grand, per-season and per-week-number totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,2)"


def control_totals(lines: DataFrame, measures=("points_actual", "points_projected"),
                   scope=("league_id",), season="season_id", week="scoring_period_id") -> DataFrame:
    """Labelled totals: 'points_all', 'points_season' per season and 'points_scoring_period'
    per week number across seasons, each level with a NULL-grouping total row."""
    scope = list(scope)
    weekly = lines.groupBy(*scope, season, week).agg(*[F.sum(m).alias(m) for m in measures])
    sets = weekly.groupingSets(
        [scope, scope + [season], scope + [week]], *scope, season, week
    ).agg(*[F.sum(m).alias(m) for m in measures], F.grouping_id().alias("_gid"))
    # _gid bits (season, week): 3 = scope only, 1 = by season, 2 = by week.
    labels = (F.when(F.col("_gid") == 3,
                     F.array(F.lit("points_all"), F.lit("points_season"),
                             F.lit("points_scoring_period")))
              .when(F.col("_gid") == 1, F.array(F.lit("points_season")))
              .otherwise(F.array(F.lit("points_scoring_period"))))
    grouping = (F.when(F.col("_gid") == 1, F.col(season))
                .when(F.col("_gid") == 2, F.col(week)).cast("int"))
    return sets.select(
        *scope, F.explode(labels).alias("control"), grouping.alias("grouping"),
        *[F.col(m).cast(SUM_TYPE).alias(m) for m in measures])
