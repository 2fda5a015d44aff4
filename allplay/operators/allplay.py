"""All-play records: each team's result had it played every other team that week.

Computed with rank windows instead of a self-join: within a group, wins are
the rows with lower scores (ascending rank - 1), losses the rows with higher
scores (descending rank - 1) and ties the other rows with the same score. All
windows share one exchange on the group columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def all_play_record(df: DataFrame, group, score: str) -> DataFrame:
    """Add all_play_wins, all_play_losses, all_play_ties, power_pct and power_rank.

    Rows whose score is NULL are not ranked and get NULL in every new column.
    ``power_pct`` is (wins + 0.5 ties) / (ranked rows - 1), NULL for a lone row;
    ``power_rank`` is 1 + the number of rows with a larger 2*wins + ties.
    """
    group = list(group)
    ranked = F.col(score).isNotNull()
    w_asc = Window.partitionBy(*group, ranked).orderBy(F.col(score).asc())
    w_desc = Window.partitionBy(*group, ranked).orderBy(F.col(score).desc())
    w_same = Window.partitionBy(*group, ranked, F.col(score))
    w_all = Window.partitionBy(*group, ranked)
    out = df.select(
        "*",
        (F.rank().over(w_asc) - 1).cast("bigint").alias("_w"),
        (F.rank().over(w_desc) - 1).cast("bigint").alias("_l"),
        (F.count(F.lit(1)).over(w_same) - 1).cast("bigint").alias("_t"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
    )
    def null_if_unranked(c):
        return F.when(ranked, c)

    out = out.select(
        *df.columns,
        null_if_unranked(F.col("_w")).alias("all_play_wins"),
        null_if_unranked(F.col("_l")).alias("all_play_losses"),
        null_if_unranked(F.col("_t")).alias("all_play_ties"),
        null_if_unranked(F.try_divide(F.col("_w") + 0.5 * F.col("_t"),
                                      (F.col("_n") - 1).cast("double"))).alias("power_pct"),
        "_n",
    )
    w_rank = Window.partitionBy(*group, ranked).orderBy(
        (2 * F.col("all_play_wins") + F.col("all_play_ties")).desc())
    return out.select(
        *df.columns, "all_play_wins", "all_play_losses", "all_play_ties",
        F.when(F.col("_n") > 1, F.col("power_pct")).alias("power_pct"),
        null_if_unranked(F.rank().over(w_rank).cast("bigint")).alias("power_rank"),
    )
