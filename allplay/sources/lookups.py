"""Lookup tables (slots, stats, pro teams, positions), read with fixed types.

They are small and of fixed size, so joins against them broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from allplay.sources.raw_logs import table_path

LOOKUP_SCHEMAS = {
    "slots": (
        "id int, abbrev string, name string, active boolean, bench boolean, starter boolean, "
        "display boolean, displayOrder int, eligiblePositions string, injuryRequired boolean, "
        "lineupSlotEligible boolean, parentId int"
    ),
    "stats": (
        "id int, abbrev string, displayAbbrev string, description string, statCategoryId int, "
        "statTypeId int, pointsScoringEligible boolean, derived boolean, active boolean, "
        "statDerivation string"
    ),
    "pro_teams": "id int, abbrev string, location string, name string, byeWeek int, universeId int",
    "positions": (
        "id int, abbrev string, name string, active boolean, displayOrder int, statCategoryId int"
    ),
}


def read_lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(table_path(base_dir, f"lookup_{name}"))


def lookup_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All four lookups as one id-to-label listing with a per-lookup flag."""
    slots = read_lookup(spark, base_dir, "slots").select(
        F.lit("slots").alias("lookup"), "id", "abbrev", F.col("name").alias("label"),
        F.col("bench").alias("flag"))
    stats = read_lookup(spark, base_dir, "stats").select(
        F.lit("stats").alias("lookup"), "id", "abbrev", F.col("description").alias("label"),
        F.col("pointsScoringEligible").alias("flag"))
    pro = read_lookup(spark, base_dir, "pro_teams").select(
        F.lit("pro_teams").alias("lookup"), "id", "abbrev", F.col("name").alias("label"),
        F.lit(None).cast("boolean").alias("flag"))
    pos = read_lookup(spark, base_dir, "positions").select(
        F.lit("positions").alias("lookup"), "id", "abbrev", F.col("name").alias("label"),
        F.col("active").alias("flag"))
    return slots.unionByName(stats).unionByName(pro).unionByName(pos)
