"""Tables that are published together, as numbered releases.

Tables are written in *parts*, each in new folders, and earlier files are never changed. A release is one small file that lists the
parts it consists of. It appears in one step, after all its tables have been written. A writer that fails before leaves the
latest release whole, and a reader never sees tables of two releases.

A part may hold only some league seasons. It then lists them, and its rows replace those that earlier parts hold of the
same league seasons. League seasons that it does not list stay as they are and are not written again.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from allplay.sources.storage import create_text_file, file_names

FOLDER = "_releases"
LISTED = "_league_seasons"
LISTED_SCHEMA = "league_id bigint, season_id int"
#: Stands for the league in tables that belong to a season, whatever the league.
ALL_LEAGUES = -1


class Part:
    """New tables that no release shows yet."""

    def __init__(self, releases: Releases):
        self.releases = releases
        self.id = uuid.uuid4().hex
        self.tables: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table, partitioned by season if it has one, and read it back."""
        path = self.releases.part_path(name, self.id)
        writer = rows.write.mode("errorifexists")
        if "season_id" in rows.columns and name != LISTED:
            writer = writer.partitionBy("season_id")
        writer.parquet(path)
        self.tables[name] = rows.schema.json()
        return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


class Releases:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def part_path(self, name: str, part_id: str) -> str:
        return os.path.join(self.path, name, f"part={part_id}")

    def new_part(self) -> Part:
        return Part(self)

    def _files(self) -> list[str]:
        return [n for n in file_names(self.spark, os.path.join(self.path, FOLDER)) if n.endswith(".json")]

    def numbers(self) -> list[int]:
        return [int(n.split(".")[0]) for n in self._files()]

    def parts(self, number: int | None = None) -> list[dict]:
        """The parts of a release (the latest by default), oldest first; none before the first release."""
        numbers = self.numbers()
        if not numbers:
            return []
        path = os.path.join(self.path, FOLDER, f"{number or numbers[-1]:09d}.json")
        return json.loads(self.spark.read.text(path, wholetext=True).first()[0])["parts"]

    def named(self) -> dict[str, int]:
        """The numbers of the releases that have a name."""
        if not self.numbers():
            return {}
        files = self.spark.read.text(os.path.join(self.path, FOLDER, "*.json"), wholetext=True).collect()
        told = [json.loads(r["value"]) for r in files]
        return {t["name"]: t["number"] for t in told if t["name"]}

    def publish(self, part: Part, after: Sequence[dict] = (), name: str | None = None) -> int:
        """Show a part, on top of the parts ``after``, as the next release. Without ``after`` it replaces all there was."""
        number = max(self.numbers(), default=0) + 1
        told = {"number": number, "name": name, "parts": [*after, {"id": part.id, "tables": part.tables}]}
        if not create_text_file(self.spark, os.path.join(self.path, FOLDER, f"{number:09d}.json"), json.dumps(told)):
            raise RuntimeError(f"release {number} was published by another writer")
        return number

    def league_seasons(self, parts: Sequence[dict]) -> DataFrame:
        """(league_id, season_id, part): the latest part that holds each listed league season."""
        rows = [
            self._read(LISTED, p).select("*", F.lit(i).alias("place"), F.lit(p["id"]).alias("part"))
            for i, p in enumerate(parts) if LISTED in p["tables"]]
        if not rows:
            return self.spark.createDataFrame([], f"{LISTED_SCHEMA}, part string")
        return reduce(DataFrame.unionByName, rows).groupBy("league_id", "season_id").agg(F.max_by("part", "place").alias("part"))

    def _read(self, name: str, part: dict) -> DataFrame:
        schema = StructType.fromJson(json.loads(part["tables"][name]))
        return self.spark.read.schema(schema).parquet(self.part_path(name, part["id"])).select(*schema.names)

    def table(self, name: str, number: int | None = None, parts: Sequence[dict] | None = None) -> DataFrame | None:
        """A table of a release (the latest by default); None if the release lacks it."""
        parts = self.parts(number) if parts is None else parts
        holding = [p for p in parts if name in p["tables"]]
        if not holding:
            return None
        if len(holding) == 1 and holding[0] == parts[-1]:
            return self._read(name, holding[0])
        rows = reduce(DataFrame.unionByName, (self._read(name, p).withColumn("_part", F.lit(p["id"])) for p in holding))
        if "season_id" not in rows.columns:
            return rows.drop("_part")
        current = self.league_seasons(parts).select(
            F.col("league_id").alias("_league"), F.col("season_id").alias("_season"), F.col("part").alias("_current"))
        league = F.col("league_id") if "league_id" in rows.columns else F.lit(ALL_LEAGUES).cast("bigint")
        return rows.join(current, league.eqNullSafe(F.col("_league")) & F.col("season_id").eqNullSafe(F.col("_season"))
                         & (F.col("_part") == F.col("_current")), "left_semi").drop("_part")
