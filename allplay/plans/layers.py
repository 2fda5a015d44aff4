"""The warehouse layers of one input folder, each built lazily once per object.

``Layers(spark, base_dir)`` reads the raw logs and lookups under ``base_dir``
and exposes every staging, intermediate and mart table as a DataFrame
attribute. Attributes are lazy plans: nothing runs until an action.

With ``reuse=True`` the layers that most reports read several times (the
parsed roster entries, the parsed team responses and the stat lines) are
written once as Parquet to a new folder under ``spark.checkpoint.dir`` when
first used, and read back from there. Without it, a plan that reads the stat
lines in several branches would parse the roster JSON once per branch; with
it, the JSON is parsed once, the lineage is cut, and later reads prune columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from allplay.operators.snapshots import current_snapshots, current_snapshots_in_place
from allplay.plans import intermediate, marts, staging
from allplay.session import materialize
from allplay.sources.lookups import read_lookup
from allplay.sources.raw_logs import read_raw_log


class Layers:
    def __init__(self, spark: SparkSession, base_dir: str, logs: DataFrame | None = None,
                 reuse: bool = False, store: Callable[[DataFrame, str], DataFrame] | None = None):
        """``logs`` optionally replaces the raw log files: a stacked log with an
        ``endpoint`` column (for example the landed log). Lookups always come
        from ``base_dir``. ``store`` writes the reused layers (see
        :func:`allplay.session.scratch_tables`); by default they stay in the checkpoint folder."""
        self.spark = spark
        self.base_dir = base_dir
        self.logs = logs
        self.reuse = reuse
        self.store = store or (lambda df, name: materialize(spark, df, name))
        self._current: dict = {}

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse_dir: str, base_dir: str,
                       reuse: bool = True) -> "Layers":
        """Layers whose tables are read from a rebuilt warehouse where present.

        Tables written by :func:`allplay.plans.warehouse.rebuild` under
        ``warehouse_dir`` are read from there (so reports scan Parquet marts);
        anything else is still built from the raw logs under ``base_dir``.
        """
        from allplay.sources.releases import Releases

        layers, releases = cls(spark, base_dir, reuse=reuse), Releases(spark, warehouse_dir)
        parts = releases.parts()
        for name in {name for part in parts for name in part["tables"] if hasattr(cls, name)}:
            layers.__dict__[name] = releases.table(name, parts=parts)
        return layers

    @classmethod
    def of_sample(cls, spark: SparkSession, base_dir: str, n: int | None = 100,
                  reuse: bool = False) -> "Layers":
        """Layers built from the development sample only: the first ``n`` responses of each log."""
        from allplay.plans.ingest import sampled_logs
        from allplay.sources.raw_logs import read_raw_logs

        return cls(spark, base_dir, logs=sampled_logs(read_raw_logs(spark, base_dir), n), reuse=reuse)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        if not self.reuse:
            return df
        return self.store(df, name)

    # raw logs and lookups
    def raw(self, endpoint: str) -> DataFrame:
        if self.logs is not None:
            from pyspark.sql import functions as F
            return self.logs.where(F.col("endpoint") == endpoint).select(
                "request_id", "ts_load", "request_url", "status_code", "res")
        return read_raw_log(self.spark, self.base_dir, endpoint)

    def lookup(self, name: str) -> DataFrame:
        return read_lookup(self.spark, self.base_dir, name)

    def current(self, endpoint: str) -> DataFrame:
        """Current snapshots (newest valid response per URL) of one endpoint."""
        if endpoint not in self._current:
            large = self.reuse and endpoint == "roster"  # rosters are most of what is logged
            raw = self.raw(endpoint)
            self._current[endpoint] = current_snapshots_in_place(raw, self.store) if large else current_snapshots(raw)
        return self._current[endpoint]

    def use_current(self, snapshots: dict) -> None:
        """Build from these current snapshots, one table (request_url, request_id, ts_load, res) per endpoint."""
        self._current = dict(snapshots)

    # staging
    @cached_property
    def stg_matchups(self) -> DataFrame:
        return staging.stg_matchups(self.current("matchup_score"))

    @cached_property
    def stg_pro_games(self) -> DataFrame:
        return staging.stg_pro_games(self.current("pro_schedules"))

    @cached_property
    def roster_listing(self) -> DataFrame:
        return self._shared(staging.roster_listing(self.current("roster")), "roster-entries")

    @cached_property
    def roster_entries_raw(self) -> DataFrame:
        return staging.listed_entries(self.roster_listing)

    @cached_property
    def roster_teams(self) -> DataFrame:
        return staging.listed_teams(self.roster_listing) if self.reuse else staging.roster_teams(self.current("roster"))

    @cached_property
    def stg_roster_entries(self) -> DataFrame:
        if self.reuse:
            return staging.roster_entry_rows(self.roster_entries_raw)
        return staging.stg_roster_entries(self.current("roster"))

    @cached_property
    def stg_player_stats(self) -> DataFrame:
        if self.reuse:
            return staging.player_stat_blocks(self.roster_entries_raw, self.lookup("slots"))
        return staging.stg_player_stats(self.current("roster"), self.lookup("slots"))

    @cached_property
    def stg_scoring_periods(self) -> DataFrame:
        return staging.stg_scoring_periods(self.current("settings"))

    @cached_property
    def team_bodies(self) -> DataFrame:
        return self._shared(staging.team_bodies(self.current("team")), "team-bodies")

    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.member_rows(self.team_bodies)

    # intermediate
    @cached_property
    def int_teams(self) -> DataFrame:
        return intermediate.typed_teams(staging.team_rows(self.team_bodies))

    @cached_property
    def int_games(self) -> DataFrame:
        return intermediate.int_games(self.stg_pro_games)

    @cached_property
    def int_scoring_periods(self) -> DataFrame:
        return intermediate.int_scoring_periods(self.stg_scoring_periods)

    @cached_property
    def int_matchups_full(self) -> DataFrame:
        return intermediate.int_matchups_full(self.stg_matchups)

    @cached_property
    def int_matchups(self) -> DataFrame:
        return self.int_matchups_full.select(*intermediate.INT_MATCHUP_COLUMNS)

    @cached_property
    def int_player_stats_full(self) -> DataFrame:
        return self._shared(self._stat_lines(), "stat-lines")

    def _stat_lines(self) -> DataFrame:
        """The stat lines; entries that nothing else has asked for yet are parsed on the way, not stored first."""
        stored = "roster_listing" in self.__dict__
        entries = self.roster_entries_raw if stored else staging.roster_entries_raw(self.current("roster"))
        return intermediate.int_player_stats_full(entries, self.lookup("slots"), self.int_games)

    def unstored(self, name: str) -> DataFrame:
        """A table for a caller that writes it and reads it back, so that the stat lines are not stored twice."""
        if name == "int_player_stats" and name not in self.__dict__ and "int_player_stats_full" not in self.__dict__:
            return self._stat_lines().select(*intermediate.INT_PLAYER_STATS_COLUMNS)
        return getattr(self, name)

    @cached_property
    def int_player_stats(self) -> DataFrame:
        return self.int_player_stats_full.select(*intermediate.INT_PLAYER_STATS_COLUMNS)

    # marts
    @cached_property
    def dim_games(self) -> DataFrame:
        return marts.dim_games(self.int_games)

    @cached_property
    def dim_matchups(self) -> DataFrame:
        return marts.dim_matchups(self.int_matchups)

    @cached_property
    def dim_members(self) -> DataFrame:
        return marts.dim_members(self.stg_members)

    @cached_property
    def dim_players(self) -> DataFrame:
        return marts.dim_players(self.int_player_stats)

    @cached_property
    def dim_teams(self) -> DataFrame:
        return marts.dim_teams(self.int_teams)

    @cached_property
    def dim_stats(self) -> DataFrame:
        return marts.dim_stats(self.int_player_stats, self.lookup("stats"))

    @cached_property
    def dim_time(self) -> DataFrame:
        return marts.dim_time(self.int_scoring_periods)

    @cached_property
    def team_owners(self) -> DataFrame:
        return marts.team_owner_bridge(self.int_teams)

    @cached_property
    def fct_points(self) -> DataFrame:
        return marts.fct_points(self.int_player_stats, self.team_owners)

    @cached_property
    def obt(self) -> DataFrame:
        return marts.obt(self.fct_points, self.dims, self.team_owners)

    def wide(self, columns) -> DataFrame:
        """Some columns of the wide table, from no more tables than they need."""
        columns = list(dict.fromkeys(columns))
        if "obt" in self.__dict__:
            return self.obt.select(*columns)
        if set(columns) <= set(marts.LINE_COLUMNS):
            return self.int_player_stats.select(*columns)
        dims = {name: getattr(self, f"dim_{name}") for name in marts.dims_for(columns)}
        return marts.obt(self.fct_points, dims, self.team_owners, columns)

    @property
    def dims(self) -> dict:
        return {
            "games": self.dim_games, "players": self.dim_players, "stats": self.dim_stats,
            "teams": self.dim_teams, "matchups": self.dim_matchups, "members": self.dim_members,
        }

    def tables(self) -> dict:
        """Every staging, intermediate and mart table by name."""
        names = [
            "stg_matchups", "stg_pro_games", "stg_player_stats", "stg_scoring_periods",
            "stg_members", "int_teams", "int_games", "int_scoring_periods", "int_matchups",
            "int_player_stats", "dim_games", "dim_matchups", "dim_members", "dim_players",
            "dim_teams", "dim_stats", "dim_time", "fct_points", "obt",
        ]
        return {n: getattr(self, n) for n in names}
