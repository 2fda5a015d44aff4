"""Spark-native analytics for head-to-head fantasy leagues.

Raw API response logs are landed, reduced to their current snapshots,
flattened into typed staging tables, cleaned into an intermediate layer and
shaped into a star schema plus one wide table. Reports (all-play power
rankings, luck, standings, lineup efficiency, ...) and reconciliation checks
are built on top, all as DataFrame plans that Catalyst optimises.
"""

__all__ = ["jobs", "session"]
