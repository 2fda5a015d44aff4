"""General DataFrame operators: snapshots, all-play records, totals, exploration."""
