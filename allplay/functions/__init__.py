"""Column-level helpers: URL parsing, keys, rounding and JSON validity."""
