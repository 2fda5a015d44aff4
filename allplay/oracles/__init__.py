"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder computes the same rows as the query
of that name, directly from the raw tables registered as views under their
table names. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
