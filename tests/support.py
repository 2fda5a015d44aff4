"""Helpers for tests: the data folder, a DuckDB connection over it, and
order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet file of ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(base_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(base_dir, name).replace("'", "''")
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return sorted(out, key=lambda t: repr(t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return _rows(recs, columns)


def diff_summary(a, b, limit=5):
    sa, sb = list(a), list(b)
    from collections import Counter
    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"spark rows={len(sa)} sql rows={len(sb)}\n only in spark: {only_a}\n"
            f" only in sql: {only_b}")


def assert_same(df, con, sql, columns=None):
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, columns)
    assert a == b, diff_summary(a, b)


if __name__ == "__main__":
    import sys
    import time

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from allplay import jobs
    from allplay.oracles import oracle_queries
    from allplay.session import build_session

    base = sys.argv[1]
    only = sys.argv[2].split(",") if len(sys.argv) > 2 else None
    spark = build_session("local[8]", shuffle_partitions=8)
    con = duck(base)
    for name, sql in oracle_queries().items():
        if only and name not in only:
            continue
        t = time.time()
        df = getattr(jobs, name)(spark, base)
        a = spark_rows(df)
        b = duck_rows(con, sql, df.columns)
        status = "OK " if a == b else "BAD"
        print(f"{status} {name} ({len(a)} rows, {time.time() - t:.1f}s)")
        if a != b:
            print(diff_summary(a, b))
