"""Change detection against a plain-Python reading of every valid response."""

import json
import os

import pyarrow.parquet as pq

from allplay import jobs
from tests.support import scale_dir

ENDPOINTS = ("roster", "team", "matchup_score", "settings", "pro_schedules")


def plain_equal(a, b):
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(plain_equal(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(plain_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, (dict, list)) or isinstance(b, (dict, list)):
        return False
    return a == b


def equivalent(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(equivalent(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        if len(a) != len(b):
            return False
        left = list(b)
        for x in a:
            for i, y in enumerate(left):
                if plain_equal(x, y):
                    del left[i]
                    break
            else:
                return False
        return True
    return plain_equal(a, b)


def valid_history(base):
    rows = {}
    for ep in ENDPOINTS:
        t = pq.read_table(os.path.join(base, f"raw_{ep}.parquet")).to_pylist()
        for r in t:
            if not (200 <= r["status_code"] <= 299) or r["res"] is None:
                continue
            try:
                body = json.loads(r["res"])
            except ValueError:
                continue
            if not isinstance(body, dict):
                continue
            rows[(ep, r["request_id"])] = (r["request_url"], r["ts_load"], body)
    by_url = {}
    for (ep, rid), (url, ts, body) in rows.items():
        by_url.setdefault((ep, url), []).append((ts, rid, body))
    for v in by_url.values():
        v.sort(key=lambda x: (x[0], x[1]))
    return by_url


def test_change_log_and_diff_match_plain_python(spark):
    base = scale_dir("sf0.1")
    kept, pairs = set(), {}
    for (ep, url), versions in valid_history(base).items():
        for i, (ts, rid, body) in enumerate(versions):
            if i == 0:
                kept.add((ep, rid, "new"))
                continue
            same = equivalent(versions[i - 1][2], body)
            pairs[(ep, rid)] = (versions[i - 1][1], same)
            if not same:
                kept.add((ep, rid, "changed"))
    got = {(r.endpoint, r.request_id, r.change_kind)
           for r in jobs.snapshot_change_log(spark, base).collect()}
    assert got == kept
    diff = {(r.endpoint, r.request_id): (r.previous_request_id, r.equivalent, r.diff_path)
            for r in jobs.snapshot_diff(spark, base).collect()}
    assert {k: v[:2] for k, v in diff.items()} == pairs
    assert all((p is None) == eq for _, eq, p in diff.values())
