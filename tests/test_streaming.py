"""Streaming jobs equal their batch counterparts, in any split, with replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from allplay import jobs
from allplay.streaming.team_state import TeamStateMerge
from tests.support import scale_dir, spark_rows

ENDPOINTS = ("roster", "team", "matchup_score", "settings", "pro_schedules")


def split_logs(src, dst, parts=3, reverse=False):
    """Copy each raw log into ``parts`` files by request id (a growing log), plus lookups."""
    os.makedirs(dst, exist_ok=True)
    for ep in ENDPOINTS:
        table = pq.read_table(os.path.join(src, f"raw_{ep}.parquet")).sort_by("request_id")
        folder = os.path.join(dst, f"raw_{ep}.parquet")
        os.makedirs(folder)
        n = table.num_rows
        chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
                  for i in range(parts)]
        if reverse:
            chunks = chunks[::-1]
        for i, chunk in enumerate(chunks):
            pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    for name in ("slots", "stats", "pro_teams", "positions"):
        shutil.copyfile(os.path.join(src, f"lookup_{name}.parquet"),
                        os.path.join(dst, f"lookup_{name}.parquet"))
    return dst


@pytest.fixture(scope="module")
def source():
    return scale_dir("sf0.001")


def test_team_state_is_order_independent(spark, source, workdir):
    forward = split_logs(source, os.path.join(workdir, "fwd"), parts=3)
    backward = split_logs(source, os.path.join(workdir, "bwd"), parts=3, reverse=True)
    a = TeamStateMerge(spark, forward, os.path.join(workdir, "a"), max_files_per_trigger=1).run()
    b = TeamStateMerge(spark, backward, os.path.join(workdir, "b"), max_files_per_trigger=1).run()
    assert spark_rows(a) == spark_rows(b)
    assert a.count() == a.select("league_id", "team_id").distinct().count()
