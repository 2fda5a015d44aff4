"""Content equivalence of bodies and change detection over a URL's history."""

import json

import pytest

from allplay import jobs
from allplay.functions.pyudf import equivalence_form, first_difference
from tests.builders import LogWriter, league_url, pro_url


def same(a, b):
    return equivalence_form(json.loads(a)) == equivalence_form(json.loads(b))


@pytest.mark.parametrize("a,b,expected", [
    ('{"a":[1,2]}', '{"a":[2,1]}', True),
    ('{"a":[1,1,2]}', '{"a":[1,2,2]}', False),
    ('{"a":[{"b":[1,2]}]}', '{"a":[{"b":[2,1]}]}', False),
    ('{"a":null}', '{}', False),
    ('{"a":1}', '{"a":1.0}', True),
    ('{"b":1,"a":{"y":2,"x":[3,4]}}', '{"a":{"x":[4,3],"y":2},"b":1}', True),
    ('{"a":"X"}', '{"a":"x"}', False),
    ('{"a":[{"k":1,"j":2}]}', '{"a":[{"j":2,"k":1}]}', True),
])
def test_equivalence(a, b, expected):
    assert same(a, b) is expected
    diff = first_difference(json.loads(a), json.loads(b))
    assert (diff is None) is expected


def test_difference_path():
    a = {"schedule": [{"winner": "HOME"}, {"winner": "AWAY"}], "id": 1}
    b = {"schedule": [{"winner": "HOME"}, {"winner": "TIE"}], "id": 1}
    assert first_difference(a, b) == "$.schedule.1.winner"
    assert first_difference({"a": 1}, {"b": 1}) == "$.a"


def _history(folder, bodies, statuses=None):
    # made-up bodies A, A, B, A for one URL, plus a pro schedule
    w = LogWriter()
    url = league_url("team", 2023, 7, 1)
    for i, body in enumerate(bodies):
        w.add("team", url, body, status=(statuses or {}).get(i, 200))
    w.add("pro_schedules", pro_url(2023), {"settings": {"proTeams": []}})
    return w.write(folder)


def test_change_log_keeps_returning_versions(spark, workdir):
    a, b = {"x": [1, 2], "y": 1}, {"x": [1, 2], "y": 2}
    a_reordered = '{"y": 1, "x": [2, 1]}'
    folder = _history(workdir, [a, a_reordered, b, a])
    rows = jobs.snapshot_change_log(spark, folder).where("endpoint = 'team'") \
        .orderBy("ts_load").collect()
    assert [(r.request_id, r.change_kind) for r in rows] == [(1, "new"), (3, "changed"),
                                                             (4, "changed")]
    forced = jobs.snapshot_change_log(spark, folder, force=True).where("endpoint = 'team'")
    assert forced.count() == 4


def test_invalid_rows_are_skipped(spark, workdir):
    a, b = {"y": 1}, {"y": 2}
    folder = _history(workdir, [a, '{"y": 2', b, a], statuses={3: 500})
    rows = jobs.snapshot_change_log(spark, folder).where("endpoint = 'team'") \
        .orderBy("ts_load").collect()
    assert [r.request_id for r in rows] == [1, 3]
    diff = {r.request_id: r for r in jobs.snapshot_diff(spark, folder).collect()}
    assert diff[3].previous_request_id == 1 and diff[3].equivalent is False
    assert diff[3].diff_path == "$.y"
