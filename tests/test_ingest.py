"""Landing, quarantine reasons, sampling and manifests on invented logs."""

import os

from allplay import jobs
from allplay.sources.landing import append_landed
from allplay.sources.raw_logs import read_raw_logs
from tests.builders import LogWriter, league_url, pro_url


def small_logs(folder):
    # made-up responses: a good body, a truncated body, an error without body, a duplicate copy
    w = LogWriter()
    u1 = league_url("team", 2023, 7, 1)
    w.add("team", u1, {"seasonId": 2023, "scoringPeriodId": 1,
                       "status": {"previousSeasons": [2021, 2022]}, "teams": []})
    w.add("team", u1, '{"seasonId": 2023, "teams": [')
    w.add("team", league_url("team", 2023, 7, 2), None, status=504)
    rid = w.add("settings", league_url("settings", 2023, 7, 1),
                {"seasonId": 2023, "status": {"finalScoringPeriod": 2}})
    row = dict(w.rows["settings"][-1])
    w.rows["settings"].append(row)
    w.add("roster", league_url("roster", 2023, 7, 1), {"seasonId": 2023, "teams": []})
    w.add("matchup_score", league_url("matchup_score", 2023, 7, 1), {"schedule": []})
    w.add("pro_schedules", pro_url(2023), {"settings": {"proTeams": []}})
    del rid
    return w.write(folder)


def test_landed_and_bad(spark, workdir):
    folder = small_logs(workdir)
    landed = jobs.landed_responses(spark, folder)
    assert landed.count() == 7
    bad = {r.request_id: r.reason for r in jobs.bad_responses(spark, folder).collect()}
    assert bad == {2: "invalid_json", 3: "http_status"}


def test_landing_replay_adds_nothing(spark, workdir):
    folder = small_logs(os.path.join(workdir, "logs"))
    target = os.path.join(workdir, "landed")
    logs = read_raw_logs(spark, folder)
    assert append_landed(spark, logs, target, tag="first").count() == 7
    assert append_landed(spark, logs, target, tag="second").count() == 0
    assert spark.read.parquet(target).count() == 7


def test_manifest_and_modes(spark, workdir):
    folder = small_logs(workdir)
    m = jobs.full_load_manifest(spark, folder)
    by_season = {}
    for r in m.collect():
        by_season.setdefault(r.season_id, []).append(r)
    assert sorted(by_season) == [2021, 2022, 2023]
    assert len(by_season[2023]) == 2 * 4 + 1
    assert len(by_season[2021]) == 17 * 4 + 1
    mode = jobs.load_mode(spark, folder).first()
    assert mode.load_mode == "incremental" and mode.missing_endpoints == []
    inc = jobs.incremental_manifest(spark, folder)
    assert inc.count() == 8 and {r.season_id for r in inc.collect()} == {2023}


def test_dev_sample(spark, workdir):
    folder = small_logs(workdir)
    s = jobs.dev_sample(spark, folder, n=1).collect()
    assert sorted((r.endpoint, r.request_id) for r in s) == sorted(
        [("team", 1), ("settings", 4), ("roster", 5), ("matchup_score", 6),
         ("pro_schedules", 7)])
    assert jobs.dev_sample(spark, folder, n=None).count() == 7
