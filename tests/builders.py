"""Builders of small raw response logs for tests.

All bodies, ids and names produced here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

HOST = "https://example.invalid"
VIEWS = {"team": "mTeam", "roster": "mRoster", "matchup_score": "mMatchupScore",
         "settings": "mSettings"}
LOG_SCHEMA = pa.schema([
    ("request_id", pa.int64()), ("ts_load", pa.timestamp("us", tz="UTC")),
    ("request_url", pa.string()), ("status_code", pa.int32()), ("res", pa.string()),
])


def league_url(endpoint, season, league, week):
    return (f"{HOST}/seasons/{season}/segments/0/leagues/{league}"
            f"?scoringPeriodId={week}&view={VIEWS[endpoint]}")


def pro_url(season):
    return f"{HOST}/seasons/{season}?view=proTeamSchedules_wl"


class LogWriter:
    """Collects rows per endpoint and writes ``raw_<endpoint>.parquet`` files."""

    def __init__(self):
        self.rows = {ep: [] for ep in ("roster", "team", "matchup_score", "settings",
                                       "pro_schedules")}
        self.next_id = 1
        self.clock = dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc)

    def add(self, endpoint, url, body, status=200, ts=None, request_id=None):
        if request_id is None:
            request_id = self.next_id
            self.next_id += 1
        if ts is None:
            self.clock += dt.timedelta(seconds=5)
            ts = self.clock
        res = body if (body is None or isinstance(body, str)) else json.dumps(body, sort_keys=True)
        self.rows[endpoint].append(dict(request_id=request_id, ts_load=ts, request_url=url,
                                        status_code=status, res=res))
        return request_id

    def write(self, folder, lookups_from=None):
        os.makedirs(folder, exist_ok=True)
        for ep, rows in self.rows.items():
            table = pa.Table.from_pylist(rows, schema=LOG_SCHEMA)
            pq.write_table(table, os.path.join(folder, f"raw_{ep}.parquet"))
        if lookups_from:
            for name in ("slots", "stats", "pro_teams", "positions"):
                src = os.path.join(lookups_from, f"lookup_{name}.parquet")
                shutil.copyfile(src, os.path.join(folder, f"lookup_{name}.parquet"))
        return folder


# The worked example: four teams, three regular-season weeks (home, away, scores, winner).
WORKED_GAMES = [
    (1, 1, 2, 100, 90, "HOME"), (1, 3, 4, 80, 70, "HOME"),
    (2, 1, 3, 60, 95, "AWAY"), (2, 2, 4, 85, 85, "TIE"),
    (3, 1, 4, 75, 70, "HOME"), (3, 2, 3, 110, 120, "AWAY"),
]


def worked_example_logs(league=7, season=2023) -> LogWriter:
    """One owner and one starter per team; the starter scores all the team's points."""
    w = LogWriter()
    owners = {t: "{OWNER-%d}" % t for t in range(1, 5)}
    members = [{"id": owners[t], "firstName": f"First{t}", "lastName": f"Last{t}",
                "displayName": f"user{t}"} for t in range(1, 5)]
    schedule = [{"id": i + 1, "matchupPeriodId": wk, "winner": win, "playoffTierType": "NONE",
                 "home": {"teamId": h, "totalPoints": hp}, "away": {"teamId": a, "totalPoints": ap}}
                for i, (wk, h, a, hp, ap, win) in enumerate(WORKED_GAMES)]
    points = {}
    for wk, h, a, hp, ap, _ in WORKED_GAMES:
        points[(wk, h)] = hp
        points[(wk, a)] = ap
    for wk in (1, 2, 3):
        teams = [{"id": t, "name": f"Team {t}", "abbrev": f"T{t}", "primaryOwner": owners[t],
                  "record": {"overall": {"wins": 0, "losses": 0, "ties": 0,
                                         "pointsFor": 0, "pointsAgainst": 0}},
                  "transactionCounter": {"acquisitions": 0, "drops": 0, "trades": 0,
                                         "misc": 0, "moveToIR": 0, "paid": 0}}
                 for t in range(1, 5)]
        w.add("team", league_url("team", season, league, wk),
              {"seasonId": season, "scoringPeriodId": wk, "members": members, "teams": teams,
               "status": {"previousSeasons": []}})
        w.add("matchup_score", league_url("matchup_score", season, league, wk),
              {"seasonId": season, "scoringPeriodId": wk, "schedule": schedule})
        roster_teams = []
        for t in range(1, 5):
            stats = [{"seasonId": season, "scoringPeriodId": wk, "statSourceId": 0,
                      "statSplitTypeId": 1, "externalId": str(season * 100000 + wk * 100 + t),
                      "appliedTotal": points[(wk, t)],
                      "appliedStats": {"3": points[(wk, t)]}}]
            entry = {"lineupSlotId": 0, "acquisitionType": "DRAFT",
                     "playerPoolEntry": {"player": {"id": 100 + t, "fullName": f"Player {t}",
                                                    "proTeamId": t, "eligibleSlots": [0, 20],
                                                    "stats": stats}}}
            roster_teams.append({"id": t, "roster": {"entries": [entry]}})
        w.add("roster", league_url("roster", season, league, wk),
              {"seasonId": season, "scoringPeriodId": wk, "teams": roster_teams})
        w.add("settings", league_url("settings", season, league, wk),
              {"seasonId": season, "scoringPeriodId": wk,
               "status": {"firstScoringPeriod": 1, "finalScoringPeriod": 3},
               "settings": {"name": "Worked", "size": 4,
                            "rosterSettings": {"lineupSlotCounts": {"0": 1, "20": 1}},
                            "scoringSettings": {"scoringItems": [{"statId": 3, "points": 1}]}}})
    w.add("pro_schedules", pro_url(season), {"settings": {"proTeams": []}})
    return w
