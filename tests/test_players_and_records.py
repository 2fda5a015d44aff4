"""Field inventory, roster moves, ratio stats, swapped schedules, record book and playoff odds against plain Python."""

import copy
import itertools
import json
import math
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from allplay import jobs
from tests.builders import LogWriter, league_url, worked_example_logs
from tests.support import scale_dir


def responses(source, endpoint):
    """Valid responses, copies once: (url, load time, id, body)."""
    found = {}
    for r in pq.read_table(os.path.join(source, f"raw_{endpoint}.parquet")).to_pylist():
        if 200 <= r["status_code"] < 300 and r["res"]:
            try:
                body = json.loads(r["res"], parse_float=Decimal)
            except ValueError:
                continue
            if isinstance(body, dict):
                found[r["request_id"]] = (r["request_url"], r["ts_load"], r["request_id"], body)
    return list(found.values())


def current(source, endpoint):
    """(league, body) of the newest valid response per URL, and its place in time."""
    newest = {}
    for url, *at, body in responses(source, endpoint):
        if url not in newest or at > newest[url][0]:
            newest[url] = (at, body)
    return [(int(re.search(r"/leagues/(\d+)", url)[1]), at, body) for url, (at, body) in newest.items()]


def changed_logs(workdir):
    """The worked example with a player on two teams, an empty team, a skipped week and a second league."""
    logs = worked_example_logs()
    weeks = [json.loads(r["res"]) for r in logs.rows["roster"]]
    raw = {"32": 10, "31": 20, "4": 3.5, "33": 0, "6": 0, "34": 5}
    for body in weeks:
        for team in body["teams"]:
            team["roster"]["entries"][0]["playerPoolEntry"]["player"]["stats"][0]["stats"] = raw
    entry = copy.deepcopy(weeks[0]["teams"][2]["roster"]["entries"][0])
    weeks[1]["teams"][0]["roster"]["entries"].append(entry | {"acquisitionType": "ADD"})
    weeks[1]["teams"][2]["roster"]["entries"] = []
    weeks[2]["teams"][1], weeks[2]["teams"][3]["roster"] = {"id": 2}, weeks[2]["teams"][1]["roster"]
    for week, body in enumerate(weeks, 1):
        logs.add("roster", league_url("roster", 2023, 7, week), body)
        if week != 2:
            logs.add("roster", league_url("roster", 2023, 9, week), json.loads(json.dumps(body).replace('"32": 10', '"32": 12')))
    source = logs.write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    writer = LogWriter()
    writer.rows["live_scoring"] = [logs.rows["roster"][0]] * 3
    writer.write(os.path.join(workdir, "live"))
    os.link(os.path.join(workdir, "live", "raw_live_scoring.parquet"), os.path.join(source, "raw_live_scoring.parquet"))
    return source


@pytest.fixture(params=["made", "given"])
def source(request, workdir):
    return changed_logs(workdir) if request.param == "made" else scale_dir("sf0.01")


def test_field_inventory(spark, source):
    kinds = {dict: "object", list: "array", str: "string", int: "number", Decimal: "number", bool: "boolean", type(None): "null"}

    def walk(path, value):
        yield path, kinds[type(value)]
        for k, v in value.items() if isinstance(value, dict) else []:
            yield from walk(f"{path}." + ("*" if re.fullmatch("[0-9]+", k) else k), v)
        for v in value if isinstance(value, list) else []:
            yield from walk(f"{path}[]", v)

    expected = {}
    for endpoint in ("roster", "team", "matchup_score", "settings", "pro_schedules", "live_scoring"):
        for _, loaded, _, body in responses(source, endpoint):
            for (path, kind), n in Counter(walk("$", body)).items():
                have = expected.setdefault((endpoint, path, kind), [0, 0, loaded, loaded])
                have[:] = have[0] + 1, have[1] + n, min(have[2], loaded), max(have[3], loaded)
    got = {tuple(r)[:3]: [r.responses, r.occurrences, r.first_seen.timestamp(), r.last_seen.timestamp()] for r in jobs.payload_profile(spark, source).collect()}
    assert got == {k: [*v[:2], v[2].timestamp(), v[3].timestamp()] for k, v in expected.items()}


def test_roster_moves(spark, source):
    weeks = defaultdict(dict)
    for league, _, body in current(source, "roster"):
        here = weeks[league, body["seasonId"]].setdefault(body["scoringPeriodId"], {})
        for team in body.get("teams") or []:
            for e in (team.get("roster") or {}).get("entries") or []:
                here.setdefault((team["id"], e["playerPoolEntry"]["player"]["id"]), e.get("acquisitionType"))
    expected = set()
    for (league, season), by_week in weeks.items():
        for before, now in itertools.pairwise(sorted(by_week)):
            moves = {key: "in" for key in by_week[now].keys() - by_week[before].keys()} | {key: "out" for key in by_week[before].keys() - by_week[now].keys()}
            for (team, player), move in moves.items():
                others = [t for (t, p), m in moves.items() if p == player and m != move]
                expected.add((league, season, now, team, player, move, before, min(others, default=None), by_week[now].get((team, player)) if move == "in" else None))
    rows = [tuple(r) for r in jobs.roster_moves(spark, source).collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected


def test_ratio_stats(spark, source):
    latest = {}
    for league, at, body in current(source, "roster"):
        found = {}
        for team in body.get("teams") or []:
            for e in (team.get("roster") or {}).get("entries") or []:
                player = e["playerPoolEntry"]["player"]
                for s in player.get("stats") or []:
                    if (s["statSourceId"], s["statSplitTypeId"], s["seasonId"], s["scoringPeriodId"]) == (0, 1, body["seasonId"], body["scoringPeriodId"]):
                        stats = found.setdefault(player["id"], {})
                        for k, v in (s.get("stats") or {}).items():
                            stats.setdefault(int(k), v)
        for player, stats in found.items():
            key = body["seasonId"], body["scoringPeriodId"], player
            if key not in latest or at > latest[key][0]:
                latest[key] = (at, stats)
    totals = defaultdict(Counter)
    for (season, _, player), (_, stats) in latest.items():
        for k, v in stats.items():
            totals[season, player][k] += v
    expected = {}
    for r in pq.read_table(os.path.join(source, "lookup_stats.parquet")).to_pylist():
        if r["statDerivation"]:
            d = json.loads(r["statDerivation"].replace("'", '"').replace("None", "null"))
            for key, total in totals.items():
                a, b = total[d["numerator"]], total[d["denominator"]]
                if a or b:
                    value = float(d["scale"] * a / b) if b else None
                    expected[(*key, r["id"])] = (r["abbrev"], float(a), float(b), value if value is None or d["floor"] is None else max(value, d["floor"]))
    rows = jobs.derived_stats_by_season(spark, source).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        name, a, b, value = expected[r.season_id, r.player_id, r.stat_id]
        assert (r.stat_abbrev, r.numerator, r.denominator) == (name, a, b)
        assert r.value == value or math.isclose(r.value, value)


def games(source):
    """Decided games of each response's own week: league, season, week, tier, winner, home and away (team, points)."""
    found = []
    for league, _, body in current(source, "matchup_score"):
        for m in body["schedule"]:
            sides = [m.get("home") or {}, m.get("away") or {}]
            if m["matchupPeriodId"] == body["scoringPeriodId"] and (m["winner"] or "").upper() in ("HOME", "AWAY", "TIE") and all(s.get("totalPoints") is not None for s in sides):
                sides = [(s["teamId"], Decimal(s["totalPoints"]).quantize(Decimal("0.01"), ROUND_HALF_UP)) for s in sides]
                found.append((league, body["seasonId"], body["scoringPeriodId"], (m["playoffTierType"] or "").upper(), m["winner"].upper(), *sides))
    return found


def test_swapped_schedules(spark, source):
    opponents, scores = defaultdict(dict), {}
    for league, season, week, tier, _, home, away in games(source):
        if tier == "NONE":
            opponents[league, season, week] |= {home[0]: away[0], away[0]: home[0]}
            scores |= {(league, season, week, t): p for t, p in (home, away)}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (league, season, week), met in opponents.items():
        for a, b in itertools.product(met, met):
            other = b if met[b] == a and a != b else met[b]
            own, against = (scores[league, season, week, t] for t in (a, other))
            for i, add in enumerate((1, own > against, own < against, own == against)):
                expected[league, season, a, b][i] += add
    assert {tuple(r)[:4]: list(r)[4:] for r in jobs.schedule_swap_records(spark, source).collect()} == expected


def test_record_book(spark, source):
    rows, by_team = defaultdict(list), defaultdict(list)
    for league, season, week, _, winner, home, away in games(source):
        for side, (team, own), (other, against) in (("HOME", home, away), ("AWAY", away, home)):
            result = "tie" if winner == "TIE" else "winning" if winner == side else "losing"
            by_team[league, season, team].append((week, result))
            add = lambda name, value: rows[league, name].append((season, week, team, other, value))
            add("highest_score", own), add("lowest_score", own)
            if result == "winning":
                add("lowest_winning_score", own), add("biggest_win", own - against)
            elif result == "losing":
                add("highest_losing_score", own)
    for (league, season, team), results in by_team.items():
        for result, run in itertools.groupby(sorted(results), key=lambda r: r[1]):
            if result != "tie":
                run = list(run)
                rows[league, f"longest_{result}_streak"].append((season, run[-1][0], team, None, Decimal(len(run))))
    expected = set()
    for (league, name), found in rows.items():
        best = (min if name.startswith("lowest") else max)(r[-1] for r in found)
        expected |= {(league, name, *r) for r in found if r[-1] == best}
    assert {tuple(r) for r in jobs.league_record_book(spark, source).collect()} == expected


def test_playoff_odds_equal_all_outcomes(spark, workdir):
    scores = {1: (100, 80), 2: (90, 95), 3: (70, 99)}
    item = lambda i, week, a, b, winner, points=(0, 0): {
        "id": i, "matchupPeriodId": week, "playoffTierType": "none", "winner": winner,
        "home": {"teamId": a, "totalPoints": points[0]}, "away": {"teamId": b, "totalPoints": points[1]}}
    played = [item(1, 1, 1, 2, "HOME", (100, 90)), item(2, 2, 3, 1, "AWAY", (70, 80)), item(3, 3, 2, 3, "AWAY", (95, 99))]
    logs = worked_example_logs()
    logs.add("matchup_score", league_url("matchup_score", 2024, 5, 1), {"seasonId": 2024, "scoringPeriodId": 1, "schedule": [
        *played, item(4, 4, 1, 2, "UNDECIDED"), item(5, 5, 2, 3, "undecided"), {"id": 6, "matchupPeriodId": 5, "winner": "UNDECIDED", "playoffTierType": "NONE", "home": {"teamId": 1}}]})
    logs.add("settings", league_url("settings", 2024, 5, 1), {"seasonId": 2024, "scoringPeriodId": 1, "settings": {"scheduleSettings": {"playoffTeamCount": 1}}})
    source = logs.write(os.path.join(workdir, "logs"), scale_dir("sf0.001"))
    odds = Counter()
    for a, b, c, d in itertools.product(scores[1], scores[2], scores[2], scores[3]):
        wins, total = {1: 2 + (a > b), 2: (b > a) + (c > d), 3: 1 + (d > c)}, {1: 180 + a, 2: 185 + b + c, 3: 169 + d}
        best = max((wins[t], total[t]) for t in wins)
        holders = [t for t in wins if (wins[t], total[t]) == best]
        for t in holders:
            odds[t] += 1 / 16 / len(holders)
    rows = {r.team_id: r for r in jobs.playoff_odds(spark, source).collect()}
    assert {t: (r.league_id, r.season_id, r.wins, float(r.points_for), r.games_left) for t, r in rows.items()} == {
        1: (5, 2024, 2, 180.0, 1), 2: (5, 2024, 0, 185.0, 2), 3: (5, 2024, 1, 169.0, 1)}
    assert all(abs(rows[t].playoff_odds - odds[t]) < 0.02 for t in rows)
