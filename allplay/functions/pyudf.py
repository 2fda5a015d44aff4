"""The few Python helpers that run inside tasks, as vectorised pandas UDFs.

This module registers itself with cloudpickle to be pickled by value, so that
executors need no installed copy of the package: the functions travel with
the task. Keep it self-contained (standard library, pandas, numpy and pyarrow only).
"""

from __future__ import annotations

import hashlib
import json
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sorted_json_text(texts: pd.Series) -> pd.Series:
    """JSON text with object keys sorted, in the standard ``json.dumps`` layout."""
    return texts.map(lambda t: None if t is None else json.dumps(json.loads(t), sort_keys=True))


def _by_value(text: str):
    """A number with a fraction or an exponent; a whole one becomes an int, so that 1.0 equals 1."""
    x = float(text)
    return int(x) if x.is_integer() else x


_encode = json.JSONEncoder(sort_keys=True, separators=(",", ":"), check_circular=False).encode


def parsed(text: str):
    """The value of a JSON text, with whole numbers as ints."""
    return json.loads(text, parse_float=_by_value)


def plain_form(v) -> str:
    """Canonical text of a :func:`parsed` value under plain equality: key order ignored, list order kept,
    numbers compared by value (1 equals 1.0)."""
    return _encode(v)


def equivalence_form(v) -> str:
    """Canonical text under content equivalence.

    Objects need the same keys and equivalent values; arrays compare as
    multisets whose elements use plain equality, so order inside an array that
    sits in an array element still matters. NULL differs from a missing key.
    """
    return _equivalence_form(parsed(json.dumps(v)))


def _equivalence_form(v) -> str:
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k) + ":" + _equivalence_form(v[k]) for k in sorted(v)) + "}"
    if isinstance(v, list):
        return "[" + ",".join(sorted(plain_form(e) for e in v)) + "]"
    return plain_form(v)


def equivalence_fingerprints(texts: pa.Array) -> pa.Array:
    """SHA-256 of the equivalence form of each JSON text (NULL for NULL).

    Equal texts are parsed once, and one at a time is held as a value.
    """
    found: dict = {None: None}
    marks = []
    for t in texts:
        text = t.as_py()
        mark = None if text is None else hashlib.sha256(text.encode("utf-8")).digest()
        if mark not in found:
            found[mark] = hashlib.sha256(_equivalence_form(parsed(text)).encode("utf-8")).hexdigest()
        marks.append(found[mark])
    return pa.array(marks, pa.string())


def plain_difference(a, b, path):
    """A path where two values differ under plain equality (list order counts)."""
    if isinstance(a, dict) and isinstance(b, dict):
        for k in sorted(set(a) | set(b)):
            if k not in a or k not in b:
                return f"{path}.{k}"
            if plain_form(a[k]) != plain_form(b[k]):
                return plain_difference(a[k], b[k], f"{path}.{k}")
        return path
    if isinstance(a, list) and isinstance(b, list) and len(a) == len(b):
        for i, (x, y) in enumerate(zip(a, b)):
            if plain_form(x) != plain_form(y):
                return plain_difference(x, y, f"{path}.{i}")
    return path


def first_difference(a, b):
    """A path where two JSON values differ under content equivalence, or None."""
    return _first_difference(parsed(json.dumps(a)), parsed(json.dumps(b)), "$")


def _first_difference(a, b, path):
    if isinstance(a, dict) and isinstance(b, dict):
        for k in sorted(set(a) | set(b)):
            if k not in a or k not in b:
                return f"{path}.{k}"
            d = _first_difference(a[k], b[k], f"{path}.{k}")
            if d is not None:
                return d
        return None
    if isinstance(a, list) and isinstance(b, list):
        forms = [plain_form(e) for e in a], [plain_form(e) for e in b]
        if sorted(forms[0]) == sorted(forms[1]):
            return None
        if len(a) != len(b):
            return path
        i = next(i for i, (x, y) in enumerate(zip(*forms)) if x != y)
        return plain_difference(a[i], b[i], f"{path}.{i}")
    return None if plain_form(a) == plain_form(b) else path


def difference_paths(prev: pa.Array, cur: pa.Array) -> pa.Array:
    """Per row, a path where the previous and current bodies differ (None if equivalent)."""
    def one(p, c):
        return None if p is None or c is None else _first_difference(parsed(p), parsed(c), "$")
    return pa.array((one(p.as_py(), c.as_py()) for p, c in zip(prev, cur, strict=True)), pa.string())


def best_assignment_value(values, eligible, slot_counts) -> int:
    """Largest total of an assignment of players to lineup slots (integer values).

    ``values[i]`` is player i's value, ``eligible[i]`` the set of slot ids the
    player may fill and ``slot_counts`` maps slot id -> number of places. Each
    player fills at most one place, and a place may stay empty (worth 0). Solved
    exactly as a rectangular assignment problem with the Hungarian method;
    rosters are small (tens of players), so this is cheap.
    """
    places = [s for s, c in sorted(slot_counts.items()) for _ in range(int(c or 0))]
    n_rows = len(places)
    if n_rows == 0:
        return 0
    n_players = len(values)
    n_cols = n_players + n_rows  # one "leave empty" column per place
    forbidden = 10 ** 12
    cost = [[0] * n_cols for _ in range(n_rows)]
    for r, slot in enumerate(places):
        row = cost[r]
        for j in range(n_players):
            row[j] = -int(values[j]) if slot in eligible[j] else forbidden
        for j in range(n_players, n_cols):
            row[j] = 0
    # Hungarian method (rows <= cols), potentials u, v; p[j] = row matched to column j.
    inf = float("inf")
    u = [0] * (n_rows + 1)
    v = [0] * (n_cols + 1)
    p = [0] * (n_cols + 1)
    way = [0] * (n_cols + 1)
    for i in range(1, n_rows + 1):
        p[0] = i
        j0 = 0
        minv = [inf] * (n_cols + 1)
        used = [False] * (n_cols + 1)
        while True:
            used[j0] = True
            i0 = p[j0]
            delta = inf
            j1 = 0
            for j in range(1, n_cols + 1):
                if not used[j]:
                    cur = cost[i0 - 1][j - 1] - u[i0] - v[j]
                    if cur < minv[j]:
                        minv[j] = cur
                        way[j] = j0
                    if minv[j] < delta:
                        delta = minv[j]
                        j1 = j
            for j in range(n_cols + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    total = 0
    for j in range(1, n_cols + 1):
        if p[j] and j <= n_players:
            total += -cost[p[j] - 1][j - 1]
    return total


def optimal_lineup_cents(rosters: pa.Array, counts: pa.Array) -> pa.Array:
    """Per team-week: the best lineup total (cents) under the league's slot counts.

    ``rosters`` holds arrays of (cents, eligible_slots) structs, one per non-IR
    rostered player; ``counts`` maps slot id (text) -> places. Bench (20) and
    injured reserve (21) places are not part of a lineup. One roster at a time is
    held as Python values.
    """
    out = []
    for roster, cnt in zip(rosters, counts, strict=True):
        roster, cnt = roster.as_py(), cnt.as_py()
        slot_counts = {}
        if cnt is not None:
            items = cnt.items() if isinstance(cnt, dict) else cnt
            for k, c in items:
                if c is not None and int(k) not in (20, 21):
                    slot_counts[int(k)] = int(c)
        values, eligible = [], []
        for p in (roster if roster is not None else []):
            values.append(int(p["cents"]))
            slots = p["eligible_slots"]
            eligible.append(set(int(x) for x in (slots if slots is not None else [])))
        out.append(best_assignment_value(values, eligible, slot_counts))
    return pa.array(out, pa.int64())


def json_fields(text: str) -> dict:
    """How often each (path, type) occurs in a JSON text.

    The text itself is ``$``; ``.name`` is a member of an object and ``[]`` an element of an array. Names made of
    digits only are data used as keys and become ``*``.
    """
    found: dict = {}
    left = [("$", json.loads(text, parse_int=float, parse_float=float))]
    while left:
        path, value = left.pop()
        kind = JSON_TYPES[type(value)]
        found[path, kind] = found.get((path, kind), 0) + 1
        if kind == "object":
            left += [(f"{path}.{'*' if k.isascii() and k.isdigit() else k}", v) for k, v in value.items()]
        elif kind == "array":
            path += "[]"
            left += [(path, v) for v in value]
    return found


JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def count_json_fields(batches):
    """Per endpoint, number of copies, path and type: responses, occurrences, first and last load time of a task's rows."""
    total: dict = {}
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("endpoint", "copies", "ts_load", "res"))
        for endpoint, copies, loaded, text in zip(*columns, strict=True):
            for (path, kind), n in json_fields(text).items():
                key = endpoint, copies, path, kind
                responses, times, first, last = total.get(key, (0, 0, loaded, loaded))
                total[key] = responses + 1, times + n, min(first, loaded), max(last, loaded)
    rows = [(*key, *values) for key, values in total.items()]
    names = ["endpoint", "copies", "path", "json_type", "responses", "occurrences", "first_seen", "last_seen"]
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def season_chances(games, places: int, seed: int, draws: int = 20_000) -> list:
    """Per team of one league season: wins, points and games left, and how often it ends among the first ``places``.

    ``games`` have a winner (HOME, AWAY, TIE or UNDECIDED), and a team and its points on both sides.
    """
    rng = np.random.default_rng(seed & 0xFFFFFFFF)
    teams = sorted({g[s]["team"] for g in games for s in ("home", "away")})
    place = {t: i for i, t in enumerate(teams)}
    scores, wins, left = [[] for _ in teams], np.zeros(len(teams), dtype=np.int64), np.zeros(len(teams), dtype=np.int64)
    for g in games:
        for side in ("home", "away"):
            i = place[g[side]["team"]]
            if g["winner"] == "UNDECIDED":
                left[i] += 1
            else:
                scores[i].append(round(100 * g[side]["points"]))
                wins[i] += g["winner"] == side.upper()
    earlier = np.array([sum(s) for s in scores], dtype=np.int64)
    total_wins, total = np.tile(wins, (draws, 1)), np.tile(earlier, (draws, 1))
    for g in games:
        if g["winner"] == "UNDECIDED":
            a, b = place[g["home"]["team"]], place[g["away"]["team"]]
            home, away = (rng.choice(np.array(scores[i] or [0]), draws) for i in (a, b))
            total[:, a] += home
            total[:, b] += away
            total_wins[:, a] += home > away
            total_wins[:, b] += away > home
    order = np.lexsort((rng.random(total.shape), -total, -total_wins), axis=1)
    reached = np.bincount(order[:, : max(0, places)].ravel(), minlength=len(teams)) / draws
    return [{"team_id": t, "wins": int(wins[i]), "points_for": earlier[i] / 100, "games_left": int(left[i]), "playoff_odds": float(reached[i])}
            for i, t in enumerate(teams)]


def playoff_chances(games: pd.Series, places: pd.Series, seeds: pd.Series) -> pd.Series:
    """:func:`season_chances` of each row's league season."""
    return pd.Series([season_chances(*row) for row in zip(games, places, seeds, strict=True)], dtype=object)
