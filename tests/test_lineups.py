"""The optimal-lineup solver against exhaustive search on small random rosters."""

import itertools
import random

from allplay.functions.pyudf import best_assignment_value


def brute_force(values, eligible, counts):
    places = [s for s, c in sorted(counts.items()) for _ in range(c)]
    best = 0
    n = len(values)
    # each place gets a distinct player or stays empty (None)
    for choice in itertools.product([None] + list(range(n)), repeat=len(places)):
        used = [c for c in choice if c is not None]
        if len(used) != len(set(used)):
            continue
        if any(c is not None and places[i] not in eligible[c] for i, c in enumerate(choice)):
            continue
        best = max(best, sum(values[c] for c in used))
    return best


def test_matches_brute_force():
    rng = random.Random(7)
    for _ in range(150):
        n = rng.randint(0, 6)
        slots = [0, 2, 4, 23]
        counts = {s: rng.randint(0, 2) for s in slots}
        counts = {s: c for s, c in counts.items() if c}
        if sum(counts.values()) > 4:
            continue
        values = [rng.randint(-500, 3000) for _ in range(n)]
        eligible = [set(rng.sample(slots, rng.randint(0, 3))) for _ in range(n)]
        assert best_assignment_value(values, eligible, counts) == brute_force(values, eligible,
                                                                               counts)


def test_empty_and_negative():
    assert best_assignment_value([], [], {0: 1}) == 0
    assert best_assignment_value([-100], [{0}], {0: 1}) == 0
    assert best_assignment_value([5, 7], [{0}, {0}], {0: 1}) == 7
