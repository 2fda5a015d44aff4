"""Self-service filters, totals, pivots and filter domains."""

from decimal import Decimal

from allplay.operators.explore import (
    filter_domains, filter_ranges, filter_values, self_service_pivot, self_service_totals,
)


def frame(spark):
    return spark.createDataFrame([
        (1, 2023, "A", Decimal("1.50"), 1),
        (2, 2023, "a ", Decimal("2.00"), 0),
        (3, 2023, None, None, 1),
        (4, 2024, "A", None, 1),
        (5, None, "B", Decimal("4.00"), 0),
    ], "week int, season int, team string, points decimal(18,2), starter int")


def test_range_then_empty_selection(spark):
    df = filter_values(filter_ranges(frame(spark), {"week": [(1, 3)]}), {"team": []})
    assert sorted(r.week for r in df.collect()) == [1, 2, 3]
    df = filter_ranges(frame(spark), {"week": [(1, 1), (4, 5)]})
    assert sorted(r.week for r in df.collect()) == [1, 4, 5]
    assert filter_values(frame(spark), {"team": "A"}).count() == 2


def test_totals_drop_null_keys_and_zero_fill(spark):
    rows = {(r.season, r.team): r.points for r in
            self_service_totals(frame(spark), ["season", "team"], ["points"]).collect()}
    assert rows == {(2023, "A"): Decimal("1.50"), (2023, "a "): Decimal("2.00"),
                    (2024, "A"): Decimal("0.00")}


def test_pivot_headers(spark):
    piv = self_service_pivot(frame(spark), ["season"], ["starter"], ["points"], levels=[(0,), (1,)])
    assert piv.columns == ["season", "points / 0", "points / 1"]
    got = {r.season: (r["points / 0"], r["points / 1"]) for r in piv.collect()}
    assert got[2023] == (Decimal("2.00"), Decimal("1.50"))


def test_domains(spark):
    d = {(r.column_name, r.kind, r.text_value): r.num_value
         for r in filter_domains(frame(spark)).collect()}
    assert ("team", "value", "A") in d and ("team", "value", "a ") in d
    assert d[("points", "mid", None)] == 2.75
    assert d[("week", "min", None)] == 1 and d[("week", "max", None)] == 5
    assert ("week", "mid", None) not in d
