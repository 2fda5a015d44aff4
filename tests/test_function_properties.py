"""Exact ratio rounding and surrogate keys against plain-Python definitions."""

import hashlib
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from allplay.functions.columns import NULL_KEY_TEXT, surrogate_key
from allplay.functions.ratios import round_ratio


def python_round_ratio(n, d):
    """n / d to hundredths, halves away from zero, by integer arithmetic on a Fraction."""
    if d == 0:
        return None
    f = Fraction(n, d)
    scaled = abs(f) * 100
    whole, rest = divmod(scaled.numerator, scaled.denominator)
    cents = whole + (1 if 2 * rest >= scaled.denominator else 0)
    return Decimal(-cents if f < 0 else cents) / 100


def test_round_ratio_matches_fractions(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-400, 400), rng.randint(-60, 60)) for _ in range(2000)]
    pairs += [(1, 8), (3, 8), (29, 200), (-29, 200), (1, 200), (0, 5)]
    df = spark.createDataFrame(pairs, "n int, d int")
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("r")).collect()
    for r in got:
        want = python_round_ratio(r.n, r.d)
        assert (r.r is None and want is None) or r.r == want.quantize(Decimal("0.01")), r


def test_surrogate_keys_match_md5(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, rng.randint(1, 3000)]), rng.choice([None, rng.randint(1, 18)]),
             rng.choice([None, f"{{M-{rng.randint(0, 9)}}}"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "a int, b int, c string")
    got = df.select("a", "b", "c", surrogate_key("a", "b", "c").alias("k")).collect()
    for r in got:
        text = "-".join(NULL_KEY_TEXT if v is None else str(v) for v in (r.a, r.b, r.c))
        assert r.k == hashlib.md5(text.encode("utf-8")).hexdigest()
