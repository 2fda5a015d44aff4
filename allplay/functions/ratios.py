"""Exact rounding of ratios of integers.

Percentages such as (W + 0.5 T) / (W + L + T) are ratios of integers. Rounding
them through doubles can land on the wrong side of a half; these helpers round
in integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num, den, places: int = 2) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as a decimal.

    ``num`` and ``den`` are integer columns; NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    an, ad = F.abs(n), F.abs(d)
    q = F.floor((an * (2 * scale) + ad) / (ad * 2)).cast("decimal(38,0)")
    val = (sign * q).cast(f"decimal(38,{places})") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, val.cast(f"decimal(38,{places})"))
