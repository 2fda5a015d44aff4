"""Column expressions shared by every layer.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a surrogate key; the value is fixed
# so that keys agree with warehouses built by the common dbt_utils macro.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"

# Lineup slot ids with a special meaning: 20 is the bench, 21 injured reserve.
BENCH_SLOT = 20
IR_SLOT = 21
NON_STARTER_SLOTS = (BENCH_SLOT, IR_SLOT)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_int(url, pattern: str, dtype: str) -> Column:
    """First capture group of ``pattern`` in ``url`` cast to ``dtype``; NULL if absent."""
    raw = F.regexp_extract(_col(url), pattern, 1)
    return F.when(raw == "", F.lit(None)).otherwise(raw).cast(dtype)


def url_league_id(url="request_url") -> Column:
    return url_int(url, r"/leagues/([0-9]+)", "bigint")


def url_season_id(url="request_url") -> Column:
    return url_int(url, r"/seasons/([0-9]+)", "int")


def url_scoring_period_id(url="request_url") -> Column:
    return url_int(url, r"[?&]scoringPeriodId=([0-9]+)", "int")


def is_json_object(res="res") -> Column:
    """True when the text parses as a JSON object.

    The text is parsed as a value within an array, so that anything after the
    object (more text, another brace) makes the whole malformed. Single quotes
    and repeated keys are malformed too.
    """
    text = _col(res)
    wrapped = F.try_parse_json(F.concat(F.lit('[{"body":'), text, F.lit("}]")))
    return F.coalesce(text.rlike(r"^\s*\{") & wrapped.isNotNull(), F.lit(False))


def is_valid_response(status="status_code", res="res") -> Column:
    """A 2xx response whose body is a JSON object."""
    return _col(status).between(200, 299) & _col(res).isNotNull() & is_json_object(res)


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-' (NULL as a fixed text)."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def round2(c) -> Column:
    """Round half away from zero to 2 places and store as decimal(18,2)."""
    return F.round(_col(c), 2).cast("decimal(18,2)")


def is_starter(slot="lineup_slot_id") -> Column:
    """1 unless the slot is the bench or injured reserve (unknown slots count as starters)."""
    return F.when(_col(slot).isin(*NON_STARTER_SLOTS), F.lit(0)).otherwise(F.lit(1))


def full_name(first, last) -> Column:
    """First and last name joined by a space; NULL when either is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def safe_ratio(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
