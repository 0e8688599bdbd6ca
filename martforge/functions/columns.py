"""Reusable column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never call Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a NULL part is written as inside a surrogate key.
NULL_KEY_TOKEN = "_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(cents: Column | str, precision: int = 16, scale: int = 2) -> Column:
    """Integer cents as exact dollars, ``decimal(16,2)`` by default; NULL stays NULL.

    The division runs on decimals, so no value passes through a double.
    """
    return (_col(cents).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},{scale})")


def surrogate_key(*cols: Column | str, null_token: str = NULL_KEY_TOKEN) -> Column:
    """Lower-case hex MD5 of the values cast to text and joined by ``-``.

    A NULL part is replaced by ``null_token`` first, because ``concat_ws``
    would otherwise skip it and shift the other parts. Dates print as
    ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def normalize(text: Column | str, case: str = "lower") -> Column:
    """Trim surrounding blanks, then lower- or upper-case."""
    trimmed = F.trim(_col(text))
    return F.lower(trimmed) if case == "lower" else F.upper(trimmed)


def full_name(first: Column | str, last: Column | str) -> Column:
    """Trimmed first and last name joined by one space; NULL if either is NULL."""
    return F.concat(F.trim(_col(first)), F.lit(" "), F.trim(_col(last)))


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp, truncated and never rounded."""
    return _col(ts).cast("date")


def shift_days(day: Column | str, days: int) -> Column:
    """A date moved by whole days (negative moves back)."""
    return F.date_add(_col(day), days)


def flag(cond: Column, null_as: bool | None = False) -> Column:
    """A boolean flag; NULL becomes ``null_as`` unless that is None."""
    return cond if null_as is None else F.coalesce(cond, F.lit(null_as))


def bucket(rules: list[tuple[Column, object]], default: object) -> Column:
    """Searched CASE: the first rule whose condition holds gives the value."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: int = 4) -> Column:
    """``numerator / denominator`` of two counts, rounded half up to ``scale``
    places when the denominator is positive, else 0.0. A decimal quotient would
    be rounded twice, so the last place is found with whole numbers."""
    n = _col(numerator).cast("decimal(19,0)")
    d = _col(denominator).cast("decimal(19,0)")
    steps = F.call_function("div", 2 * n * F.lit(10**scale) + d, 2 * d)
    return F.when(_col(denominator) > 0, steps / F.lit(float(10**scale))).otherwise(F.lit(0.0))


def differs(a: Column | str, b: Column | str, tolerance: str = "0.01") -> Column:
    """True when ``|a - b|`` is strictly above the tolerance, compared exactly."""
    return F.abs(_col(a) - _col(b)) > F.lit(tolerance).cast("decimal(10,4)")


def month_start(text: Column | str) -> Column:
    """First day of the month for text ``YYYY-M`` or ``YYYY-MM`` with a month
    from 1 to 12; anything else, including blanks around it, gives NULL."""
    t = _col(text)
    pattern = r"^([0-9]{4})-([0-9]{1,2})\z"  # $ would allow a line end
    year = F.regexp_extract(t, pattern, 1).try_cast("int")
    month = F.regexp_extract(t, pattern, 2).try_cast("int")
    ok = t.rlike(pattern) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def ntz(moment) -> Column:
    """A zone-free timestamp literal from a Python datetime (or date).

    ``F.lit(datetime)`` makes a zone-aware timestamp converted through the
    local time zone; comparing it with a ``timestamp_ntz`` column would shift
    by the zone offset anywhere but UTC. Casting its text keeps it exact.
    """
    text = moment.isoformat(sep=" ") if hasattr(moment, "hour") else moment.isoformat()
    return F.lit(text).cast("timestamp_ntz")
