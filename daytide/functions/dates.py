"""Day keys, business dates and day ranges.

A *day key* is an integer ``yyyyMMdd``; a *month key* is ``yyyyMM``.  Column
functions here stay inside Spark's built-in expressions so they run in
whole-stage generated code; the plain-Python helpers validate the few day
strings a job receives as parameters.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = re.compile(r"^\d{8}$")
_DASHED = re.compile(r"^\d{4}-\d{2}-\d{2}$")

# Hour of day before which the previous day is not yet complete upstream.
BUSINESS_DAY_CUTOFF_HOUR = 8


# ---------------------------------------------------------------- parameters


def parse_day(value: str | int | dt.date) -> dt.date:
    """Parse ``yyyyMMdd`` or ``yyyy-MM-dd`` (an int key or a date also pass).

    Anything else, or a day that is not on the calendar, raises ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if _COMPACT.match(text):
        fmt = "%Y%m%d"
    elif _DASHED.match(text):
        fmt = "%Y-%m-%d"
    else:
        raise ValueError(f"not a day (yyyyMMdd or yyyy-MM-dd): {value!r}")
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {value!r}") from exc


def day_key(value: str | int | dt.date) -> int:
    """The integer ``yyyyMMdd`` key of a day given in any accepted form."""
    d = parse_day(value)
    return d.year * 10000 + d.month * 100 + d.day


def key_date(key: int) -> dt.date:
    """The date of an integer day key."""
    return parse_day(str(int(key)))


def business_day(now: dt.datetime) -> dt.date:
    """Latest day that can be loaded at ``now``: two days back before the
    cutoff hour, otherwise one day back."""
    back = 2 if now.hour < BUSINESS_DAY_CUTOFF_HOUR else 1
    return now.date() - dt.timedelta(days=back)


def last_days(base: str | int | dt.date, n: int) -> list[int]:
    """The ``n`` day keys ending at ``base``, newest first."""
    d = parse_day(base)
    return [day_key(d - dt.timedelta(days=i)) for i in range(n)]


def day_range(start: str | int | dt.date, end: str | int | dt.date | None) -> list[int]:
    """Day keys from ``start`` to ``end``, both included; no end means one day."""
    lo = parse_day(start)
    hi = parse_day(end) if end not in (None, "") else lo
    if hi < lo:
        raise ValueError(f"range ends before it starts: {start!r}..{end!r}")
    return [day_key(lo + dt.timedelta(days=i)) for i in range((hi - lo).days + 1)]


# ------------------------------------------------------------------ columns


def date_to_key(d: Column) -> Column:
    """``yyyyMMdd`` as int from a date column (null stays null)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_to_month_key(d: Column) -> Column:
    """``yyyyMM`` as int from a date column."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def key_to_date(key: Column) -> Column:
    """Date of an integer day key; keys that are not calendar days give null."""
    return F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")


def parse_day_column(text: Column) -> Column:
    """Date from ``yyyyMMdd`` or ``yyyy-MM-dd`` text after trimming; anything
    else, or a day not on the calendar, gives null."""
    t = F.trim(text)
    return (
        F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    )


def business_day_column(ts: Column) -> Column:
    """Business date of each instant: the date minus two days before the
    cutoff hour, otherwise minus one."""
    back = F.when(F.hour(ts) < BUSINESS_DAY_CUTOFF_HOUR, F.lit(2)).otherwise(F.lit(1))
    return F.date_sub(F.to_date(ts), back)


def midnight(ts: Column) -> Column:
    """Truncate a timestamp to 00:00 of its own date, keeping its type.

    ``date_trunc`` would return a zoned timestamp; going through the date and
    casting back keeps zone-less values zone-less and never shifts them.
    """
    return F.to_date(ts).cast("timestamp_ntz")
