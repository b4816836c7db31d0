"""Column expressions shared by the pipelines.

All are built-in Spark expressions; none needs a Python worker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def moment(value: dt.date) -> Column:
    """A UTC wall-clock time as a literal.

    Cast from text, since a Python datetime would become a zoned literal that
    shifts with the time zone of the process that builds the plan.
    """
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a UTC wall-clock timestamp."""
    return F.to_date(col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(F.to_date(col(ts)), "week")


def hour_start(ts: str | Column) -> Column:
    """The timestamp floored to the hour, keeping the wall-clock type."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


PERIODS = {"day": utc_day, "week": week_start, "month": month_start}


def period_start(ts: str | Column, period: str) -> Column:
    return PERIODS[period](ts)


def coins(raw: str | Column, scale: float) -> Column:
    """Raw integer amount (or an exact sum of them) in coins, divided once."""
    return col(raw).cast("double") / F.lit(scale)


def div0(a: Column, b: Column) -> Column:
    """``a / b``, or 0 when ``b`` is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds; 0 when none do."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0))


def short_id(c: str | Column) -> Column:
    """First 4 characters, '...', last 4 characters."""
    c = col(c)
    return F.concat(F.substring(c, 1, 4), F.lit("..."), F.substring(c, -4, 4))


def first_element(arr: str | Column) -> Column:
    """Element 0 of an array, NULL when the array is empty or NULL."""
    return F.get(col(arr), 0)


def dotted_platform(name: str | Column, default: str = "independent developer") -> Column:
    """Second-to-last dot-separated segment of an account name; ``default`` when empty."""
    seg = F.split_part(col(name), F.lit("."), F.lit(-2))
    return F.when(seg == "", F.lit(default)).otherwise(seg)


def ends_with_any(c: Column, suffixes: Iterable[str]) -> Column:
    out = F.lit(False)
    for s in suffixes:
        out = out | c.endswith(s)
    return out


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    out = F.lit(False)
    for p in prefixes:
        out = out | c.startswith(p)
    return out


def literal_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """The value ``mapping`` gives ``key``; NULL for other keys or an empty mapping."""
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(key == F.lit(k), F.lit(v)).otherwise(out)
    return out
