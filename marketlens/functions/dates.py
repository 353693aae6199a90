"""Date and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, cut toward zero.

    Negative when the end precedes the start, NULL when either is NULL. Both
    are taken as clock readings without a zone, so clock changes don't count.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    passed = e.cast("timestamp_ntz") - s.cast("timestamp_ntz")
    return F.extract(F.lit("DAY"), passed).cast("bigint") * 24 + F.extract(F.lit("HOUR"), passed)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, cut toward zero; like ``hours_between`` without a time zone."""
    passed = (F.col(end) if isinstance(end, str) else end).cast("timestamp_ntz") - (F.col(start) if isinstance(start, str) else start).cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), passed).cast("bigint")
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")
