"""Exact ratios and rounding.

Ratios are taken in decimal arithmetic and rounded half away from zero before
the final cast to double, so a value such as 41 / 40 rounds to 1.03 at two
places whatever the binary form of the quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dec(c: Column, scale: int) -> Column:
    # 24 integer-plus-fraction digits leave Spark 14 fractional digits for a
    # quotient of two such values, far more than any rounding here needs.
    return c.cast(f"decimal(24,{scale})")


def _round(c: Column, places: int | None) -> Column:
    return (F.round(c, places) if places is not None else c).cast("double")


def exact_ratio(num: Column, den: Column, places: int | None = None, scale: int = 2) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return _round(F.try_divide(_dec(num, scale), _dec(den, scale)), places)


def growth(cur: Column, prev: Column, places: int | None = 4, scale: int = 2) -> Column:
    """``cur / prev - 1``; NULL when ``prev`` is 0 or NULL."""
    return _round(F.try_divide(_dec(cur, scale), _dec(prev, scale)) - 1, places)


def exact_mean(c: Column, places: int | None = None, scale: int = 0) -> Column:
    """Aggregate mean of non-NULL values, exact before rounding; NULL when empty."""
    return _round(F.try_divide(_dec(F.sum(c), scale), _dec(F.count(c), 0)), places)


def to_money(c: Column) -> Column:
    """Money totals are reported as decimal(38,2)."""
    return c.cast("decimal(38,2)")
