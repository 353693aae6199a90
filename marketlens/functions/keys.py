"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL key part, so a NULL never vanishes from the
# hashed text; the value keeps keys equal to those of warehouses that follow
# the same keying convention.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column, null_token: str | None = NULL_KEY_PART) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by '-'.

    A NULL part becomes ``null_token`` (``''`` or ``None`` for an empty part)
    before joining, because ``concat_ws`` would otherwise skip it and shift
    the remaining parts. The separator is not escaped: ('a-b', 'c') and
    ('a', 'b-c') give the same key, as in the convention the keys follow.
    """
    token = F.lit(null_token if null_token is not None else "")
    parts = [F.coalesce(_col(c).cast("string"), token) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
