"""Generic data-quality checks over any DataFrame.

Each check returns its violations as a DataFrame; the failure count is the
number of violating rows unless a function says otherwise. Checks that count
per value or per group aggregate first (partially, on the map side), so a
table of any size reduces to one row per offending value before anything is
joined or compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.analytics import neighbour_in_order


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once: value, occurrences."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1))


def accepted_values_violations(df: DataFrame, col: str | Column, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``: value, occurrences."""
    c = _c(col)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(c.alias("value"))
            .agg(F.count("*").alias("occurrences")))


def not_accepted_values_violations(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct values on the deny list that occur: value, occurrences."""
    return (df.where(F.col(col).isin(*values)).groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("occurrences")))


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child values with no parent: value, child_rows.

    The child is reduced to one row per value before the anti join, so the
    join moves distinct keys, not child rows.
    """
    values = (child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count("*").alias("child_rows")))
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(parents, "value", "left_anti")


def relationships_where_violations(child: DataFrame, col: str, parent: DataFrame, field: str,
                                   child_filter: Column | None = None,
                                   parent_filter: Column | None = None) -> DataFrame:
    """Child rows (kept whole) passing ``child_filter`` whose non-NULL key has no parent passing ``parent_filter``."""
    kids = child.where(child_filter) if child_filter is not None else child
    parents = parent.where(parent_filter) if parent_filter is not None else parent
    keys = parents.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (kids.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def range_condition(col: str | Column, min_value=None, max_value=None, inclusive: bool = True) -> Column:
    """True when the value is outside the optional bounds; NULL values are never outside."""
    c = _c(col)
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        outside = outside | ((c > max_value) if inclusive else (c >= max_value))
    return c.isNotNull() & outside


def accepted_range_violations(df: DataFrame, col: str, min_value=None, max_value=None,
                              inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the bounds; NULL passes."""
    return df.where(range_condition(col, min_value, max_value, inclusive))


def expression_violations(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL predicate passes."""
    return df.where(~predicate)


def unique_combination_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Column tuples occurring more than once; NULLs group together. Adds ``occurrences``."""
    return df.groupBy(*cols).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)


def at_least_one_violations(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the whole table) without any non-NULL value of ``col``: the group and its rows."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.count(col).alias("_present"), F.count("*").alias("rows")) \
        .where(F.col("_present") == 0).drop("_present")


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """(value, frequency) for each non-NULL value."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("frequency")))


def cardinality_equality_violations(a: DataFrame, col: str, b: DataFrame, field: str,
                                    a_name: str = "a", b_name: str = "b") -> DataFrame:
    """(value, frequency) pairs found on one side only, tagged with the side holding them."""
    fa, fb = value_frequencies(a, col), value_frequencies(b, field)
    return (fa.subtract(fb).select(F.lit(a_name).alias("side"), "value", "frequency")
            .unionByName(fb.subtract(fa).select(F.lit(b_name).alias("side"), "value", "frequency")))


def _counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return (df.groupBy(*by) if by else df.groupBy()).agg(F.count("*").alias(name))


def _full_join_counts(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    ca, cb = _counts(a, by, "rows_a"), _counts(b, by, "rows_b")
    if not by:
        return ca.unionByName(cb, allowMissingColumns=True).agg(
            F.coalesce(F.sum("rows_a"), F.lit(0)).alias("rows_a"), F.coalesce(F.sum("rows_b"), F.lit(0)).alias("rows_b"))
    cond = None
    for k in by:
        eq = ca[k].eqNullSafe(cb[k])
        cond = eq if cond is None else cond & eq
    joined = ca.join(cb, cond, "full")
    return joined.select(*[F.coalesce(ca[k], cb[k]).alias(k) for k in by],
                         F.coalesce(ca["rows_a"], F.lit(0)).cast("bigint").alias("rows_a"),
                         F.coalesce(cb["rows_b"], F.lit(0)).cast("bigint").alias("rows_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts of both sides (per group, matched NULL-safely; a missing group counts 0).

    ``failures`` is the absolute difference, ``passed`` whether it is 0.
    """
    counts = _full_join_counts(a, b, by)
    failures = F.abs(F.col("rows_a") - F.col("rows_b"))
    return counts.select(*by, "rows_a", "rows_b", failures.cast("bigint").alias("failures"),
                         (failures == 0).alias("passed"))


def fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whether ``a`` has fewer rows than ``b`` (per group).

    ``failures`` is 0 when fewer, 1 when equal, else the excess.
    """
    counts = _full_join_counts(a, b, by)
    diff = F.col("rows_a") - F.col("rows_b")
    failures = F.when(diff < 0, 0).when(diff == 0, 1).otherwise(diff)
    return counts.select(*by, "rows_a", "rows_b", failures.cast("bigint").alias("failures"))


def equality_violations(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                        exclude: Sequence[str] = (), precision: int | None = None) -> DataFrame:
    """Two-way set difference tagged ``a_only`` / ``b_only``; numbers optionally rounded."""
    cols = list(columns) if columns else [c for c in a.columns if c not in set(exclude)]

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            t = dict(df.dtypes)[c]
            is_num = t in ("double", "float") or t.startswith("decimal")
            out.append(F.round(c, precision).alias(c) if precision is not None and is_num else F.col(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).select(F.lit("a_only").alias("side"), *cols)
            .unionByName(pb.subtract(pa).select(F.lit("b_only").alias("side"), *cols)))


def exclusive_range_violations(df: DataFrame, lower: str, upper: str, by: Sequence[str],
                               tiebreak: Sequence[str] = (), gaps: str = "allowed",
                               zero_length_allowed: bool = False, bucket: Column | None = None) -> DataFrame:
    """Ranges that are NULL-bounded, inverted or overlapping the next range of their group.

    Ranges are ordered by lower, upper and ``tiebreak``; ``gaps`` is 'allowed',
    'not_allowed' (the next range must start at this upper) or 'required'
    (the next must start after it). Adds ``violation``; a row can violate
    more than once. The next range is found per (group, ``bucket``) with the
    bucket edges stitched separately (by default a bucket is a day of the
    lower bound), so a group with very many ranges is spread over many tasks.
    """
    order = [lower, upper, *tiebreak]
    if bucket is None:
        # The calendar day of the lower bound, read without any time zone.
        bucket = F.datediff(F.to_date(F.col(lower)), F.lit("1970-01-01").cast("date"))
    with_next = neighbour_in_order(df, by, order, bucket, "next", "_n")
    nxt = F.col("_n")[lower]
    lo, hi = F.col(lower), F.col(upper)
    inverted = (lo > hi) if zero_length_allowed else (lo >= hi)
    checks = [("null_bound", lo.isNull() | hi.isNull()), ("inverted", inverted)]
    if gaps == "allowed":
        checks.append(("overlap", nxt < hi))
    elif gaps == "not_allowed":
        checks.append(("overlap", nxt < hi))
        checks.append(("gap", nxt > hi))
    else:
        checks.append(("overlap", nxt <= hi))
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return with_next.withColumn("violation", F.explode(found)).drop("_n")


def not_constant_violations(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value: the group, the value, its rows."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return (grouped.agg(F.count_distinct(col).alias("_distinct"), F.min(col).alias("constant_value"),
                        F.count("*").alias("rows"))
            .where(F.col("_distinct") == 1).drop("_distinct"))


def empty_string_condition(col: str, trim: bool = True) -> Column:
    """True when the text is '' (after trimming spaces by default); NULL passes."""
    c = F.col(col)
    return (F.trim(c) if trim else c) == ""


def not_empty_string_violations(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    return df.where(empty_string_condition(col, trim))


def not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                        by: Sequence[str] = ()) -> DataFrame:
    """Share of non-NULL values (per group) and whether it lies within the inclusive bounds."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(F.count("*").alias("rows"), F.count(col).alias("non_null"))
    prop = F.try_divide(F.col("non_null").cast("double"), F.col("rows").cast("double"))
    return out.select(*by, "rows", "non_null", prop.alias("proportion"),
                      ((prop >= at_least) & (prop <= at_most)).alias("passed"))


def recency(df: DataFrame, col: str, as_of: datetime, unit: str, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Latest value of ``col`` (per group) against ``as_of`` minus ``n`` units.

    ``as_of`` is passed in so results never depend on the clock. ``passed``
    is true when the latest value exists and is at or after the threshold.
    """
    threshold = F.timestamp_add(unit.upper(), F.lit(-n), F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(F.max(col).alias("latest"))
    return out.select(*by, "latest", threshold.alias("threshold"),
                      F.coalesce(F.col("latest") >= threshold, F.lit(False)).alias("passed"))


def sequential_violations(df: DataFrame, col: str, by: Sequence[str] = (), step: int = 1,
                          bucket_width: int = 4096, unit: str | None = None) -> DataFrame:
    """Rows whose value is not the previous value (per group, in value order) plus ``step``.

    The first row of a group passes. NULL values are left out. Adds
    ``previous_value``. Rows with the same value follow each other in the
    order of their other columns, and equal rows are counted first, so the
    result does not depend on how rows arrive. The previous row is found per
    (group, block of ``bucket_width`` values) with block edges stitched
    separately, so one group holding many rows is spread over many tasks.

    For dates and zone-free times, ``unit`` ('hour', 'day', 'month', ...) says
    what ``step`` counts; a block is then one day.
    """
    rows = df.where(F.col(col).isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn("_all", F.lit(0))
    bucket = F.to_date(col) if unit else F.floor(F.col(col).cast("double") / F.lit(float(bucket_width)))
    order = [col, *(name for name in df.columns if name != col and name not in by)]
    out = neighbour_in_order(rows, [*by, "_all"], order, bucket, "prev", "_p")
    # The second of equal rows has the first before it, and so on.
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    previous = F.when(F.col("_copy") == 1, F.col("_p")[col]).otherwise(F.col(col))
    out = out.select(*df.columns, previous.alias("previous_value"))
    value, previous = (F.col(name).cast("timestamp_ntz") if unit else F.col(name) for name in (col, "previous_value"))
    expected = F.timestamp_add(unit.upper(), F.lit(step), previous) if unit else previous + step
    return out.where(previous.isNotNull() & (value != expected))


def reconcile_totals(staged: DataFrame, staged_value: Column, fact: DataFrame, fact_value: Column,
                     tolerance: float = 0.01) -> DataFrame:
    """Compare two money totals; a missing total reads as 0. One row.

    Columns: staged_total, fact_total, difference (fact - staged), passed
    (|difference| <= tolerance). Each side is one aggregate, combined as a
    union of two one-row tables.
    """
    s = staged.agg(F.sum(staged_value).cast("decimal(38,2)").alias("staged_total"))
    f = fact.agg(F.sum(fact_value).cast("decimal(38,2)").alias("fact_total"))
    both = s.unionByName(f, allowMissingColumns=True).agg(
        F.coalesce(F.max("staged_total"), F.lit(0).cast("decimal(38,2)")).alias("staged_total"),
        F.coalesce(F.max("fact_total"), F.lit(0).cast("decimal(38,2)")).alias("fact_total"))
    diff = (F.col("fact_total") - F.col("staged_total")).cast("decimal(38,2)")
    return both.select("staged_total", "fact_total", diff.alias("difference"),
                       (F.abs(diff) <= F.lit(tolerance)).alias("passed"))


def status_of(failures: Column, severity: Column | str, warn_above: Column | int = 0,
              error_above: Column | int = 0) -> Column:
    """'error' for a check of that severity with more than ``error_above`` failures, else 'warn' above ``warn_above``, else 'pass'."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return (F.when((sev == "error") & (failures > error_above), F.lit("error"))
            .when(failures > warn_above, F.lit("warn")).otherwise(F.lit("pass")))


def key_check_failures(df: DataFrame, checks: Sequence[tuple[str, Sequence[str], bool]]) -> DataFrame:
    """Failures of several key checks of one table in a single grouping-sets pass.

    ``checks`` holds (name, columns, nulls_equal). A single-column key with
    ``nulls_equal`` False ignores NULL values (a unique check); otherwise
    NULLs group together (a unique-combination check). Failures are the
    number of distinct values or tuples seen more than once. One scan and
    one shuffle serve every check of the table.
    """
    sets: list[tuple[str, ...]] = []
    for _, cols, _ in checks:
        if tuple(cols) not in sets:
            sets.append(tuple(cols))
    all_cols = list(dict.fromkeys(c for cols in sets for c in cols))

    def gid(cols: Sequence[str]) -> int:
        # grouping_id sets the bit of every column that is not grouped; the first column is the highest bit.
        return sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)

    counts = df.groupingSets([list(c) for c in sets], *all_cols).agg(
        F.count("*").alias("_n"), F.grouping_id().alias("_g"))
    aggs = []
    for name, cols, nulls_equal in checks:
        cond = (F.col("_g") == gid(cols)) & (F.col("_n") > 1)
        if not nulls_equal:
            for c in cols:
                cond = cond & F.col(c).isNotNull()
        aggs.append(F.count_if(cond).alias(name))
    one = counts.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"),
                                           F.col(f"`{name}`").cast("bigint").alias("failures"))
                                  for name, _, _ in checks]))
    return one.select(stacked.alias("s")).select("s.check_name", "s.failures")
