"""Analytic building blocks the marts are composed from.

Each operator takes and returns DataFrames and adds no action. Global values
(the last month of the data, the reporting month) enter plans as scalar
subqueries, which Spark computes once and hands to every task, so no operator
needs a cross join or a round trip through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import hours_between, month_start
from marketlens.functions.numeric import growth


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def latest_snapshot(df: DataFrame, keys: str | Sequence[str], ts: str, attrs: Sequence[str],
                    tiebreak: Sequence[str] = (), first_name: str = "first_seen",
                    last_name: str = "last_seen") -> DataFrame:
    """Type-1 snapshot: per key the attributes of the latest row, plus first and last time.

    The latest row is the one with the greatest ``ts``, ties broken by the
    greatest ``tiebreak`` values. ``max_by`` aggregates partially on the map
    side, so a key with very many rows never gathers them in one task.
    """
    order = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    latest = F.max_by(F.struct(*[F.col(a) for a in attrs]), order).alias("_latest")
    out = df.groupBy(*_cols(keys)).agg(latest, F.min(ts).alias(first_name), F.max(ts).alias(last_name))
    return out.select(*_cols(keys), *[F.col(f"_latest.{a}").alias(a) for a in attrs], first_name, last_name)


def month_range(lo: Column, hi: Column) -> Column:
    """Array of the first days of every month from ``lo`` to ``hi``, both included."""
    return F.sequence(month_start(lo), month_start(hi), F.expr("INTERVAL 1 MONTH"))


def fill_month_gaps(df: DataFrame, month: str, spine: DataFrame, by: Sequence[str] = (),
                    zero: Sequence[str] = ()) -> DataFrame:
    """Complete a monthly series against a spine of (``by``..., ``month``) rows.

    ``spine`` lists every wanted row; ``df`` holds the measured ones. Additive
    measures named in ``zero`` become 0 where nothing was measured; other
    measures stay NULL. Rows of ``df`` outside the spine are dropped.
    """
    keys = [*by, month]
    out = spine.join(df, keys, "left")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in zero else F.col(c)
                               for c in df.columns if c not in keys])


def member_month_spine(members: DataFrame, by: Sequence[str], first: Column, last: Column,
                       month: str = "month_start") -> DataFrame:
    """Rows (member, month) for every month from ``first`` to ``last`` of each member.

    Each member row expands on its own task, so the grid is built without a
    cross join however many members there are.
    """
    return members.select(*by, F.explode(month_range(first, last)).alias(month))


def period_growth(df: DataFrame, measure: str, order: str, by: Sequence[str] = (),
                  name: str | None = None, places: int | None = 4) -> DataFrame:
    """Relative change of ``measure`` against the previous row: this / previous - 1.

    NULL in the first row of a group and after a 0. Without ``by`` the window
    has one partition, which suits monthly series (one row per month).
    """
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(name or f"{measure}_growth_mom", growth(F.col(measure), F.lag(measure).over(w), places))


def rolling_retention(person_months: DataFrame, entity: str, month: str = "month_start",
                      months: int = 3) -> DataFrame:
    """Per month: active entities and those also active in one of the ``months`` before.

    ``person_months`` holds distinct (entity, month) rows. An entity returns
    when its previous active month lies within the look-back; a repeat inside
    the month does not count because rows are distinct per month. Windows are
    partitioned by entity, whose rows are bounded by the number of months.
    """
    w = Window.partitionBy(entity).orderBy(month)
    flagged = person_months.withColumn(
        "_returning", F.lag(month).over(w) >= F.add_months(F.col(month), -months))
    return (flagged.groupBy(month)
            .agg(F.count("*").alias("active_customers"),
                 F.count_if(F.col("_returning")).alias("returning_customers")))


def anchor_month(orders: DataFrame, ts: str = "order_purchase_timestamp", key: str = "order_id",
                 min_orders: int = 100, unique_keys: bool = False) -> DataFrame:
    """Latest month with at least ``min_orders`` distinct keys: zero or one row.

    Columns: month_start, orders_count. With ``unique_keys`` (one row per
    key) rows are counted directly, sparing the distinct aggregation. The
    monthly counts are one row per month, so the final ordering is over a
    handful of rows.
    """
    counter = F.count(key) if unique_keys else F.count_distinct(key)
    monthly = (orders.select(month_start(ts).alias("month_start"), key)
               .groupBy("month_start").agg(counter.alias("orders_count")))
    return monthly.where(F.col("orders_count") >= min_orders).orderBy(F.desc("month_start")).limit(1)


def top_bottom_n(df: DataFrame, by: Sequence[str], measure: str, n: int, tiebreak: str,
                 rank_name: str = "rank", direction_name: str = "direction") -> DataFrame:
    """Both ends of a ranking per group: ``top`` by ``measure`` descending, ``bottom`` ascending.

    Ties go to the lowest ``tiebreak``; a row may appear in both lists. The
    rank filter sits right above the window, so Spark keeps only ``n`` rows
    per group in each task before the shuffle.
    """
    parts = []
    for direction, order in (("top", F.desc(measure)), ("bottom", F.asc(measure))):
        w = Window.partitionBy(*by).orderBy(order, F.asc(tiebreak))
        parts.append(df.withColumn(rank_name, F.row_number().over(w))
                     .where(F.col(rank_name) <= n)
                     .withColumn(direction_name, F.lit(direction)))
    return parts[0].unionByName(parts[1])


def peer_benchmark(df: DataFrame, group: str, measures: Sequence[str], suffix: str = "_peer_mean") -> DataFrame:
    """Put the unweighted mean of each measure over rows of the same group beside each row.

    Means come from a grouped aggregate joined back on the group, so the work
    is a partial aggregation rather than a window holding a whole group in
    one task. A NULL group gets NULL means.
    """
    means = df.groupBy(group).agg(*[F.avg(m).alias(f"{m}{suffix}") for m in measures])
    return df.join(means.where(F.col(group).isNotNull()), group, "left")


def sole_owner_orders(lines: DataFrame, key: str, owner: str) -> DataFrame:
    """Keys whose non-NULL owners are all one and the same (at least one owner)."""
    return (lines.where(F.col(owner).isNotNull()).groupBy(key)
            .agg(F.min(owner).alias("_lo"), F.max(owner).alias("_hi"))
            .where(F.col("_lo") == F.col("_hi")).select(key))


STAGES = {
    "approval_time_hours": ("order_purchase_timestamp", "order_approved_at"),
    "dispatch_time_hours": ("order_approved_at", "order_delivered_carrier_date"),
    "transit_time_hours": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "delay_delivery_hours": ("order_estimated_delivery_date", "order_delivered_customer_date"),
}


def stage_durations(df: DataFrame, stages: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add whole-hour stage durations (cut toward zero, may be negative or NULL)."""
    out = df
    for name, (start, end) in (stages or STAGES).items():
        out = out.withColumn(name, hours_between(start, end))
    return out


def activity_flag(df: DataFrame, entity: str, ts: str, as_of: Column, months: int = 3,
                  name: str = "is_active") -> DataFrame:
    """Per entity: whether its last month is on or after the month of ``as_of`` minus ``months``."""
    last = df.groupBy(entity).agg(F.max(month_start(ts)).alias("_last_month"))
    return last.select(entity, (F.col("_last_month") >= F.add_months(month_start(as_of), -months)).alias(name))


def neighbour_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], bucket: Column,
                       direction: str = "prev", name: str = "_neighbour") -> DataFrame:
    """Add, per group ``by``, the ``order`` values of the previous or next row in ``order``.

    The result equals ``lag``/``lead`` of struct(order) over a window
    partitioned by ``by``, without putting a whole group in one task: rows
    are windowed per (group, ``bucket``), where ``bucket`` must not decrease
    as ``order`` increases (for instance a day or a block of ids), and the
    first (or last) row of each bucket takes its neighbour from the adjacent
    non-empty bucket, found with a window over one row per bucket. ``order``
    must make rows unique within a group for the result to be deterministic.
    NULLs sort first, as in an ascending window.
    """
    key = F.struct(*[F.col(c) for c in order])
    b = df.withColumn("_bucket", bucket).withColumn("_key", key)
    w_in = Window.partitionBy(*by, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    shift = F.lag("_key").over(w_in) if direction == "prev" else F.lead("_key").over(w_in)
    b = b.withColumn("_inner", shift)
    # One row per (group, bucket): its first and last keys, then the adjacent bucket's edge key.
    edges = b.groupBy(*by, "_bucket").agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
    w_b = Window.partitionBy(*by).orderBy(F.col("_bucket").asc_nulls_first())
    if direction == "prev":
        edges = edges.withColumn("_edge", F.lag("_last").over(w_b)).select(*by, "_bucket", "_edge", F.col("_first").alias("_at"))
    else:
        edges = edges.withColumn("_edge", F.lead("_first").over(w_b)).select(*by, "_bucket", "_edge", F.col("_last").alias("_at"))
    cond = [b[c].eqNullSafe(edges[c]) for c in by] + [b["_bucket"].eqNullSafe(edges["_bucket"])]
    joined = b.join(edges, cond, "left").select(b["*"], edges["_edge"], edges["_at"])
    at_edge = F.col("_key") == F.col("_at")
    return joined.withColumn(name, F.when(at_edge, F.col("_edge")).otherwise(F.col("_inner"))) \
        .drop("_bucket", "_key", "_inner", "_edge", "_at")
