"""Delivery times to promise to new orders, learned from past deliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import hours_between

PLACES = ("buyer_state", "seller_state")


def order_routes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each order once per state that it is sent from, with the buyer's state; unknown states are empty."""
    senders = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    buyers = customers.select("customer_id", F.col("customer_state").alias("buyer_state"))
    return orders.join(buyers, "customer_id", "left").join(senders, "order_id", "left").fillna("", list(PLACES))


def delivery_hours(routes: DataFrame, share: float, least: int) -> DataFrame:
    """Hours within which ``share`` of the deliveries arrive: per route, per buyer state and over all.

    Deliveries are first counted per route and hour. These counts add up, so
    one pass over them gives all three levels. A null state stands for all of
    them. Groups with fewer than ``least`` deliveries are left out, except the
    one of all.
    """
    counts = routes.groupBy(*PLACES, F.greatest("hours", F.lit(0)).alias("hours")).agg(F.count("*").alias("n"))
    groups = counts.rollup(*PLACES).agg(F.grouping_id().alias("level"), F.sum("n").alias("n"),
                                        F.ceil(F.percentile("hours", F.lit(share), F.col("n"))).alias("within"))
    return groups.where((F.col("n") >= least) | (F.col("level") == 3)).select(*PLACES, "level", "within")


def delivery_promise(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, cut: datetime, share: float = 0.9,
                     settled_days: int = 90, least: int = 500, untried_days: int = 30) -> DataFrame:
    """``promised_at`` for every order purchased at or after ``cut``, such that about ``share`` of them arrive in time.

    Times are learned from deliveries before the cut alone, and only of orders
    that were purchased ``settled_days`` before it or earlier: of later ones
    the slow deliveries are still open, which would make the rest look fast.
    An order gets the time of its route, or of its buyer's state where the
    route has fewer than ``least`` deliveries, or else of all orders; sent
    from several states, the longest of them. Without any past delivery the
    promise is ``untried_days``.
    """
    routes = order_routes(orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"), items, customers, sellers)
    past = routes.where((F.col("order_purchase_timestamp") < F.lit(cut - timedelta(days=settled_days))) & (F.col("order_delivered_customer_date") < F.lit(cut)))
    times = delivery_hours(past.withColumn("hours", hours_between("order_purchase_timestamp", "order_delivered_customer_date")), share, least)
    new = routes.where(F.col("order_purchase_timestamp") >= F.lit(cut)).select("order_id", "order_purchase_timestamp", *PLACES)
    for level, places in enumerate((PLACES, PLACES[:1])):
        known = times.where(F.col("level") == level).select(*places, F.col("within").alias(f"within_{level}"))
        new = new.join(known, list(places), "left")
    overall = times.where(F.col("level") == 3).select("within").scalar()
    hours = F.coalesce("within_0", "within_1", overall, F.lit(24 * untried_days)) + 1  # a whole hour has begun
    return (new.groupBy("order_id", "order_purchase_timestamp").agg(F.max(hours).alias("hours"))
            .select("order_id", (F.col("order_purchase_timestamp") + F.make_dt_interval(hours=F.col("hours").cast("int"))).alias("promised_at")))
