"""Reporting marts over the core tables.

"Month" is always the first day of the purchase month. GMV is the sum of line
prices, freight excluded, whatever the order status. Money stays decimal
until the end so sums do not depend on partition order; ratios are exact
decimals rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.keys import surrogate_key
from marketlens.functions.numeric import exact_mean, exact_ratio, to_money
from marketlens.operators.analytics import (
    member_month_spine, month_range, peer_benchmark, period_growth, rolling_retention, top_bottom_n,
)
from marketlens.operators.analytics import anchor_month as _anchor_month
from marketlens.plans.core import STAGE_COLUMNS

TS = "order_purchase_timestamp"
UNCATEGORIZED = "Uncategorized"


def reporting_month(fct_orders: DataFrame, min_orders: int = 100) -> DataFrame:
    """The latest purchase month with at least ``min_orders`` orders that have lines (0 or 1 row)."""
    # The order fact holds one row per order with a non-NULL id.
    return _anchor_month(fct_orders, TS, "order_id", min_orders, unique_keys=True)


def reporting_month_value(fct_orders: DataFrame, min_orders: int = 100) -> Column:
    """The reporting month as a scalar (NULL when no month qualifies)."""
    return reporting_month(fct_orders, min_orders).select("month_start").scalar()


def last_purchase_month(fct_orders: DataFrame) -> Column:
    return fct_orders.select(F.max(month_start(TS))).scalar()


def month_spine(fct_orders: DataFrame, months: Column | None = None) -> DataFrame:
    """Every calendar month from the first to the last purchase month, or those in the array ``months``, one row each."""
    bounds = fct_orders.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi"))
    if months is not None:
        return bounds.select(F.explode(months).alias("month_start"))
    return bounds.select(F.explode(month_range(F.col("lo"), F.col("hi"))).alias("month_start"))


def mart_executive_summary(fct_orders: DataFrame, fct_order_items: DataFrame, fct_reviews: DataFrame,
                           months: Column | None = None) -> DataFrame:
    """Eleven KPIs for every month from the first to the last purchase month, without gaps, or for those in ``months``.

    A month is right if ``months`` and the facts also have the three before it.
    """
    orders = fct_orders.withColumn("month_start", month_start(TS))
    monthly = orders.groupBy("month_start").agg(
        F.sum("order_value_products").alias("gmv"),
        F.count("*").alias("orders_count"),
        F.count_distinct("customer_key").alias("active_customers"),
        F.count_if(F.col("order_status") == "canceled").alias("_cancelled"),
        F.count_if(F.col("delay_delivery_hours") <= 0).alias("_on_time"),
        F.count("delay_delivery_hours").alias("_with_delay"))
    sellers = (fct_order_items.where(F.col("seller_key").isNotNull())
               .groupBy(month_start(TS).alias("month_start"))
               .agg(F.count_distinct("seller_key").alias("active_sellers")))
    person_months = orders.where(F.col("customer_key").isNotNull()).select("customer_key", "month_start").distinct()
    retention = rolling_retention(person_months, "customer_key", "month_start", 3).select(
        "month_start", F.col("active_customers").alias("_persons"), "returning_customers")
    scores = (fct_reviews.join(orders.select("order_id", "month_start"), "order_id")
              .groupBy("month_start").agg(exact_mean(F.col("review_score"), 2).alias("avg_review_score")))
    grid = (month_spine(fct_orders, months).join(monthly, "month_start", "left")
            .join(sellers, "month_start", "left").join(retention, "month_start", "left")
            .join(scores, "month_start", "left"))
    filled = grid.select(
        "month_start",
        to_money(F.coalesce("gmv", F.lit(0))).alias("gmv"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("active_sellers", F.lit(0)).cast("bigint").alias("active_sellers"),
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        "_persons", "returning_customers", "_cancelled", "_on_time", "_with_delay", "avg_review_score")
    grown = period_growth(period_growth(filled, "gmv", "month_start"), "orders_count", "month_start",
                          name="orders_growth_mom")
    return grown.select(
        surrogate_key("month_start").alias("month_key"), "month_start", "gmv", "gmv_growth_mom",
        "orders_count", "orders_growth_mom",
        exact_ratio(F.col("gmv"), F.col("orders_count"), 2).alias("aov"),
        "active_sellers", "active_customers",
        exact_ratio(F.col("returning_customers"), F.col("_persons"), 4, 0).alias("retention_rate_3m"),
        exact_ratio(F.col("_cancelled"), F.col("orders_count"), 4, 0).alias("cancelled_rate"),
        exact_ratio(F.col("_on_time"), F.col("_with_delay"), 4, 0).alias("on_time_rate"),
        "avg_review_score")


def monthly_retention(fct_orders: DataFrame, months: int = 3) -> DataFrame:
    """Per month: persons buying, those also buying in one of the ``months`` before, and the share."""
    person_months = (fct_orders.where(F.col("customer_key").isNotNull())
                     .select("customer_key", month_start(TS).alias("month_start")).distinct())
    r = rolling_retention(person_months, "customer_key", "month_start", months)
    return r.select("month_start", "active_customers", "returning_customers",
                    exact_ratio(F.col("returning_customers"), F.col("active_customers"), None, 0)
                    .alias("retention_rate"))


def mart_top_performers(fct_order_items: DataFrame, fct_orders: DataFrame, dim_products: DataFrame,
                        dim_customers: DataFrame, n: int = 3, min_orders: int = 100) -> DataFrame:
    """Best and worst ``n`` products, sellers and customer states by GMV, this month and all time.

    The lines are summed once per product, once per seller and once per person,
    each with a conditional sum for the reporting month; persons then roll up
    to their latest state. Lines with a NULL key or state are dropped.
    """
    anchor = reporting_month_value(fct_orders, min_orders)

    def gmv_by(key: str) -> DataFrame:
        return (fct_order_items.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.sum("price").alias("all_time"),
                     F.sum(F.when(month_start(TS) == anchor, F.col("price"))).alias("current_month")))

    products = (gmv_by("product_key")
                .join(dim_products.select("product_key", "product_category_name_english"), "product_key", "left")
                .select(F.lit("product").alias("entity_type"), F.col("product_key").alias("entity_id"),
                        F.coalesce("product_category_name_english", F.lit(UNCATEGORIZED)).alias("entity_name"),
                        "all_time", "current_month"))
    sellers = gmv_by("seller_key").select(F.lit("seller").alias("entity_type"), F.col("seller_key").alias("entity_id"),
                                          F.col("seller_key").alias("entity_name"), "all_time", "current_month")
    regions = (gmv_by("customer_key")
               .join(dim_customers.select("customer_key", "customer_state"), "customer_key")
               .where(F.col("customer_state").isNotNull())
               .groupBy("customer_state").agg(F.sum("all_time").alias("all_time"),
                                              F.sum("current_month").alias("current_month"))
               .select(F.lit("region").alias("entity_type"), F.col("customer_state").alias("entity_id"),
                       F.col("customer_state").alias("entity_name"), "all_time", "current_month"))
    totals = products.unionByName(sellers).unionByName(regions)
    periods = (totals.unpivot(["entity_type", "entity_id", "entity_name"], ["all_time", "current_month"],
                              "period_type", "gmv")
               .where(F.col("gmv").isNotNull()))
    ranked = top_bottom_n(periods, ["entity_type", "period_type"], "gmv", n, "entity_id")
    return ranked.select(
        surrogate_key("entity_type", "period_type", "direction", "entity_id").alias("top_performer_key"),
        "entity_type", "period_type", "direction", "entity_id", "entity_name",
        to_money(F.col("gmv")).alias("gmv"), F.col("rank").cast("bigint").alias("rank"))


def category_of(dim_products: DataFrame) -> DataFrame:
    """product_key -> English category name, 'Uncategorized' when missing."""
    return dim_products.select(
        "product_key",
        F.coalesce("product_category_name_english", F.lit(UNCATEGORIZED)).alias("category_name"))


def mart_product_performance(fct_order_items: DataFrame, fct_orders: DataFrame, dim_products: DataFrame,
                             months: Column | None = None) -> DataFrame:
    """GMV, growth, orders and items for every category and every month, sold or not, or for the months in ``months``.

    A month is right if ``months`` and the facts also have the one before it.
    """
    lines = (fct_order_items.select("order_id", "product_key", "price", month_start(TS).alias("month_start"))
             .join(category_of(dim_products), "product_key", "left")
             .withColumn("category_name", F.coalesce("category_name", F.lit(UNCATEGORIZED))))
    measured = lines.groupBy("category_name", "month_start").agg(
        F.sum("price").alias("gmv"), F.count_distinct("order_id").alias("orders_count"),
        F.count("*").alias("items_sold"))
    categories = category_of(dim_products).select("category_name").distinct()
    bounds = fct_orders.agg(F.min(TS).alias("lo"), F.max(TS).alias("hi"))
    spine = (member_month_spine(categories, ["category_name"], bounds.select("lo").scalar(), bounds.select("hi").scalar())
             if months is None else categories.select("category_name", F.explode(months).alias("month_start")))
    grid = spine.join(measured, ["category_name", "month_start"], "left").select(
        "month_start", "category_name",
        to_money(F.coalesce("gmv", F.lit(0))).alias("gmv"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"))
    grown = period_growth(grid, "gmv", "month_start", by=["category_name"])
    return grown.select(surrogate_key("month_start", "category_name").alias("product_performance_key"),
                        "month_start", "category_name", "gmv", "gmv_growth_mom", "orders_count", "items_sold")


def mart_catalog_quality(dim_products: DataFrame, min_description: int = 50, min_photos: int = 3) -> DataFrame:
    """Seven 0/1 listing-defect flags per product.

    The output's product_category_name is the English name, while the flags
    read the source category; one select keeps the two apart. A zero raises
    both related flags, a NULL only the first.
    """
    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    src, eng = F.col("product_category_name"), F.col("product_category_name_english")
    name, descr, photos = (F.col("product_name_length"), F.col("product_description_length"),
                           F.col("product_photos_qty"))
    return dim_products.select(
        "product_key", eng.alias("product_category_name"),
        flag(src.isNull()).alias("is_orphan"),
        flag(src.isNotNull() & eng.isNull()).alias("missing_translation"),
        flag(name.isNull() | (name == 0)).alias("is_no_name"),
        flag(descr.isNull() | (descr == 0)).alias("is_no_description"),
        flag(photos.isNull() | (photos == 0)).alias("is_no_photo"),
        flag(descr < min_description).alias("is_too_short_descr"),
        flag(photos < min_photos).alias("is_not_enough_photo"))


def lines_with_stages(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Lines of known sellers, each with its order's stage durations."""
    return (fct_order_items.where(F.col("seller_key").isNotNull())
            .select("order_id", "seller_key", "product_key", "price", TS)
            .join(fct_orders.select("order_id", *STAGE_COLUMNS), "order_id", "left"))


def stage_sums() -> list[Column]:
    """Aggregates: sum and count of each stage's hours, kept exact for later means."""
    aggs = []
    for stage in ("dispatch_time_hours", "transit_time_hours", "delay_delivery_hours"):
        aggs += [F.sum(stage).alias(f"_{stage}_sum"), F.count(stage).alias(f"_{stage}_n")]
    return aggs


def seller_stage_means(lines: DataFrame) -> DataFrame:
    """Per seller: sums and counts of stage hours."""
    return lines.groupBy("seller_key").agg(*stage_sums())


def _mean_dec(stage: str) -> Column:
    return F.try_divide(F.col(f"_{stage}_sum").cast("decimal(24,0)"), F.col(f"_{stage}_n").cast("decimal(24,0)"))


def mart_seller_performance(fct_order_items: DataFrame, fct_orders: DataFrame, fct_reviews: DataFrame,
                            dim_sellers: DataFrame, catalog: DataFrame, months: int = 3) -> DataFrame:
    """Scorecard per seller with a sale.

    Stage means and the on-time rate are over line rows. The review score
    credits a review only to orders whose known-seller lines all share one
    seller, once per (review row, line) pair; it is computed from per-order
    sums, so no review-by-line pairs are ever materialised. Catalog shares are
    means of the product flags over lines of known products. The state's mean
    delay is the unweighted mean of the sellers' unrounded means.
    """
    lines = lines_with_stages(fct_order_items, fct_orders)
    # One aggregation per seller for GMV, orders, stage sums and counts and the last month.
    base = lines.groupBy("seller_key").agg(
        F.sum("price").alias("total_gmv"), F.count_distinct("order_id").alias("orders_count"),
        F.count_if(F.col("delay_delivery_hours") <= 0).alias("_on_time"),
        F.count("delay_delivery_hours").alias("_with_delay"), *stage_sums(),
        F.max(month_start(TS)).alias("_last_month"))
    active = F.col("_last_month") >= F.add_months(last_purchase_month(fct_orders), -months)

    # Orders whose known-seller lines all have one seller, with their line count.
    sold = fct_order_items.where(F.col("seller_key").isNotNull())
    per_order = (sold.groupBy("order_id").agg(F.min("seller_key").alias("seller_key"),
                                              F.max("seller_key").alias("_hi"), F.count("*").alias("_lines"))
                 .where(F.col("seller_key") == F.col("_hi")).drop("_hi"))
    review_sums = fct_reviews.groupBy("order_id").agg(F.sum("review_score").alias("_score_sum"),
                                                      F.count("review_score").alias("_scored"))
    scores = (per_order.join(review_sums, "order_id")
              .groupBy("seller_key").agg(
                  F.sum(F.col("_lines") * F.col("_score_sum")).alias("_pair_sum"),
                  F.sum(F.col("_lines") * F.col("_scored")).alias("_pairs"))
              .select("seller_key", exact_ratio(F.col("_pair_sum"), F.col("_pairs"), 2, 0).alias("avg_review_score")))

    per_product = (sold.where(F.col("product_key").isNotNull())
                   .groupBy("seller_key", "product_key").agg(F.count("*").alias("_n")))
    defects = (per_product.join(catalog.select("product_key", "is_no_photo", "is_orphan"), "product_key")
               .groupBy("seller_key").agg(
                   exact_ratio(F.sum(F.col("_n") * F.col("is_no_photo")), F.sum("_n"), 4, 0).alias("pct_products_no_photo"),
                   exact_ratio(F.sum(F.col("_n") * F.col("is_orphan")), F.sum("_n"), 4, 0).alias("pct_products_no_category")))

    sellers = dim_sellers.select("seller_key", "seller_state")
    card = (base.withColumn("is_active", active)
            .join(scores, "seller_key", "left").join(defects, "seller_key", "left")
            .join(sellers, "seller_key", "left")
            .withColumn("_delay_mean", _mean_dec("delay_delivery_hours").cast("decimal(30,12)")))
    card = peer_benchmark(card, "seller_state", ["_delay_mean"])
    return card.select(
        "seller_key", "seller_state", to_money(F.col("total_gmv")).alias("total_gmv"),
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.round(_mean_dec("dispatch_time_hours"), 1).cast("double").alias("avg_dispatch_time_hours"),
        F.round(_mean_dec("transit_time_hours"), 1).cast("double").alias("avg_transit_time_hours"),
        F.round(_mean_dec("delay_delivery_hours"), 1).cast("double").alias("avg_delay_hours"),
        F.round(F.col("_delay_mean_peer_mean"), 1).cast("double").alias("region_avg_delay_hours"),
        exact_ratio(F.col("_on_time"), F.col("_with_delay"), 4, 0).alias("on_time_rate"),
        "is_active", "avg_review_score", "pct_products_no_photo", "pct_products_no_category")


def mart_customer_analysis(dim_customers: DataFrame, fct_orders: DataFrame, months: int = 3,
                           min_orders: int = 100) -> DataFrame:
    """Label each person new, active or inactive against the reporting month.

    No reporting month gives zero rows. 'active' has no upper bound: a first
    purchase after the reporting month counts as active, not new.
    """
    anchor = reporting_month_value(fct_orders, min_orders)
    status = (F.when(month_start("first_order_date") == anchor, F.lit("new"))
              .when(F.to_date("last_order_date") >= F.add_months(anchor, -months), F.lit("active"))
              .otherwise(F.lit("inactive")))
    return dim_customers.where(anchor.isNotNull()).select(
        "customer_key", "customer_state", "first_order_date", "last_order_date",
        status.alias("customer_status"))


def paid_by_status(fct_order_payments: DataFrame, fct_orders: DataFrame, customer_analysis: DataFrame) -> DataFrame:
    """Payment rows of orders with lines, with the person's state and status (inner joins)."""
    return (fct_order_payments.where(F.col("order_key").isNotNull())
            .select("order_id", "payment_type", "payment_installments", "payment_value")
            .join(fct_orders.select("order_id", "customer_key"), "order_id")
            .join(customer_analysis.select("customer_key", "customer_state", "customer_status"), "customer_key"))


def mart_payment_preferences(fct_order_payments: DataFrame, fct_orders: DataFrame,
                             customer_analysis: DataFrame) -> DataFrame:
    """Payment behaviour by customer state, status and payment type (means per payment row)."""
    paid = paid_by_status(fct_order_payments, fct_orders, customer_analysis)
    out = paid.groupBy("customer_state", "customer_status", "payment_type").agg(
        F.count_distinct("customer_key").alias("number_customers"),
        F.count_distinct("order_id").alias("count_orders"),
        exact_mean(F.col("payment_installments")).alias("avg_installement"),
        exact_mean(F.col("payment_value"), None, 2).alias("avg_purchase"))
    return out.select(surrogate_key("customer_state", "customer_status", "payment_type").alias("payment_pref_key"),
                      "customer_state", "customer_status", "payment_type", "number_customers", "count_orders",
                      "avg_installement", "avg_purchase")
