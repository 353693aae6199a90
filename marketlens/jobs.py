"""Runnable jobs: each reads the raw tables under a folder and returns one result DataFrame.

Every job has the signature ``job(spark, base)``, where ``base`` is the folder
holding ``<table>.parquet`` for each raw table. Jobs build plans; the caller
decides how to act on the result (write, count, collect). The jobs that store
tables (``raw_ingest``, ``warehouse_build`` and ``quality_report``) write to the
folder that the caller names, or to a new one in the shared checkpoint folder.
"""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.operators import approx
from marketlens.operators import tables as tb
from marketlens.plans import buyers, cities, dashboard, insights, marts, quality, recommendations, reports, trends
from marketlens.plans import delivery_promise as promises
from marketlens.plans import order_forecast as forecasts
from marketlens.plans.warehouse import Warehouse, build_warehouse, store_warehouse
from marketlens.plans.warehouse import staging_views as describe_staging_views
from marketlens.session import shared_dir
from marketlens.sources import ingest
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import Sources


def _new_store(spark: SparkSession, kind: str) -> str:
    """A new folder in the shared checkpoint area, so that no call touches files behind an earlier result."""
    return shared_dir(spark, "marketlens", kind, uuid4().hex)


def warehouse(spark: SparkSession, base: str, min_orders: int = 100, store: str | None = None) -> Warehouse:
    """The warehouse over the raw tables under ``base``.

    Every table is a lazy plan, at any size. A caller that reads many of them
    may name a shared folder in ``store``: the line and order facts are then
    written there once and read back.
    """
    return Warehouse(Sources(spark, base), min_orders, store=store)


def _table(name: str):
    def job(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
        return warehouse(spark, base, store=store).plan(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` table of the warehouse built from the raw tables under ``base``."
    return job


# ---------------------------------------------------------------------------
# Staging, core tables and marts
# ---------------------------------------------------------------------------

def stg_order_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Staged review rows."""
    return warehouse(spark, base).reviews


def stg_products(spark: SparkSession, base: str) -> DataFrame:
    """Staged product rows."""
    return warehouse(spark, base).products


def stg_category_translation(spark: SparkSession, base: str) -> DataFrame:
    """Staged category map."""
    return warehouse(spark, base).translation


dim_dates = _table("dim_dates")
dim_customers = _table("dim_customers")
dim_products = _table("dim_products")
dim_sellers = _table("dim_sellers")
fct_order_items = _table("fct_order_items")
fct_orders = _table("fct_orders")
fct_order_payments = _table("fct_order_payments")
fct_reviews = _table("fct_reviews")
mart_executive_summary = _table("mart_executive_summary")
mart_top_performers = _table("mart_top_performers")
mart_product_performance = _table("mart_product_performance")
mart_catalog_quality = _table("mart_catalog_quality")
mart_seller_performance = _table("mart_seller_performance")
mart_customer_analysis = _table("mart_customer_analysis")
mart_payment_preferences = _table("mart_payment_preferences")
anchor_month = _table("reporting_month")


def monthly_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per month: persons buying, those returning within three months, and the share."""
    return marts.monthly_retention(warehouse(spark, base).fct_orders)


# ---------------------------------------------------------------------------
# Dashboard measures
# ---------------------------------------------------------------------------

def current_kpis(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Headline KPIs of the reporting month with month-on-month change."""
    wh = warehouse(spark, base, store=store)
    return dashboard.current_kpis(wh.mart_executive_summary, marts.reporting_month_value(wh.fct_orders))


def category_movers(spark: SparkSession, base: str, n: int = 5, store: str | None = None) -> DataFrame:
    """Largest, growing and shrinking categories of the reporting month."""
    wh = warehouse(spark, base, store=store)
    return dashboard.category_movers(wh.mart_product_performance, marts.reporting_month_value(wh.fct_orders), n)


def catalog_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Listing error and warning shares and quality score per category and overall."""
    return dashboard.catalog_scorecard(warehouse(spark, base).mart_catalog_quality)


def seller_stage_benchmark(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Seller stage hours against the state's sellers."""
    wh = warehouse(spark, base, store=store)
    return dashboard.seller_stage_benchmark(wh.fct_order_items, wh.fct_orders, wh.dim_sellers)


def customer_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customer counts and shares by state and by status."""
    return dashboard.customer_distribution(warehouse(spark, base).mart_customer_analysis)


def payment_mix(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Payment-type mix within each customer status."""
    wh = warehouse(spark, base, store=store)
    return dashboard.payment_mix(wh.fct_order_payments, wh.fct_orders, wh.mart_customer_analysis)


# ---------------------------------------------------------------------------
# Data checks
# ---------------------------------------------------------------------------

def _raw_check(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return getattr(quality, name)(Sources(spark, base))
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` check report over the raw tables under ``base``."
    return job


check_not_null = _raw_check("check_not_null")
check_unique = _raw_check("check_unique")
check_accepted_values = _raw_check("check_accepted_values")
check_relationships = _raw_check("check_relationships")
check_accepted_range = _raw_check("check_accepted_range")
check_expression = _raw_check("check_expression")
check_unique_combination = _raw_check("check_unique_combination")
check_at_least_one = _raw_check("check_at_least_one")
check_cardinality_equality = _raw_check("check_cardinality_equality")
check_equal_rowcount = _raw_check("check_equal_rowcount")
check_fewer_rows_than = _raw_check("check_fewer_rows_than")
check_equality = _raw_check("check_equality")
check_exclusive_ranges = _raw_check("check_exclusive_ranges")
check_not_accepted_values = _raw_check("check_not_accepted_values")
check_not_constant = _raw_check("check_not_constant")
check_not_empty_string = _raw_check("check_not_empty_string")
check_not_null_proportion = _raw_check("check_not_null_proportion")
check_recency = _raw_check("check_recency")
check_relationships_where = _raw_check("check_relationships_where")
check_sequential_values = _raw_check("check_sequential_values")
check_sequential_days = _raw_check("check_sequential_days")
threshold_checks = _raw_check("threshold_checks")


def reconcile_item_price(spark: SparkSession, base: str) -> DataFrame:
    """Line price totals before and after the line fact."""
    wh = warehouse(spark, base)
    return quality.reconcile_item_price(wh.items, wh.fct_order_items)


def reconcile_order_total(spark: SparkSession, base: str) -> DataFrame:
    """Line price plus freight against the order fact's total value."""
    wh = warehouse(spark, base)
    return quality.reconcile_order_total(wh.items, wh.fct_orders)


def reconcile_payment_value(spark: SparkSession, base: str) -> DataFrame:
    """Payment totals before and after the payment fact."""
    wh = warehouse(spark, base)
    return quality.reconcile_payment_value(wh.payments, wh.fct_order_payments)


def core_grain_checks(spark: SparkSession, base: str) -> DataFrame:
    """The 14 grain checks of the core tables (each table feeds one fused pass, so nothing is stored)."""
    return quality.core_grain_checks(warehouse(spark, base))


def core_rule_checks(spark: SparkSession, base: str) -> DataFrame:
    """The ten value rules of the core tables (one fused pass per table)."""
    return quality.core_rule_checks(warehouse(spark, base))


def quality_report(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """All 150 declared checks over staging views and the stored core and mart tables.

    The core and mart tables are stored first (under ``target``, by default
    in the shared checkpoint folder) so that the checks read them once each,
    as they would after a scheduled build, instead of re-deriving them per
    check.
    """
    return quality.quality_report(spark, store_warehouse(spark, Sources(spark, base), target or _new_store(spark, "warehouse")))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _report(name: str, *tables: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        wh = warehouse(spark, base)
        return getattr(reports, name)(*[getattr(wh, t) for t in tables])
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` report over the raw tables under ``base``."
    return job


seller_monthly_gmv = _report("seller_monthly_gmv", "items", "orders")
customer_cohort_retention = _report("customer_cohort_retention", "orders", "customers")
state_monthly_sales = _report("state_monthly_sales", "items", "orders", "customers")
route_delivery_performance = _report("route_delivery_performance", "items", "orders", "customers", "sellers")
zip_centroids = _report("zip_centroids", "geolocation")
shipping_distance = _report("shipping_distance", "items", "orders", "customers", "sellers", "geolocation")
order_net_totals = _report("order_net_totals", "items", "payments")
zip_city_resolution = _report("zip_city_resolution", "geolocation")
shared_review_ids = _report("shared_review_ids", "reviews", "orders", "customers")
monthly_delivery_performance = _report("monthly_delivery_performance", "fct_orders")
seller_cohort_retention = _report("seller_cohort_retention", "items", "orders", "sellers")
freight_share_by_route = _report("freight_share_by_route", "items", "orders", "customers", "sellers")
repeat_purchase_interval = _report("repeat_purchase_interval", "orders", "customers")


def _insight(name: str, *tables: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        wh = warehouse(spark, base)
        return getattr(insights, name)(*[getattr(wh, t) for t in tables])
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` report over the raw tables under ``base``."
    return job


hourly_order_activity = _insight("hourly_order_activity", "orders", "items")
category_price_bands = _insight("category_price_bands", "items", "products", "translation")
catalog_fix_priorities = _insight("catalog_fix_priorities", "mart_catalog_quality", "dim_products", "items")
customer_address_history = _insight("customer_address_history", "customers", "orders")
customer_rfm_scores = _insight("customer_rfm_scores", "orders", "customers", "items")


def review_terms(spark: SparkSession, base: str) -> DataFrame:
    """Words of the review comments with the scores of the reviews that have them."""
    return insights.review_terms(Sources(spark, base).reviews)


def review_answer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Review answer speed per creation month and score."""
    return reports.review_answer_lag(Sources(spark, base).reviews)


def url_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Pages per host, path and traffic source."""
    return reports.url_breakdown(Sources(spark, base).pages)


def latest_review_per_order(spark: SparkSession, base: str) -> DataFrame:
    """One raw review row per order, the one answered last."""
    return reports.latest_review_per_order(Sources(spark, base).reviews)


def review_score_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Mean review score and low-score share per English category."""
    wh = warehouse(spark, base)
    return reports.review_score_by_category(wh.raw.reviews, wh.items, wh.products, wh.translation)


def products_bought_together(spark: SparkSession, base: str, min_buyers: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` people both bought."""
    wh = warehouse(spark, base)
    return recommendations.products_bought_together(wh.items, wh.orders, wh.customers, min_buyers)


def delivery_promise(spark: SparkSession, base: str, cut: datetime = datetime(2024, 7, 1)) -> DataFrame:
    """When to promise delivery to every order purchased at or after ``cut``, by deliveries before it."""
    wh = warehouse(spark, base)
    return promises.delivery_promise(wh.orders, wh.items, wh.customers, wh.sellers, cut)


def order_forecast(spark: SparkSession, base: str, cut: date = date(2024, 10, 1)) -> DataFrame:
    """Orders to expect in every buyer state in each week of the quarter after ``cut``."""
    wh = warehouse(spark, base)
    return forecasts.order_forecast(wh.orders, wh.customers, cut)


def time_to_next_purchase(spark: SparkSession, base: str) -> DataFrame:
    """How long buyers wait before they buy again."""
    wh = warehouse(spark, base)
    return buyers.time_to_next_purchase(wh.orders, wh.customers)


def group_retention(spark: SparkSession, base: str, longest: int = 12, target: str | None = None) -> DataFrame:
    """Returning buyers per month, state and look-back, from a stored table of who bought in which month.

    The table is written to ``target``, by default a new folder in the shared checkpoint folder.
    """
    wh, path = warehouse(spark, base), target or _new_store(spark, "customer_months")
    buyers.customer_months(wh.fct_orders, wh.dim_customers).write.mode("overwrite").parquet(path)
    return buyers.group_retention(spark.read.parquet(path), longest)


def unusual_category_months(spark: SparkSession, base: str) -> DataFrame:
    """Months in which a category sold unusually much or little for its trend and season."""
    return trends.unusual_category_months(warehouse(spark, base).mart_product_performance)


def gmv_change_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How orders, baskets, prices and the category mix changed each month's GMV."""
    wh = warehouse(spark, base)
    return trends.gmv_change_drivers(wh.fct_order_items, wh.dim_products)


def order_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Orders waiting at each stage at the end of every day."""
    return trends.order_backlog(warehouse(spark, base).orders)


def city_names(spark: SparkSession, base: str) -> DataFrame:
    """One clean name for every spelling of a city in the buyer, seller and zip tables."""
    wh = warehouse(spark, base)
    return cities.city_names([wh.customers.select("customer_state", "customer_city"), wh.sellers.select("seller_state", "seller_city"),
                              wh.geolocation.select("geolocation_state", "geolocation_city")])


# ---------------------------------------------------------------------------
# Table utilities applied to marketplace tables
# ---------------------------------------------------------------------------

def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """Order columns without the approval time, prefixed 'o_', with order_id renamed to id."""
    return tb.project_columns(Sources(spark, base).orders, exclude=["ORDER_APPROVED_AT"], prefix="o_",
                              rename={"order_id": "id"})


def price_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Order lines per price bucket of width 50 from 0 to 500, with underflow and overflow buckets."""
    return tb.histogram(Sources(spark, base).items, "price", 0, 500, 10)


def number_series(spark: SparkSession, base: str) -> DataFrame:
    """The integers 1..n, n being the number of sellers (at least 1)."""
    return tb.generate_series(spark, max(1, Sources(spark, base).sellers.count()))


def status_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Orders per purchase month, one column per order status."""
    orders = Sources(spark, base).orders.select(month_start("order_purchase_timestamp").alias("month_start"),
                                                "order_status")
    return tb.pivot_table(orders, ["month_start"], "order_status", quality.ORDER_STATUSES, agg="sum")


def product_size_unpivot(spark: SparkSession, base: str) -> DataFrame:
    """Each product's weight and three dimensions as rows of (field_name, value)."""
    p = Sources(spark, base).products.select("product_id", "product_weight_g", "product_length_cm",
                                              "product_height_cm", "product_width_cm")
    return tb.unpivot_table(p, ["product_id"], cast_to="bigint")


def union_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Buyer and seller addresses stacked into one table tagged by source."""
    raw = Sources(spark, base)
    buyers = raw.customers.select(F.col("customer_id").alias("party_id"),
                                  F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                                  F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    sellers = raw.sellers.select(F.col("seller_id").alias("party_id"),
                                 F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                                 F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))
    return tb.union_tables({"customers": buyers, "sellers": sellers}, source_column="source_table")


def status_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct order statuses, most frequent first."""
    return tb.column_values(Sources(spark, base).orders, "order_status")


def review_blanks_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Review rows with every '' turned into NULL."""
    return tb.blanks_to_null(Sources(spark, base).reviews)


# ---------------------------------------------------------------------------
# Approximate aggregates
# ---------------------------------------------------------------------------

def approx_monthly_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++), with exact order counts."""
    wh = warehouse(spark, base)
    pairs = (wh.orders.select("customer_id", month_start("order_purchase_timestamp").alias("month_start"))
             .join(wh.customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return pairs.groupBy("month_start").agg(
        F.count("*").alias("orders"),
        F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("est_persons"))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line price per English category."""
    wh = warehouse(spark, base)
    lines = reports.line_categories(wh.items.select("product_id", "price"), wh.products, wh.translation)
    return approx.approx_quantiles(lines, ["category_name"], "price", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Sellers holding at least 1% of all order lines."""
    return approx.heavy_hitters(Sources(spark, base).items.select("seller_id"), "seller_id", 0.01)


# ---------------------------------------------------------------------------
# Loading and building
# ---------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the nine raw tables in one job."""
    raw = Sources(spark, base)
    return ingest.table_row_counts({name: raw.table(name) for name in RAW_TABLES})


def raw_ingest(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Land the nine raw tables by full replacement under ``target`` and report read and written counts."""
    return ingest.require_complete(ingest.land_raw_tables(spark, base, target or _new_store(spark, "raw")))


def staging_views(spark: SparkSession, base: str) -> DataFrame:
    """Publish the nine staging views for SQL users; list their columns with types, rows and NULLs."""
    return describe_staging_views(warehouse(spark, base))


def warehouse_build(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build and store the 15 core and mart tables; report their row counts."""
    return build_warehouse(spark, Sources(spark, base), target or _new_store(spark, "warehouse"))
