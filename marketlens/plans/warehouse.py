"""The whole warehouse: staging views, core tables and marts, wired in dependency order.

``PLANS`` says how each table is computed from the others. ``Warehouse``
resolves those plans lazily over one set of raw tables, optionally storing
chosen tables in shared storage the first time they are needed.
``store_warehouse`` and ``build_warehouse`` store all 15 core and mart tables
by full replacement, level by level, so every mart starts from stored files
rather than from the whole lineage of the raw tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import core, marts, staging
from marketlens.session import COMPRESSION
from marketlens.sources.tables import Sources, publish_queries, publish_views

PLANS: dict[str, Callable[["Warehouse"], DataFrame]] = {
    "dim_dates": lambda w: core.dim_dates(w.orders),
    "dim_customers": lambda w: core.dim_customers(w.customers, w.orders),
    "dim_products": lambda w: core.dim_products(w.products, w.translation),
    "dim_sellers": lambda w: core.dim_sellers(w.sellers),
    "fct_order_items": lambda w: core.order_lines(w.items, w.purchases, w.products, w.sellers),
    "fct_orders": lambda w: core.fct_orders(w.items, w.orders, w.customers),
    "fct_order_payments": lambda w: core.fct_order_payments(w.payments, w.sold),
    "fct_reviews": lambda w: core.fct_reviews(w.reviews, w.sold),
    "mart_executive_summary": lambda w: marts.mart_executive_summary(w.fct_orders, w.fct_order_items, w.fct_reviews),
    "mart_top_performers": lambda w: marts.mart_top_performers(w.fct_order_items, w.fct_orders, w.dim_products,
                                                               w.dim_customers, min_orders=w.min_orders),
    "mart_product_performance": lambda w: marts.mart_product_performance(w.fct_order_items, w.fct_orders,
                                                                         w.dim_products),
    "mart_catalog_quality": lambda w: marts.mart_catalog_quality(w.dim_products),
    "mart_seller_performance": lambda w: marts.mart_seller_performance(w.fct_order_items, w.fct_orders, w.fct_reviews,
                                                                       w.dim_sellers, w.mart_catalog_quality),
    "mart_customer_analysis": lambda w: marts.mart_customer_analysis(w.dim_customers, w.fct_orders,
                                                                     min_orders=w.min_orders),
    "mart_payment_preferences": lambda w: marts.mart_payment_preferences(w.fct_order_payments, w.fct_orders,
                                                                         w.mart_customer_analysis),
    "reporting_month": lambda w: marts.reporting_month(w.fct_orders, w.min_orders),
}

# Staging tables by the names SQL users see, and the attribute of ``Warehouse`` that holds each.
STAGING = {"stg_orders": "orders", "stg_customers": "customers", "stg_order_items": "items",
           "stg_order_payments": "payments", "stg_order_reviews": "reviews", "stg_products": "products",
           "stg_sellers": "sellers", "stg_geolocation": "geolocation", "stg_category_translation": "translation"}

# The facts that most marts read in several branches of one plan: worth
# storing once rather than re-deriving per branch.
SHARED_FACTS = frozenset({"fct_order_items", "fct_orders"})
# Facts joined with each other on order_id. Stored bucketed by it (all with
# the same bucket count), their joins and per-order aggregates read matching
# buckets side by side instead of shuffling either table.
BUCKETED_BY = {"fct_order_items": "order_id", "fct_orders": "order_id",
               "fct_order_payments": "order_id", "fct_reviews": "order_id"}
# Setting: number of buckets of the stored facts (default: spark.sql.shuffle.partitions).
FACT_BUCKETS = "spark.marketlens.factBuckets"


class Warehouse:
    """Staging, core and mart tables over one set of raw tables.

    Tables are plans over the raw tables. With ``store`` (a folder in shared
    storage), the tables named in ``keep`` are written there the first time
    another table needs them and read back, so every plan that reads them
    starts from files instead of re-deriving them in each of its branches.
    ``plan(name)`` gives a table's plan over its (possibly stored) inputs
    without storing the table itself.
    """

    def __init__(self, raw: Sources, min_orders: int = 100, store: str | None = None,
                 keep: frozenset[str] = SHARED_FACTS):
        self.raw = raw
        self.min_orders = min_orders
        self.store = store.rstrip("/") if store else None
        self.keep = keep if store else frozenset()
        self._tables: dict[str, DataFrame] = {}

    def plan(self, name: str) -> DataFrame:
        return PLANS[name](self)

    def table(self, name: str) -> DataFrame:
        """Table ``name``, stored and read back when it is one of the kept tables."""
        if name not in self._tables:
            df = self.plan(name)
            if name in self.keep:
                path = f"{self.store}/{name}"
                if name in BUCKETED_BY:
                    df = store_bucketed(df, path, self._catalog_name(name), BUCKETED_BY[name])
                else:
                    store_table(df, path)
                    df = self.raw.spark.read.parquet(path)
            self._tables[name] = df
        return self._tables[name]

    def _catalog_name(self, name: str) -> str:
        # Catalog names must be unique per storage folder; the folder's hash tells them apart.
        tag = hashlib.md5(self.store.encode()).hexdigest()[:12]
        return f"marketlens_{tag}_{name}"

    def __getattr__(self, name: str) -> DataFrame:
        if name in PLANS:
            return self.table(name)
        raise AttributeError(name)

    # What other facts need of the orders with lines: the stored order fact has it by order, so neither
    # the lines nor the buyers are shuffled for it again.
    @property
    def purchases(self) -> DataFrame:
        return self.fct_orders if "fct_orders" in self.keep else core.order_purchases(self.orders, self.customers)

    @property
    def sold(self) -> DataFrame:
        return self.fct_orders if "fct_orders" in self.keep else self.items

    # staging: lazy projections, never stored
    @cached_property
    def orders(self) -> DataFrame:
        return staging.staged("stg_orders", self.raw.orders)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.staged("stg_customers", self.raw.customers)

    @cached_property
    def items(self) -> DataFrame:
        return staging.staged("stg_order_items", self.raw.items)

    @cached_property
    def payments(self) -> DataFrame:
        return staging.staged("stg_order_payments", self.raw.payments)

    @cached_property
    def reviews(self) -> DataFrame:
        return staging.staged("stg_order_reviews", self.raw.reviews)

    @cached_property
    def products(self) -> DataFrame:
        return staging.staged("stg_products", self.raw.products)

    @cached_property
    def sellers(self) -> DataFrame:
        return staging.staged("stg_sellers", self.raw.sellers)

    @cached_property
    def geolocation(self) -> DataFrame:
        return staging.staged("stg_geolocation", self.raw.geolocation)

    @cached_property
    def translation(self) -> DataFrame:
        return staging.staged("stg_category_translation", self.raw.translation)


def publish_staging(warehouse: Warehouse) -> None:
    """Expose the nine staging tables to SQL; those over files also show files that arrive later."""
    paths = {view: warehouse.raw.path(staging.STAGED[view][0]) for view in STAGING}
    publish_queries(warehouse.raw.spark, {view: staging.staging_query(view, path) for view, path in paths.items() if path})
    publish_views({view: getattr(warehouse, STAGING[view]) for view, path in paths.items() if not path})


def staging_views(warehouse: Warehouse) -> DataFrame:
    """Publish the nine staging views and describe them: one row per view and column.

    Columns: view_name, column_name, data_type, row_count, null_count. Each
    view is read once.
    """
    publish_staging(warehouse)
    views = {view: warehouse.raw.spark.table(view) for view in STAGING}
    parts = []
    for view, table in views.items():
        columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.count_if(F.col(name).isNull()).alias("null_count"))
                            for name, kind in table.dtypes])
        parts.append(table.agg(F.count("*").alias("row_count"), columns.alias("columns")).select(
            F.lit(view).alias("view_name"), "row_count", F.explode("columns").alias("c")))
    return reduce(DataFrame.unionByName, parts).select("view_name", "c.column_name", "c.data_type", "row_count", "c.null_count")


CORE_TABLES = ("dim_dates", "dim_customers", "dim_products", "dim_sellers",
               "fct_order_items", "fct_orders", "fct_order_payments", "fct_reviews")
MART_TABLES = ("mart_executive_summary", "mart_top_performers", "mart_product_performance",
               "mart_catalog_quality", "mart_seller_performance", "mart_customer_analysis",
               "mart_payment_preferences")
# Marts that read other marts come after them.
BUILD_ORDER = CORE_TABLES + MART_TABLES
# Tables of one level depend only on tables of earlier levels, so each
# level's tables can be written at the same time.
BUILD_LEVELS = (
    ("fct_orders", "dim_customers", "dim_products", "dim_sellers", "dim_dates"),
    ("fct_order_items", "fct_reviews", "fct_order_payments", "mart_customer_analysis", "mart_catalog_quality"),
    ("mart_seller_performance", "mart_top_performers", "mart_payment_preferences", "mart_executive_summary",
     "mart_product_performance"),
)


def store_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole; a rerun overwrites and never appends."""
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)


def store_bucketed(df: DataFrame, path: str, table: str, key: str) -> DataFrame:
    """Replace the table at ``path`` whole, bucketed by ``key``, registered in the catalog as ``table``.

    Returns the stored table as read through the catalog, which carries the
    bucketing, so later joins and aggregates on ``key`` need no shuffle.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get(FACT_BUCKETS, spark.conf.get("spark.sql.shuffle.partitions")))
    # Hash-partitioning by the key into as many partitions as buckets puts each
    # bucket in one task, so the table has one file per bucket rather than one
    # per task and bucket.
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key)
     .option("compression", COMPRESSION).option("path", path).saveAsTable(table))
    return spark.table(table)


def store_warehouse(spark: SparkSession, raw: Sources, target: str, min_orders: int = 100,
                    threads: int = 4) -> Warehouse:
    """Store the 15 core and mart tables under ``target``; return a Warehouse reading the stored copies.

    Each table replaces its earlier version whole (``overwrite``), so running
    the build twice, or again after a stop part way, leaves the same tables.
    Tables are built level by level: the order fact and the dimensions, then
    the other facts and the marts that need none of them, then the other marts; within a
    level up to ``threads`` tables are written at once, as separate Spark
    jobs sharing the cluster. The staging tables are published as views of
    the session (``stg_orders`` and so on).
    """
    built = Warehouse(raw, min_orders, store=target, keep=frozenset(BUILD_ORDER))
    publish_staging(built)
    for level in BUILD_LEVELS:
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            list(pool.map(built.table, level))
    return built


def build_warehouse(spark: SparkSession, raw: Sources, target: str, min_orders: int = 100) -> DataFrame:
    """Store the 15 core and mart tables under ``target``; return (table_name, row_count).

    Row counts are taken from the stored files (metadata-only scans).
    """
    built = store_warehouse(spark, raw, target, min_orders)
    counts = [getattr(built, name).agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in BUILD_ORDER]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
