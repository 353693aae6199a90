"""Keep the stored customer dimension and order fact up to date with batches of new and changed rows.

Both tables are stored in parts by the hash of their key (see
``sources.parts``), and a batch rewrites only the parts that it changes. The
merge rules give the same result however often a batch is merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.plans.core import FCT_ORDERS_COLUMNS
from marketlens.sources.parts import PART, PartedTable, hash_part

BUCKETS = 64  # parts of a new table; choose so many that one holds some hundred megabytes

# Customer dimension -----------------------------------------------------------------

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_unique_id", "customer_city", "customer_state",
                        "customer_zip_code_prefix", "first_order_date", "last_order_date")
# Stored beside the dimension so later merges can break purchase-time ties
# exactly as a full rebuild does.
TIE_COLUMN = "latest_customer_id"


def customer_snapshot(pairs: DataFrame) -> DataFrame:
    """Per person from (buyer row, order) pairs: latest address, first and last purchase, tie column."""
    latest = F.max_by(F.struct("customer_city", "customer_state", "customer_zip_code_prefix", "customer_id"),
                      F.struct("order_purchase_timestamp", "customer_id"))
    snap = pairs.groupBy("customer_unique_id").agg(
        latest.alias("_a"), F.min("order_purchase_timestamp").alias("first_order_date"),
        F.max("order_purchase_timestamp").alias("last_order_date"))
    return snap.select(surrogate_key("customer_unique_id").alias("customer_key"), "customer_unique_id",
                       "_a.customer_city", "_a.customer_state", "_a.customer_zip_code_prefix",
                       "first_order_date", "last_order_date", F.col("_a.customer_id").alias(TIE_COLUMN))


def merge_customer_snapshots(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge two snapshots by person: earliest first purchase, latest last purchase, address of the latest.

    Both inputs carry the tie column. Persons are grouped once; the work is a
    partial aggregation, not a join.
    """
    both = stored.unionByName(batch)
    latest = F.max_by(F.struct("customer_city", "customer_state", "customer_zip_code_prefix", TIE_COLUMN),
                      F.struct("last_order_date", TIE_COLUMN))
    merged = both.groupBy("customer_key", "customer_unique_id").agg(
        latest.alias("_a"), F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"))
    return merged.select("customer_key", "customer_unique_id", "_a.customer_city", "_a.customer_state",
                         "_a.customer_zip_code_prefix", "first_order_date", "last_order_date", f"_a.{TIE_COLUMN}")


def fold_customers(table: PartedTable, pairs: DataFrame, buckets: int = BUCKETS) -> list[str]:
    """Merge (buyer row, order) pairs into the stored dimension; returns the parts that changed."""
    batch = customer_snapshot(pairs).withColumn(PART, hash_part("customer_unique_id", buckets))
    return table.fold(batch, ["customer_unique_id"],
                      lambda stored, new: merge_customer_snapshots(stored, new).withColumn(PART, hash_part("customer_unique_id", buckets)))


def merge_dim_customers(spark: SparkSession, folder: str, pairs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch of (buyer row, order) pairs into the customer dimension stored under ``folder``.

    New persons are inserted; known persons keep the earliest first purchase,
    take the latest last purchase and the address of the latest purchase
    (ties to the highest customer_id). Returns the dimension's columns. All
    merges of one table must name the same number of ``buckets``.
    """
    table = PartedTable(spark, folder)
    fold_customers(table, pairs, buckets)
    return table.read().select(*DIM_CUSTOMER_COLUMNS)


def buyer_order_pairs(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyer rows paired with their orders (inner join on customer_id)."""
    return customers.join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")


# Order fact -----------------------------------------------------------------------------

def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The greatest row of each key, so that the choice is the same however often a task runs."""
    rest = F.struct(*[name for name in rows.columns if name != key])
    return rows.groupBy(key).agg(F.max(rest).alias("_row")).select(
        *[F.col(key) if name == key else F.col(f"_row.{name}").alias(name) for name in rows.columns])


def upsert_fct_orders(spark: SparkSession, folder: str, updates: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Upsert order-fact rows by order_id into the fact stored under ``folder``; returns the whole fact.

    All upserts into one table must name the same number of ``buckets``.
    """
    table = PartedTable(spark, folder)
    fresh = one_row_per_key(updates.select(*FCT_ORDERS_COLUMNS), "order_id")
    table.fold(fresh.withColumn(PART, hash_part("order_id", buckets)), ["order_id"])
    return table.read().select(*FCT_ORDERS_COLUMNS)
