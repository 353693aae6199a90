"""Fold batches of new and late orders into a stored warehouse instead of building it again.

The facts are stored by purchase month, the customer dimension by the hash of
the person (see ``sources.parts``). A batch replaces the rows of its orders and
so renews only some months. The monthly marts remember from which state of
which months they were made. A refresh compares that with the facts as they
stand now and computes the months that can differ, so one that stopped half way
is completed by the next, whatever that one's batch is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import marts
from marketlens.plans.incremental import BUCKETS, DIM_CUSTOMER_COLUMNS, buyer_order_pairs, fold_customers
from marketlens.plans.warehouse import Warehouse
from marketlens.sources.parts import PART, PartedTable, month_part
from marketlens.sources.tables import Sources

FACTS = ("fct_order_items", "fct_orders", "fct_order_payments", "fct_reviews")
NO_MONTH = "none"
REFRESHED = ("dim_customers", *FACTS, "mart_executive_summary", "mart_product_performance")


class Batch(Sources):
    """Raw tables given as DataFrames under their names."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        super().__init__(spark, "")
        self.tables = tables

    def path(self, name: str) -> None:
        return None

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def _number(part: str) -> int:
    """Months since year 0 of a part such as m2024-07."""
    return int(part[1:5]) * 12 + int(part[6:]) - 1


def _part(number: int) -> str:
    return f"m{number // 12:04d}-{number % 12 + 1:02d}"


def _refresh_mart(spark: SparkSession, folder: str, name: str, facts: tuple[str, ...], after: int, before: int,
                  plan: Callable[[dict[str, DataFrame], Column], DataFrame]) -> list[str]:
    """Compute anew the months of a mart whose facts changed since it was stored; returns these months.

    A month of the facts affects the ``after`` months behind it, and a month
    of the mart is computed from itself and the ``before`` months ahead of it.
    """
    mart, tables = PartedTable(spark, f"{folder}/{name}"), {fact: PartedTable(spark, f"{folder}/{fact}") for fact in facts}
    now = {f"{fact}/{part}": version for fact, table in tables.items() for part, version in table.parts().items() if part != NO_MONTH}
    made = mart.sources()
    changed = {_number(key.split("/")[1]) for key in now.keys() | made.keys() if now.get(key) != made.get(key)}
    sold = [_number(part) for part in tables["fct_orders"].parts() if part != NO_MONTH]
    span = range(min(sold), max(sold) + 1) if sold else range(0)
    stored = {_number(part) for part in mart.parts()}
    stale = {month + later for month in changed for later in range(after + 1)} & (set(span) | stored) | (stored ^ set(span))
    if not stale and mart.read() is not None:
        return []
    read = sorted({month - earlier for month in stale for earlier in range(before + 1)} & set(span))
    months = F.array(*(F.lit(date(month // 12, month % 12 + 1, 1)) for month in read)).cast("array<date>")
    rows = plan({fact: table.read([_part(month) for month in read]) for fact, table in tables.items()}, months)
    parts = [_part(month) for month in sorted(stale)]
    mart.replace(rows.withColumn(PART, month_part("month_start")).where(F.col(PART).isin(parts)), parts, now)
    return parts


def refresh_warehouse(spark: SparkSession, folder: str, raw: Sources, buckets: int = BUCKETS) -> dict[str, list[str]]:
    """Fold the orders of ``raw`` into the seven tables under ``folder``; returns the parts renewed in each.

    ``raw`` holds whole orders: with their buyer row and all their lines,
    payments and reviews, which replace what is stored of the same orders. An
    order keeps its purchase time and buyer for good. ``raw`` also holds all
    products and sellers and the category names; if known ones change, build
    the tables anew in another folder. The first batch builds the tables. A
    batch that is folded in again changes no file.
    """
    batch, folder = Warehouse(raw), folder.rstrip("/")
    months = batch.orders.select("order_id", month_part("order_purchase_timestamp").alias(PART))
    # Rows that came before their order have no month yet.
    also = {row[PART] for row in months.select(PART).distinct().collect()} | {NO_MONTH}
    renewed = {"dim_customers": fold_customers(PartedTable(spark, f"{folder}/dim_customers"), buyer_order_pairs(batch.orders, batch.customers), buckets)}
    for name in FACTS:
        fact = batch.plan(name)
        rows = fact.join(months, "order_id", "left").select(*fact.columns, F.coalesce(PART, F.lit(NO_MONTH)).alias(PART))
        renewed[name] = PartedTable(spark, f"{folder}/{name}").fold(rows, ["order_id"], gone=months, also=also)
    renewed["mart_executive_summary"] = _refresh_mart(
        spark, folder, "mart_executive_summary", ("fct_orders", "fct_order_items", "fct_reviews"), 3, 3,
        lambda facts, wanted: marts.mart_executive_summary(facts["fct_orders"], facts["fct_order_items"], facts["fct_reviews"], wanted))
    renewed["mart_product_performance"] = _refresh_mart(
        spark, folder, "mart_product_performance", ("fct_orders", "fct_order_items"), 1, 1,
        lambda facts, wanted: marts.mart_product_performance(facts["fct_order_items"], facts["fct_orders"], batch.dim_products, wanted))
    return renewed


def refreshed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables that ``refresh_warehouse`` keeps, with the columns of a full build."""
    table = PartedTable(spark, f"{folder.rstrip('/')}/{name}").read()
    return table.select(*DIM_CUSTOMER_COLUMNS) if name == "dim_customers" else table.drop(PART)
