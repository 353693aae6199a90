"""A monthly GMV table kept up to date as order lines stream in.

Each arriving line is dated by its order's purchase month through a join with
the orders table. Sums and line counts of a batch are added to the stored
months. Distinct orders need a memory: the stream keeps the ids of the orders it
has seen as state, so an order counts with its first line, whenever the others
arrive. State and progress survive restarts, and the stored table remembers the
last batch that it holds, so a batch that is repeated after a stop is not counted
twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.sources.parts import PART, PartedTable
from marketlens.sources.schemas import RAW_SCHEMAS

MONTHS = "months"
TOTALS = {"gmv": "decimal(38,2)", "lines": "bigint", "orders_count": "bigint"}


def _add_to(folder: str) -> Callable[[DataFrame, int], None]:
    def add(batch: DataFrame, batch_id: int) -> None:
        table = PartedTable(batch.sparkSession, folder)
        if table.sources().get("batch", -1) >= batch_id:
            return
        stored = table.read()
        rows = batch if stored is None else batch.unionByName(stored.drop(PART))
        totals = rows.groupBy("month_start").agg(*(F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()))
        table.replace(totals.withColumn(PART, F.lit(MONTHS)), [MONTHS], {"batch": batch_id})
    return add


def start_monthly_gmv(spark: SparkSession, landing: str, orders: DataFrame, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream of lines under ``landing`` joined to ``orders``; returns the StreamingQuery.

    The months are stored under ``table``. The state holds every order id ever
    seen; for very many orders, set Spark's RocksDB state store, which keeps
    it on disk.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["order_items"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lookup = orders.select("order_id", month_start("order_purchase_timestamp").alias("month_start"))
    lines = reader.parquet(landing).select("order_id", "price").join(lookup, "order_id")
    change = lambda rows, *values: rows.select("month_start", *(F.lit(value).cast(kind).alias(name) if isinstance(value, int) else value.cast(kind).alias(name)
                                                                for value, (name, kind) in zip(values, TOTALS.items(), strict=True)))
    changes = change(lines, F.col("price"), 1, 0).union(change(lines.dropDuplicates(["order_id"]), 0, 0, 1))
    writer = changes.writeStream.foreachBatch(_add_to(table.rstrip("/"))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_gmv(spark: SparkSession, table: str) -> DataFrame:
    """The stored months: gmv, lines and distinct orders, one row each."""
    stored = PartedTable(spark, table).read()
    return spark.createDataFrame([], "month_start date, gmv decimal(38,2), lines bigint, orders_count bigint") if stored is None else stored.drop(PART)
