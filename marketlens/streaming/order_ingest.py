"""Ingest order files as they land: validate, quarantine bad rows, append good ones.

The stream reads Parquet files with the declared order schema. Each
micro-batch writes its valid rows and its quarantined rows (with a reason)
to folders named by the batch id, replacing any earlier attempt of that same
batch. With the checkpoint this makes the output exactly-once: a restart
re-runs at most the unfinished batch, and its rewrite replaces the partial
files instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.plans.quality import ORDER_STATUSES
from marketlens.sources.schemas import RAW_SCHEMAS

BATCH = "batch_id"


def order_problem() -> Column:
    """Why an order row is invalid, or NULL when it is valid."""
    return (F.when(F.col("order_id").isNull(), F.lit("missing order_id"))
            .when(F.col("customer_id").isNull(), F.lit("missing customer_id"))
            .when(F.col("order_purchase_timestamp").isNull(), F.lit("missing order_purchase_timestamp"))
            .when(F.col("order_status").isNull() | ~F.col("order_status").isin(*ORDER_STATUSES),
                  F.lit("unknown order_status")))


def _write_batch(valid_target: str, quarantine_target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("_problem", order_problem())
        checked.where(F.col("_problem").isNull()).drop("_problem") \
            .write.mode("overwrite").parquet(f"{valid_target}/{BATCH}={batch_id}")
        checked.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason") \
            .write.mode("overwrite").parquet(f"{quarantine_target}/{BATCH}={batch_id}")
    return write


def start_order_ingest(spark: SparkSession, landing: str, valid_target: str, quarantine_target: str,
                       checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream over ``landing``; returns the StreamingQuery.

    ``available_now`` processes what has landed and stops; otherwise the
    stream keeps running and picks up new files as they arrive.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(_write_batch(valid_target.rstrip("/"), quarantine_target.rstrip("/")))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_orders(spark: SparkSession, valid_target: str) -> DataFrame:
    """The raw orders table appended by the stream, in the declared column order."""
    cols = [f.name for f in RAW_SCHEMAS["shop_orders"].fields]
    schema = StructType([*RAW_SCHEMAS["shop_orders"].fields, StructField(BATCH, LongType())])
    return spark.read.schema(schema).parquet(valid_target).select(*cols)
