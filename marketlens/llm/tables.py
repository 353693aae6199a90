"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.tables import global_rank
from marketlens.session import shared_dir

ROW = "_row_number"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new shared folder and read it from there.

    Later steps then start from files that every executor sees, so they
    neither repeat the work nor depend on the executors that did it.
    """
    path = shared_dir(table.sparkSession, "llm", f"{name}-{uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row_number``, which tells all rows apart and follows the order of ``doc_id``.

    It is the ``doc_id`` itself where that is never null and never repeated.
    Otherwise the rows are numbered, those without an id last, and stored, so
    that every reader sees the same numbers.
    """
    ids = F.col("doc_id").cast("long")
    if docs.groupBy(ids.alias("id")).agg(F.count("*").alias("n")).where("n > 1 OR id IS NULL").isEmpty():
        return docs.withColumn(ROW, ids)
    rows = stored(docs.withColumn("_arrival", F.monotonically_increasing_id()), "rows")
    ranks = global_rank(rows.select("doc_id", "_arrival"), [F.asc_nulls_last("doc_id"), F.col("_arrival")], ROW)
    return stored(rows.join(ranks.select("_arrival", ROW), "_arrival").drop("_arrival"), "numbered-rows")
