"""The end-to-end run: land the raw tables, gate on row counts, build the warehouse, check it.

This is the order a scheduled load follows. Raw tables are landed by full
replacement; the row-count gate stops the run before anything is built when
a table is off its expected size; the warehouse is built level by level from
the landed copies and stored; the declared checks then run over the stored
tables. Rerunning the whole pipeline replaces every table and gives the same
result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans.quality import quality_report
from marketlens.plans.warehouse import store_warehouse
from marketlens.sources.ingest import (enforce_row_count_gate, land_raw_tables, require_complete, row_count_gate,
                                       table_row_counts)
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.tables import Sources


class LandedSources(Sources):
    """Raw tables as landed by ``land_raw_tables``: one Parquet folder per table."""

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def run_pipeline(spark: SparkSession, source: str, target: str,
                 expected_counts: Mapping[str, int] | None = None, tolerance_pct: float = 1.0,
                 threads: int = 4) -> DataFrame:
    """Land, gate, build and check. Returns the quality report over the stored warehouse.

    ``target`` receives ``raw/<table>`` and ``warehouse/<table>`` folders.
    With ``expected_counts``, a table off by ``tolerance_pct`` or more stops
    the run (naming every such table) before the build starts.
    """
    raw_target = f"{target.rstrip('/')}/raw"
    require_complete(land_raw_tables(spark, source, raw_target))
    landed = LandedSources(spark, raw_target)
    if expected_counts:
        counts = table_row_counts({name: landed.table(name) for name in RAW_TABLES})
        enforce_row_count_gate(row_count_gate(counts, expected_counts, tolerance_pct))
    built = store_warehouse(spark, landed, f"{target.rstrip('/')}/warehouse", threads=threads)
    return quality_report(spark, built)
