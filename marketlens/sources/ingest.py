"""Landing raw tables and gating the load on row counts.

Each raw table is read with its declared schema and replaces its earlier copy
whole; a rerun, or a restart after a stop part way, leaves exactly one copy
of each table. Only counts (one number per table) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources.tables import load_csv, read_raw

# Tables that arrive as plain CSV; review texts have a loader of their own.
CSV_TABLES = tuple(name for name in RAW_TABLES if name != "order_reviews")
HEADERLESS = ("category_translation",)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (repeated rows and all-NULL rows included).

    Each count is a metadata-only scan for Parquet; the counts are unioned
    into one result and computed in one job.
    """
    return _union([df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def land_raw_tables(spark: SparkSession, source: str, target: str,
                    names: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Read each raw table with its declared schema and write it to ``<target>/<name>`` by full replacement.

    Returns table_name, row_count (rows read), written_count (rows read back
    from the written table) and passed (the two are equal).
    """
    read_counts, written_counts = {}, {}
    for name in names:
        df = read_raw(spark, source, name)
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        read_counts[name] = df
        written_counts[name] = spark.read.parquet(path)
    read = table_row_counts(read_counts)
    written = table_row_counts(written_counts).withColumnRenamed("row_count", "written_count")
    return read.join(written, "table_name").select(
        "table_name", "row_count", "written_count", (F.col("row_count") == F.col("written_count")).alias("passed"))


def land_csv_tables(spark: SparkSession, source: str, target: str, names: Sequence[str] = CSV_TABLES) -> DataFrame:
    """Load ``<source>/<name>.csv`` with each raw table's declared types and replace ``<target>/<name>`` whole.

    All files have a header line but those of the category map, whose columns
    are named by position. Returns table_name, row_count, null_values and
    text_characters (Unicode code points of all text) of what was stored.
    """
    reports = []
    for name in names:
        path = f"{target.rstrip('/')}/{name}"
        load_csv(spark, f"{source.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], header=name not in HEADERLESS).write.mode("overwrite").parquet(path)
        stored = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
        add_up = lambda parts: F.coalesce(F.sum(sum(parts, F.lit(0).cast("bigint"))), F.lit(0))
        reports.append(stored.agg(
            F.count("*").alias("row_count"), add_up([F.col(c).isNull().cast("int") for c in stored.columns]).alias("null_values"),
            add_up([F.coalesce(F.char_length(c), F.lit(0)) for c, kind in stored.dtypes if kind == "string"]).alias("text_characters"))
            .select(F.lit(name).alias("table_name"), "*"))
    return _union(reports)


def require_complete(report: DataFrame) -> DataFrame:
    """Return the report of ``land_raw_tables``, or fail naming every table that was not written whole."""
    if lost := sorted(row.table_name for row in report.where("NOT passed").collect()):
        raise RuntimeError(f"rows written differ from rows read: {', '.join(lost)}")
    return report


def row_count_gate(counts: DataFrame, expected: Mapping[str, int], tolerance_pct: float = 1.0) -> DataFrame:
    """Compare actual row counts with expected ones.

    ``counts`` has table_name, row_count. One row per table: expected_count,
    actual_count, deviation_pct = 100 * |actual - expected| / expected and
    passed (deviation under ``tolerance_pct``; exactly the tolerance fails).
    """
    spark = counts.sparkSession
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "table_name string, expected_count bigint")
    joined = exp.join(counts.select("table_name", F.col("row_count").alias("actual_count")), "table_name", "left")
    actual = F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint")
    dev = F.try_divide(F.abs(actual - F.col("expected_count")).cast("double") * 100.0,
                       F.col("expected_count").cast("double"))
    return joined.select("table_name", "expected_count", actual.alias("actual_count"), dev.alias("deviation_pct"),
                         F.coalesce(dev < tolerance_pct, F.lit(False)).alias("passed"))


class RowCountGateError(RuntimeError):
    """Raised when one or more tables are off their expected row counts."""


def enforce_row_count_gate(report: DataFrame) -> None:
    """Fail when any table did not pass, naming every such table at once."""
    failed = report.where(~F.col("passed")).select("table_name", "expected_count", "actual_count",
                                                   "deviation_pct").collect()
    if failed:
        detail = "; ".join(f"{r.table_name}: expected {r.expected_count}, found {r.actual_count} "
                           f"({r.deviation_pct:.2f}% off)" for r in sorted(failed))
        raise RowCountGateError(f"row-count gate failed for {len(failed)} table(s): {detail}")
