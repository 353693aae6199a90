"""Loading the review export: quoted text with line breaks, doubled quotes and stray lines.

Every field is read as text; '' and 'NA' stay text. Lines that do not parse
into the expected columns go to a reject table with their raw text, and the
good rows are landed as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = ("review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp")
CORRUPT = "_corrupt_record"
# A text no field can hold, so no field is ever read as NULL: blanks stay ''.
NEVER_NULL = "\u0000\u0001never-null\u0001\u0000"


# A field that ends in its line, and one whose quotes are still open there.
QUOTED = '"[^"]*+(?:""[^"]*+)*+'
CLOSED = f'(?:{QUOTED}"[^,]*+|[^",][^,]*+)?+,'
OPEN = rf"(?:{CLOSED})*+{QUOTED}\z"


def _running(rows: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Whether quotes are open after each row and all before it: ``shut`` if they were closed at first, ``open`` if they were open."""
    so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = rows.withColumn("turns", F.sum(((F.col("shut") == 1) & (F.col("open") == 0)).cast("int")).over(so_far))
    known = F.last(F.when(F.col("shut") == F.col("open"), (F.col("shut") + F.col("turns")) % 2), ignorenulls=True).over(so_far)
    after = lambda first: ((F.coalesce("known", F.lit(first)) + F.col("turns")) % 2).cast("int")
    return turns.withColumn("known", known).withColumns({"shut": after(0), "open": after(1)}).drop("turns", "known")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of quoted text files as ``record``, without each file's header.

    Line breaks in quotes belong to their record. Files are read in splits:
    each split is followed once as if it began outside quotes and once as if
    it began inside, and one row per split then tells which is true.
    """
    split = ["file", "start"]
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value",
        F.col("value").rlike(rf"\A{OPEN}").cast("int").alias("shut"),
        F.col("value").rlike(rf'\A[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+,{OPEN})').cast("int").alias("open"))
    in_split = Window.partitionBy(*split).orderBy("at")
    lines = _running(lines, split, "at").withColumns({f"{name}_before": F.lag(name, 1, first).over(in_split) for name, first in (("shut", 0), ("open", 1))})
    splits = lines.groupBy(*split).agg(
        F.max_by("shut", "at").alias("shut"), F.max_by("open", "at").alias("open"), F.min(F.when(~F.col("value").isin("", "\r"), F.col("at"))).alias("head"),
        *[F.max(F.when(F.col(f"{name}_before") == 0, F.col("at"))).alias(f"{name}_last") for name in ("shut", "open")])
    in_file = Window.partitionBy("file").orderBy("start")
    splits = (_running(splits, ["file"], "start").withColumn("inside", F.lag("shut", 1, 0).over(in_file))
              .withColumn("last", F.when(F.col("inside") == 0, F.col("shut_last")).otherwise(F.col("open_last")))
              .select(*split, "inside", F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                      F.first("head", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("header")))
    begins = F.when(F.col("inside") == 0, F.col("shut_before")).otherwise(F.col("open_before")) == 0
    own = F.last(F.when(begins, F.col("at")), ignorenulls=True).over(in_split.rowsBetween(Window.unboundedPreceding, 0))
    parts = F.sort_array(F.collect_list(F.struct("start", "at", "value")))
    return (lines.join(F.broadcast(splits), split).withColumn("first", F.coalesce(own, "earlier")).where("first <> header")
            .groupBy("first").agg(F.regexp_replace(F.array_join(parts["value"], "\n"), r"\r\z", "").alias("record")).where("record <> ''").select("record"))


def load_messy_csv(spark: SparkSession, path: str, columns: Sequence[str], good_target: str,
                   reject_target: str, staging_target: str) -> DataFrame:
    """Read a quoted, multi-line CSV as text and split it into good rows and rejects.

    Parsed rows are written once to ``staging_target`` (Spark cannot query
    the corrupt-record column of a CSV scan by itself), then split: rows
    without a parse error go to ``good_target``, the rest to
    ``reject_target`` as raw_text. A multi-line file cannot be split, so
    parallelism comes from the number of files. Returns the good rows.
    """
    schema = ", ".join(f"`{c}` STRING" for c in (*columns, CORRUPT))
    options = {"multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "nullValue": NEVER_NULL, "emptyValue": ""}
    parsed = read_records(spark, path).select(F.from_csv("record", schema, options).alias("row")).select("row.*")
    parsed.write.mode("overwrite").parquet(staging_target)
    landed = spark.read.parquet(staging_target)
    landed.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_text")) \
        .write.mode("overwrite").parquet(reject_target)
    landed.where(F.col(CORRUPT).isNull()).select(*columns).write.mode("overwrite").parquet(good_target)
    return spark.read.parquet(good_target)
