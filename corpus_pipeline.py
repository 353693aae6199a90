"""Prepare ``documents`` for training: filter, deduplicate, decontaminate and tokenize.

Every row is judged by its own text, also where ids are null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, decontamination, fuzzy_passages, quality_rules, simhash
from marketlens.llm.queries import RANKS, table
from marketlens.llm.tables import ROW, numbered, stored


BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Whole texts pass through Python in every stage; fewer of them at a time keep executors well within their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _by_row(rows: DataFrame) -> DataFrame:
    """The texts under their row numbers, so that no two rows count as one document."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` without those whose number is a ``doc_id`` of ``gone``; only the numbers are held in memory."""
    return rows.join(gone.select(F.col("doc_id").alias(ROW)).hint("shuffle_hash"), ROW, "left_anti").drop(ROW)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules learned from ``labels`` reject."""
    _small_batches(spark)
    return quality_rules.kept_rows(docs, quality_rules.fit_rules(docs, table(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    _small_batches(spark)
    rows = numbered(docs)
    return _without(rows, simhash.near_copies(_by_row(rows)).where("doc_id <> component_id")).select(docs.columns)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of documents that an earlier one has; all documents stay."""
    _small_batches(spark)
    rows = numbered(docs)
    cut = fuzzy_passages.remove_passages(rows, fuzzy_passages.repeated_passages(_by_row(rows)), ROW).select(docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with a twentieth of their words or more in ``benchmark``."""
    rows = numbered(docs)
    hits = decontamination.benchmark_hits(_by_row(rows), table(spark, sf_dir, "benchmark"))
    return _without(rows, hits.where(decontamination.is_contaminated())).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and make sure that decoding gives it back."""
    _small_batches(spark)
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    both = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.withColumn("ids", F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("decoded text differs")))).drop("decoded")


STAGES = [("quality rules", quality), ("near copies", near_copies), ("repeated passages", passages), ("benchmark", benchmark), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
