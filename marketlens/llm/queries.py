"""Runnable jobs over the tables ``documents``, ``benchmark``, ``labels`` and ``embeddings`` in a folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (byte_pairs, decontamination, filter_audit, language_model, quality_rules, repeated_bytes, sharding,
                            token_counts, toxicity, vector_codes)

SHARD_BYTES = 64 << 20
RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
MOST_TOKENS = 2048


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed share of the documents, by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every document, of 64 MiB of text at most."""
    return sharding.shard_by_size(table(spark, base, "documents"), "doc_id", F.octet_length("text"), SHARD_BYTES)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document by a language model that has read six in seven of them."""
    docs = table(spark, base, "documents")
    return language_model.score_texts(docs, docs.where(_fold(7) != 2)).withColumn("held_out", _fold(7) == 2)


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = repeated_bytes.remove_repeats(table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``ranks`` is the path of the rank file, by default the multilingual one in ``TOKENIZER_DIR``.
    """
    tokens = byte_pairs.read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    encoded = byte_pairs.encode(table(spark, base, "documents").select("doc_id", "text"), tokens).drop("text")
    return byte_pairs.decode(encoded, tokens).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document and whether the learned rules keep it."""
    docs = table(spark, base, "documents")
    verdict = quality_rules.judge(docs, quality_rules.fit_rules(docs, table(spark, base, "labels")))
    return verdict.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    hits = decontamination.benchmark_hits(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that has seen the labels of four in five."""
    docs = table(spark, base, "documents")
    weights, bias = toxicity.fit_toxicity(docs, table(spark, base, "labels").where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, weights, bias).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_compression(spark: SparkSession, base: str) -> DataFrame:
    """Eight codes of four bits for every vector, and how far they are from it."""
    coded, books = vector_codes.compress(table(spark, base, "embeddings"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    code = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.octet_length("codes")), lambda i: F.lower(F.hex(F.substring("codes", i, F.lit(1))))))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five common text filters remove from each language, in every order in which they could be applied.

    A: too few words, B: mostly repeated words, C: many capitals, D: markup or table symbols, E: copy of an earlier text.
    """
    fails = {"A": F.col("n_words") < 200, "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
             "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"), "D": F.col("has_symbol"), "E": F.col("is_copy")}
    marks = table(spark, base, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    facts = filter_audit.text_facts(table(spark, base, "documents")).join(marks, "doc_id", "left")
    return filter_audit.audit_filters(facts, F.col("lang"), fails, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def document_token_counts(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training context.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default the one that ends words in ``TOKENIZER_DIR``.
    """
    counts = token_counts.count_tokens(table(spark, base, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
