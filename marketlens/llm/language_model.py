"""Score texts with a byte-level language model: prediction by partial matching (PPM)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.texts import Spans, blocks, joined, mix, text_bytes, word_limits

CONTEXT_BYTES = 6
PAD = b"\n" * CONTEXT_BYTES
SHORT_BYTES = 2
DISCOUNT = 0.5
MODEL_SHARE = 1 << 22
FREQUENT_RUNS = 1 << 21
BUCKET_RUNS = 1 << 16
MERGE_ABOVE = 1 << 21


def normal_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with a space between them and a line feed at the end, behind the padding that opens a text."""
    return joined([PAD + b" ".join(text.lower().split()) + b"\n" for text in text_bytes(column)])


def grams(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the bytes before it, latest first, in one integer; and where each text's begin."""
    keys = np.zeros(len(data), dtype=np.int64)
    for back in range(CONTEXT_BYTES + 1):
        keys[back:] |= data[: len(data) - back].astype(np.int64) << 8 * (CONTEXT_BYTES - back)
    predicted = np.ones(len(data), dtype=bool)
    predicted[(limits[:-1, None] + np.arange(CONTEXT_BYTES)).ravel()] = False
    return keys[predicted], limits - CONTEXT_BYTES * np.arange(len(limits))


def word_hashes(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where each text's begin."""
    starts, ends = word_limits((data != 32) & (data != 10), limits)
    return Spans(data).hashes(starts, ends).view(np.int64), np.searchsorted(starts, limits)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def corpus_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) and each run of bytes occurs: ``is_word``, ``key``, ``n``.

    Each task adds up its own counts before they are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[bool, list] = {True: [], False: []}

        def flush(kind: bool) -> pa.RecordBatch:
            keys, counts = _merged(parts[kind])
            parts[kind].clear()
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind)), pa.array(keys), pa.array(counts)], ["is_word", "key", "n"])

        for block in blocks(batches):
            texts = normal_texts(block.column("text"))
            for kind, keys in ((True, word_hashes(*texts)[0]), (False, grams(*texts)[0])):
                parts[kind].append(np.unique(keys, return_counts=True))
                if sum(len(part[0]) for part in parts[kind]) > MERGE_ABOVE:
                    parts[kind][:] = [_merged(parts[kind])]
                    if len(parts[kind][0][0]) > MERGE_ABOVE // 2:
                        yield flush(kind)
        yield from (flush(kind) for kind in parts if parts[kind])

    return docs.select("text").mapInArrow(run, "is_word boolean, key long, n long").groupBy("is_word", "key").agg(F.sum("n").alias("n"))


@dataclass
class Trie:
    """The context trie as flat tables: a node stands for a byte after a context, keyed by length and bytes."""

    nodes: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_escape: np.ndarray
    log_unseen: float


def _node(length: int, key: np.ndarray) -> np.ndarray:
    return key + (length + 1 << 56)


def levels(keys: np.ndarray, counts: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """The counts of bytes after contexts of each of ``lengths``, from those after the longest."""
    return [_merged([(keys >> 8 * (lengths[-1] - length), counts)]) for length in lengths]


def build_trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
    """Turn the counts of bytes after contexts of 0, 1, 2 ... bytes into log10 probabilities.

    In a context seen N times, a byte seen n times has the probability
    (n - ``DISCOUNT``) / N. The rest is the escape to the next shorter context. There, the bytes that the longer context knows are excluded: they could
    not have caused the escape, so the others share the whole of it.
    """
    nodes, log_p, contexts, log_escape = [], [], [], []
    log_unseen, shorter = -np.log10(256), (np.zeros(0, dtype=np.int64), np.zeros(0))
    for length, (keys, counts) in enumerate(levels):
        own, member = np.unique(keys & ((1 << 8 * length) - 1), return_inverse=True)
        seen, different = np.bincount(member, counts, len(own)), np.bincount(member, minlength=len(own))
        excluded = np.bincount(member, shorter[1][np.searchsorted(shorter[0], keys >> 8)], len(own)) if length else different / 256
        p = (counts - DISCOUNT) / seen[member]
        escape = np.log10(DISCOUNT * different / seen / np.maximum(1 - excluded, 1e-12))
        if length:
            contexts.append(_node(length, own))
            log_escape.append(escape)
        elif len(own):
            log_unseen += float(escape[0])
        nodes.append(_node(length, keys))
        log_p.append(np.log10(p))
        shorter = (keys, p)
    return Trie(*map(np.concatenate, (nodes, log_p, contexts, log_escape)), log_unseen)


def frequent_runs(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent runs, ``FREQUENT_RUNS`` at most, and the log10 probability of the last byte of each."""
    band = F.floor(4 * F.log2("n"))
    least, size = None, 0
    for row in sorted(runs.groupBy(band.alias("band")).count().collect(), reverse=True):
        size += row["count"]
        if size > FREQUENT_RUNS:
            break
        least = row["band"]
    seen = F.sum("n").over(Window.partitionBy(F.col("key").bitwiseAND((1 << 8 * CONTEXT_BYTES) - 1)))
    found = runs.withColumn("log_p", F.log10((F.col("n") - DISCOUNT) / seen)).where(band >= F.lit(least)).select("key", "log_p").toArrow()
    return found["key"].to_numpy(), found["log_p"].to_numpy()


def _dealt(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal runs into buckets by the last bytes of their contexts, so that a bucket has all that follows its contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            keys = lists.flatten().to_numpy()
            values = np.repeat(batch.column("value").to_numpy(), lists.value_lengths().to_numpy())
            near = keys >> 8 * (CONTEXT_BYTES - SHORT_BYTES - 1) & ((1 << 8 * (SHORT_BYTES + 1)) - 1)
            bucket = (mix(near.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            offsets = pa.array(np.append(first, len(keys)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.ListArray.from_arrays(offsets, pa.array(column[order])) for column in (keys, values))],
                                             ["bucket", "keys", "values"])

    return run


def rare_scores(asked: DataFrame, runs: DataFrame) -> DataFrame:
    """Sums of the log10 probabilities of the runs in the lists ``keys``, by ``value``; several for one value.

    Every task holds the part of the trie for one bucket of contexts at a
    time, and the short contexts, of which there are few in any corpus.
    """
    lengths = range(SHORT_BYTES + 1)
    near = runs.groupBy(F.shiftright("key", 8 * (CONTEXT_BYTES - SHORT_BYTES)).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = runs.sparkSession.sparkContext.broadcast(levels(near["key"].to_numpy(), near["n"].to_numpy(), lengths))
    deal = _dealt(1 + runs.count() // BUCKET_RUNS)
    both = [table.mapInArrow(deal, "bucket long, keys array<long>, values array<long>").withColumn("is_asked", F.lit(is_asked))
            for table, is_asked in ((runs.select(F.col("n").alias("value"), F.array("key").alias("keys")), False), (asked, True))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts, scorer = None, [], None
        for batch in batches:
            bucket, is_asked = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("bucket", "is_asked"))
            cuts = np.flatnonzero((np.diff(bucket) != 0) | (is_asked[1:] != is_asked[:-1])) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(bucket)] if len(bucket) else []):
                keys, values = (batch.column(name).slice(start, end - start).flatten().to_numpy() for name in ("keys", "values"))
                if bucket[start] != last:
                    last, parts, scorer = bucket[start], [(np.zeros(0, dtype=np.int64),) * 2], None
                if not is_asked[start]:
                    parts.append((keys, values))
                    continue
                if scorer is None:
                    long = levels(*map(np.concatenate, zip(*parts, strict=True)), range(SHORT_BYTES + 1, CONTEXT_BYTES + 1))
                    scorer = Scorer(build_trie(short.value + long))
                rows, member = np.unique(values, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(member, scorer.log10(keys), len(rows)))], ["value", "log_p"])

    return both[0].union(both[1]).repartition("bucket").sortWithinPartitions("bucket", "is_asked").mapInArrow(run, "value long, log_p double")


class Scorer:
    """Looks texts up in a trie."""

    def __init__(self, trie: Trie):
        self.nodes, self.contexts = pd.Index(trie.nodes), pd.Index(trie.contexts)
        self.log_p, self.log_escape, self.log_unseen = trie.log_p, np.append(trie.log_escape, 0.0), trie.log_unseen

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after its context: from the longest context that knows it."""
        result, left = np.zeros(len(keys)), np.arange(len(keys))
        for length in range(CONTEXT_BYTES, -1, -1):
            key = keys[left] >> 8 * (CONTEXT_BYTES - length)
            at = self.nodes.get_indexer(_node(length, key))
            known = at >= 0
            result[left[known]] += self.log_p[at[known]]
            left, key = left[~known], key[~known]
            if length:
                result[left] += self.log_escape[self.contexts.get_indexer(_node(length, key & ((1 << 8 * length) - 1)))]
        result[left] += self.log_unseen
        return result


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a PPM model of the texts of ``training``.

    Texts are taken as lower-cased words with an end mark. Returns ``doc_id``,
    ``n_tokens`` (words and the end), ``score`` (log10 probability by the
    model) and, to compare, a word count model with one added to each count:
    ``base_score``, ``n_known`` (tokens that occur in training) and
    ``train_tokens``. A null or empty text is only an end mark. Repeated rows
    are scored one by one. Without training texts all bytes are equally likely.

    All counts take part. Those of words that make up one in ``MODEL_SHARE``
    of all or more and of the most frequent runs of bytes are sent to every
    task; the others are joined.
    """
    counts = stored(corpus_counts(training), "counts")
    ends = training.count()
    n_words, different = counts.where("is_word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, vocabulary = n_words + ends, different + (ends > 0)
    frequent = counts.where(F.col("is_word") & (F.col("n") * MODEL_SHARE >= n_words)).select("key", "n").toArrow()
    spark = docs.sparkSession
    runs = counts.where("NOT is_word").select("key", "n")
    shared = spark.sparkContext.broadcast((*frequent_runs(runs), frequent["key"].to_numpy(), frequent["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_p, words, times = shared.value
        known, log_p, words, log_times = pd.Index(known), np.append(log_p, 0.0), pd.Index(words), np.log10(np.append(times, 0) + 1.0)
        for block in blocks(batches):
            texts = normal_texts(block.column("text"))
            keys, limits = grams(*texts)
            at = known.get_indexer(keys)
            score, others = np.add.reduceat(log_p[at], limits[:-1]), at < 0
            ends_of_others = np.concatenate([[0], np.cumsum(others)])[limits].astype(np.int32)
            found, first = word_hashes(*texts)
            at = words.get_indexer(found)
            rows, size = np.repeat(np.arange(block.num_rows), np.diff(first)), block.num_rows
            rare = at < 0
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=size))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), pa.array(np.diff(first) + 1), pa.array(score), pa.array(np.bincount(rows, log_times[at], size).astype(float)),
                pa.array(np.bincount(rows[~rare], minlength=size)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[rare])),
                pa.ListArray.from_arrays(pa.array(ends_of_others), pa.array(keys[others]))],
                ["doc_id", "n_tokens", "log_p", "log_times", "n_frequent", "rare", "rare_runs"])

    schema = "doc_id long, n_tokens long, log_p double, log_times double, n_frequent long, rare array<long>, rare_runs array<long>"
    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare_words = scored.select("row", F.explode("rare").alias("key")).join(counts.where("is_word").select("key", "n"), "key").select(
        "row", F.log10(F.col("n") + 1).alias("more"), F.lit(1).alias("n_rare"), F.lit(0.0).alias("more_log_p"))
    rare_runs = rare_scores(scored.where(F.size("rare_runs") > 0).select(F.col("row").alias("value"), F.col("rare_runs").alias("keys")), runs).select(
        F.col("value").alias("row"), F.lit(0.0).alias("more"), F.lit(0).alias("n_rare"), F.col("log_p").alias("more_log_p"))
    rest = rare_words.union(rare_runs).groupBy("row").agg(*(F.sum(name).alias(name) for name in ("more", "n_rare", "more_log_p")))
    zero = lambda name: F.coalesce(name, F.lit(0))
    base = F.col("log_times") + zero("more") + F.log10(F.lit(ends + 1.0)) - F.col("n_tokens") * F.log10(F.lit(float(tokens + vocabulary + 1)))
    return scored.drop("rare", "rare_runs").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + zero("n_rare") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("log_p") + zero("more_log_p")).alias("score"))
