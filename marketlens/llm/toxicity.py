"""Score texts for toxicity with a sparse linear model over hashed word pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import Spans, blocks, joined, mix, text_bytes, word_limits

LABELLED_ROWS = 16_000
FEATURE_BITS = 22
LETTERS = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, neighbouring pairs and pairs with one word skipped, each with the number of its text."""
    data, limits = joined(texts)
    data = LOWER[data]
    starts, ends = word_limits(LETTERS[data], limits)
    words = Spans(data).hashes(starts, ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, limits)))
    found, owner = [words], [text_of]
    for gap in (1, 2):
        own = np.flatnonzero(text_of[gap:] == text_of[:-gap])
        found.append(mix(mix(words[own] + np.uint64(gap)) + words[own + gap]))
        owner.append(text_of[own])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owner)


def learn_weights(rows: list[np.ndarray], toxic: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0,
                  l2: float = 0.1, passes: int = 4) -> tuple[np.ndarray, float]:
    """FTRL-proximal logistic regression: ``rows`` hold the features present in each text.

    Every weight has its own learning rate, which falls as its gradients add
    up, and stays exactly 0 until they outgrow ``l1``. Returns the weights
    and the intercept, which is not held back.
    """
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        held = np.where(at == bias, 0.0, l1) if isinstance(at, np.ndarray) else l1
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - held, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for row, label in zip(rows, toxic, strict=True):
            at = np.append(row, bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return weights(slice(0, bias)).astype(np.float32), float(weights(np.array([bias]))[0])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> tuple[np.ndarray, float]:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts they mark; nothing but the text is an input.

    At most ``max_rows`` labelled documents are read, chosen by a hash of
    their id. Without any, all weights are 0 and every score is a half.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, owner = features(text_bytes(block.column("text")))
            present = [np.unique(found[owner == i]).astype("<u4").tobytes() for i in range(block.num_rows)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("toxic"), pa.array(present, pa.binary())], ["doc_id", "toxic", "features"])

    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(run, "doc_id long, toxic int, features binary")
    table = marked.orderBy(F.xxhash64("doc_id"), "features").toArrow()
    rows = [np.frombuffer(row, dtype="<u4").astype(np.int64) for row in table["features"].to_pylist()]
    return learn_weights(rows, table["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of every whole text.

    A feature counts once, however often it occurs. Null and empty texts get
    the score of a text without any known feature.
    """
    used = np.flatnonzero(weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, weights[used]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weight[shared.value[0]] = shared.value[1]
        for block in blocks(batches):
            found, owner = features(text_bytes(block.column("text")))
            known = np.flatnonzero(weight[found])
            once = np.unique((owner[known] << FEATURE_BITS) + found[known])
            total = np.bincount(once >> FEATURE_BITS, weight[once & ((1 << FEATURE_BITS) - 1)], minlength=block.num_rows) + bias
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
