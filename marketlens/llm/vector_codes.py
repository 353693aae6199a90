"""Compress vectors to a few small codes each by product quantization with ball k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

LARGEST = 1 << 24  # up to here, squared distances and sums stay exact in 64 bits


def nearest(points: np.ndarray, entries: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``points`` and its squared distance; of equally near ones the first.

    ``guess`` names an entry for each point; any will do, a near one saves
    work. The points of an entry form a ball around it. Only entries less
    than twice the ball's radius away can be nearer to any of them: these are
    its neighbours. Points closer to their entry than half the way to its
    first neighbour are stable and need no search. The others lie in rings:
    beyond half the way to the k-th neighbour, the first k are candidates.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, -1)  # an entry comes first in its own list
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    apart = np.take_along_axis(apart, order, axis=1)
    found, error = guess.copy(), ((points - entries[guess]) ** 2).sum(axis=1)
    radius = np.zeros(len(entries), dtype=np.int64)
    np.maximum.at(radius, guess, error)
    neighbours = (apart <= 4 * radius[:, None]).sum(axis=1)
    reach, rest = 4 * error, np.flatnonzero(neighbours[guess] > 0)
    for ring in range(neighbours.max(initial=0)):
        rest = rest[(neighbours[guess[rest]] > ring) & (apart[guess[rest], ring] <= reach[rest])]
        rival = order[guess[rest], ring]
        distance = ((points[rest] - entries[rival]) ** 2).sum(axis=1)
        nearer = (distance < error[rest]) | ((distance == error[rest]) & (rival < found[rest]))
        found[rest[nearer]], error[rest[nearer]] = rival[nearer], distance[nearer]
    return found, error


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors as an array of (row, part, component)."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(batch.num_rows, parts, -1)


def _assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = _points(batch, len(books))
    guess = np.frombuffer(b"".join(batch.column("guess").to_pylist()), dtype=np.uint8).reshape(points.shape[:2]).astype(np.int64)
    pairs = [nearest(points[:, part], book, guess[:, part]) for part, book in enumerate(books)]
    return points, np.stack([found for found, _ in pairs], axis=1), np.stack([error for _, error in pairs], axis=1)


def whole_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, without rows that lack a vector or a finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    size = F.size("embedding")
    fits = (size > 0) & (size % parts == 0) & F.forall("embedding", lambda x: F.abs(x.cast("double")) * scale < LARGEST)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", "label", F.when(fits, vector).otherwise(F.raise_error(F.lit(f"a vector is too large or not made of {parts} equal parts"))).alias("vector"))


def fit_codebooks(points: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Move the entries ``first`` (part, entry, component) to the mean of their points, ``rounds`` times.

    Means are rounded down; an entry without points stays. Each round reads
    the stored ``points`` once and sends one sum per component to the driver.
    """
    books = first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)  # the last column counts the points
        for batch in batches:
            data, found, _ = _assigned(batch, books)
            counted = np.concatenate([data, np.ones_like(data[..., :1])], axis=2).astype(float)  # exact below 2^53
            for part in range(len(books)):
                sums[part] += ((found[:, part] == np.arange(books.shape[1])[:, None]).astype(float) @ counted[:, part]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    for _ in range(rounds):
        totals = np.zeros(books[..., 0].size * (books.shape[2] + 1), dtype=np.int64)
        for row in points.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            totals[row.place] = row.total
        sums = totals.reshape(*books.shape[:2], -1)
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books)
    return books


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Replace each part of every vector by the number of its nearest codebook entry.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components are
    multiplied by ``scale`` and rounded down, so all sums and distances are
    exact and no result depends on the order of rows. The codebooks start as
    the vectors with the smallest ids (nulls last, equal ids by their
    vectors) and take ``rounds`` rounds of k-means.

    Returns a table with ``vec_id``, ``label``, ``codes`` (one byte per part)
    and ``error`` (squared distances summed over parts), and the codebooks as
    an array of (part, entry, component). Vectors that are null or hold a null
    or infinite component or NaN are left out; without any other, the table
    is empty. Repeated rows count as often as they stand there. Vectors of
    other lengths than the first, and components beyond 4096 at the default
    scale, stop the job.
    """
    whole = whole_vectors(vectors, parts, scale)
    seeds = [row.vector for row in whole.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()]
    if len({len(vector) for vector in seeds}) > 1:
        raise ValueError("vectors differ in length")
    first = np.array(seeds, dtype=np.int64)
    books = first.reshape(len(first), parts, -1).swapaxes(0, 1) if len(first) else np.zeros((parts, 0, 0), dtype=np.int64)

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (pc.list_value_length(batch.column("vector")).to_numpy() != first.shape[1]).any():
                raise ValueError("vectors differ in length")
            points = _points(batch, parts)
            start = np.zeros(len(points), dtype=np.int64)
            codes = np.stack([nearest(points[:, part], book, start)[0] for part, book in enumerate(books)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in codes], pa.binary())], [*batch.schema.names, "guess"])

    points = stored(whole.mapInArrow(guess, whole.select("*").schema.add("guess", "binary")), "vectors")
    books = fit_codebooks(points, books, rounds) if len(first) else books

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, error = _assigned(batch, books)
            packed = pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed, pa.array(error.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    return points.mapInArrow(codes, points.select("vec_id", "label").schema.add("codes", "binary").add("error", "long")), books
