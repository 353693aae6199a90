"""Whole-array arithmetic on the texts of Arrow batches, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 1 << 18
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, so that arrays over the bytes stay small.

    ``column`` has the texts or their sizes. A longer text forms a run of its own; no row is dropped.
    """
    for batch in batches:
        values = batch.column(column)
        sizes = pc.fill_null(values if pa.types.is_integer(values.type) else pc.binary_length(values), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()  # the worker process lives on for later stages


def text_bytes(column: pa.Array) -> list[bytes]:
    """Each text in UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes end to end, and where each text begins (with the total length last)."""
    limits = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(text) for text in texts], out=limits[1:])
    return np.frombuffer(b"".join(texts), dtype=np.uint8), limits


def word_limits(is_word: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; a word never crosses from one text into the next."""
    cut = np.zeros(len(is_word) + 1, dtype=bool)
    cut[limits] = True
    after = np.concatenate([[False], is_word[:-1]]) & ~cut[:-1]
    before = np.concatenate([is_word[1:], [False]]) & ~cut[1:]
    return np.flatnonzero(is_word & ~after), np.flatnonzero(is_word & ~before) + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


LONG_SPAN = 256


class Spans:
    """64-bit hashes of any spans of a byte array: equal bytes give equal hashes, wherever they stand.

    The sums modulo 2^64 can't tell some regular strings of a few hundred
    letters apart, so longer spans are hashed by themselves.
    """

    def __init__(self, data: np.ndarray):
        self.data = data
        bits = max(19, int(len(data)).bit_length())
        self.inverse = _powers(pow(BASE, -1, 1 << 64), bits)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers(BASE, bits)[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
        for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
            found[i] = xxh3_64_intdigest(self.data[starts[i] : ends[i]])
        return found

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` bytes, by first byte."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length : length + count] - self.sums[:count]) * self.inverse[:count])


def window_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbouring values, by first position."""
    done = 1
    while done < length and len(values):
        step = min(done, length - done)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values
