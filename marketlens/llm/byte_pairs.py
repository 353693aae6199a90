"""Byte-level BPE: encode texts to token ids and back."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from marketlens.llm.texts import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits that Unicode has had only since version 17. The split library knows them; encoders that follow
# version 16 take them for other characters.
NEWER = ("\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf"
         "\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686"
         "\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128"
         "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
         "\U0002cea2-\U0002cead\U000323b0-\U0003fc3f")
CACHED_PIECES = 400_000
FEW_PIECES = 16
NONE = np.iinfo(np.int64).max
POSITION_BITS = 32


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class Merger:
    """Merges the bytes of many pieces at a time.

    Each piece has a segment tree over its byte positions. A leaf holds the
    rank of the pair that starts there, with the position behind it, so the
    root is the leftmost pair of lowest rank. A merge changes the leaves of
    the pair and of its live neighbours, and the nodes above them.
    """

    def __init__(self, tokens: list[bytes]):
        ids = {token: rank for rank, token in enumerate(tokens)}
        self.single = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {(ids[left] << 32) + ids[right]: rank for rank, token in enumerate(tokens) for cut in range(1, len(token))
                 if (left := token[:cut]) in ids and (right := token[cut:]) in ids}
        self.rank_of = pairs
        self.pairs = pd.Index(np.fromiter(pairs, dtype=np.int64, count=len(pairs)))
        self.ranks = np.append(np.fromiter(pairs.values(), dtype=np.int64, count=len(pairs)), -1)

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        rank = self.ranks[self.pairs.get_indexer((left << 32) + right)]
        return np.where((rank < 0) | (left < 0) | (right < 0), NONE, (rank << POSITION_BITS) + position)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        result: list[bytes] = [b""] * len(pieces)
        sizes = np.array([len(piece) for piece in pieces])
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            step = max(1, (1 << 20) // int(width))
            for start in range(0, len(group), step):
                own = group[start : start + step]
                for place, ids in zip(own, self._merge([pieces[i] for i in own], sizes[own], int(width)), strict=True):
                    result[place] = ids
        return result

    def _merge(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> list[bytes]:
        count = len(pieces)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((count, width + 1), -1, dtype=np.int64)  # the last column stands for "no neighbour"
        ids[:, :width][inside] = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.minimum(np.arange(1, width + 2), width) * np.ones((count, 1), dtype=np.int64)
        before = np.maximum(np.arange(-1, width), -1) * np.ones((count, 1), dtype=np.int64)
        before[:, 0] = width
        tree = np.full((count, 2 * width), NONE, dtype=np.int64)
        tree[:, width:] = self._leaf(ids[:, :-1].ravel(), ids[:, 1:].ravel(), np.tile(np.arange(width), count)).reshape(count, width)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != NONE)
        while len(row) > FEW_PIECES:
            best = tree[row, 1]
            at = best & ((1 << POSITION_BITS) - 1)
            gone = after[row, at]
            following, leading = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = best >> POSITION_BITS, -1
            after[row, at], before[row, following] = following, at
            tree[row, width + gone] = NONE
            tree[row, width + at] = self._leaf(ids[row, at], ids[row, following], at)
            led = leading < width
            tree[row[led], width + leading[led]] = self._leaf(ids[row, leading], ids[row, at], leading)[led]
            nodes = np.stack([width + gone, width + at, np.where(led, width + leading, width + at)])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[row, nodes] = np.minimum(tree[row, 2 * nodes], tree[row, 2 * nodes + 1])
            row = row[tree[row, 1] != NONE]
        for i in row.tolist():
            ids[i] = self._merge_one(ids[i].tolist(), after[i].tolist(), before[i].tolist(), tree[i].tolist(), width)
        ids = ids[:, :width]
        live = ids >= 0
        packed, ends = ids[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
        return [packed[end - 4 * n : end] for end, n in zip(ends.tolist(), live.sum(axis=1).tolist(), strict=True)]

    def _merge_one(self, ids: list[int], after: list[int], before: list[int], tree: list[int], width: int) -> list[int]:
        """The same merges for one piece, without arrays: faster where few pieces are left."""
        def put(position: int, left: int, right: int) -> None:
            rank = self.rank_of.get((left << 32) + right) if left >= 0 and right >= 0 else None
            tree[width + position] = NONE if rank is None else (rank << POSITION_BITS) + position
            node = width + position
            while node > 1:
                node >>= 1
                left_one, right_one = tree[2 * node], tree[2 * node + 1]
                best = left_one if left_one < right_one else right_one
                if tree[node] == best:
                    break
                tree[node] = best

        while tree[1] != NONE:
            at, merged = tree[1] & ((1 << POSITION_BITS) - 1), tree[1] >> POSITION_BITS
            gone = after[at]
            following, leading = after[gone], before[at]
            ids[at], ids[gone] = merged, -1
            after[at], before[following] = following, at
            put(gone, -1, -1)
            put(at, merged, ids[following])
            if leading < width:
                put(leading, ids[leading], merged)
        return ids


@lru_cache(maxsize=1)
def _split():
    """Functions that cut a text into pieces: fast, and right for newer letters too; the third finds those."""
    exact = PATTERN.replace(r" ?\p{L}", rf" ?[\p{{L}}--[{NEWER}]]").replace(r" ?\p{N}", rf" ?[\p{{N}}--[{NEWER}]]").replace(
        r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEWER}])")
    return regex.compile(PATTERN).findall, regex.compile(f"(?V1){exact}").findall, regex.compile(f"[{NEWER}]").search


def cut(texts: list[str | None], known: dict[str, bytes]) -> tuple[list[list[str]], bool]:
    """The pieces of each text, and whether any holds newer letters. Pieces in ``known`` are taken to have none."""
    split, exact, newer = _split()
    pieces = [split(text) if text else [] for text in texts]
    odd = {piece for piece in {piece for own in pieces for piece in own}.difference(known) if not piece.isascii() and newer(piece)}
    return [exact(text) if odd and text and not odd.isdisjoint(own) else own for text, own in zip(texts, pieces, strict=True)], bool(odd)


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``ids`` to the columns of ``docs``: the token ids of ``text``, packed as little-endian 32-bit integers.

    The text is split by ``PATTERN`` and each piece is merged by itself, by
    the ranks in ``tokens`` (see ``read_ranks``); names of special tokens are
    ordinary text. Null and empty texts have no ids. A column that is already
    called ``ids`` is replaced. Each task remembers the pieces it has merged,
    up to a fixed number, and then starts afresh.
    """
    schema = docs.drop("ids").schema.add("ids", "binary")
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    names = schema.names[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = Merger(shared.value), {}
        for block in blocks(batches):
            pieces, odd = cut(block.column("text").to_pylist(), known)
            if len(known) > CACHED_PIECES:
                known.clear()
            new = list({piece for text in pieces for piece in text}.difference(known))
            known.update(zip(new, merger.merge([piece.encode() for piece in new]), strict=True))
            ids = [b"".join(map(known.__getitem__, text)) for text in pieces]
            if odd:
                for piece in filter(_split()[2], new):
                    del known[piece]
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in names), pa.array(ids, pa.binary())], [*names, "ids"])

    return docs.drop("ids").mapInArrow(run, schema)


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``: the bytes that the packed ``ids`` stand for; null ids stand for none."""
    schema = encoded.drop("decoded").schema.add("decoded", "binary")
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    names = schema.names[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, np.frombuffer(ids or b"", dtype="<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(texts, pa.binary())], [*names, "decoded"])

    return encoded.drop("decoded").mapInArrow(run, schema)
