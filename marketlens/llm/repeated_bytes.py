"""Remove long byte strings that an earlier document already has.

Every window of ``WINDOW`` bytes belongs to the bucket of its anchor: the
substring of ``ANCHOR`` bytes with the lowest hash inside it. Equal windows
have equal anchors, so a repeat never hides in two buckets, and neighbouring
windows mostly share one. The windows of one bucket are put in order at a
time, which is all the memory a task needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.texts import Spans, blocks, joined, text_bytes, window_minimum

WINDOW = 50
ANCHOR = 20
SPAN = "struct<first: long, last: long>"


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: its hash, first byte of the run, byte after it, number of the text.

    Hashes have 48 bits, which take less room in shuffles. Anchors that share
    one by chance only cost work, as their windows are compared by others.
    """
    data, limits = joined(texts)
    hashes = Spans(data).windows(ANCHOR)
    place = np.uint64(max(1, int(len(data)).bit_length()))
    ordered = (hashes >> place << place) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (window_minimum(ordered, WINDOW - ANCHOR + 1) & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(limits))[: len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= limits[text_of + 1])
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (anchor[whole[1:]] != anchor[whole[:-1]]) | (text_of[whole[1:]] != text_of[whole[:-1]])
    first = np.flatnonzero(new)
    starts, ends = whole[first], whole[np.append(first[1:], len(whole))[: len(first)] - 1] + WINDOW
    return (hashes[anchor[starts]] >> np.uint64(16)).view(np.int64), starts, ends, text_of[starts]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress every text by itself, which takes about half the room of a shuffle's own compression."""
    codec = pa.Codec("zstd")
    for block in blocks(batches):
        texts = text_bytes(block.column("text"))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("digest"), pa.array([len(text) for text in texts], pa.int64()),
                                          pa.array([codec.compress(text, asbytes=True) for text in texts], pa.binary())], ["doc_id", "digest", "n_bytes", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    codec = pa.Codec("zstd")
    for block in blocks(batches, "n_bytes"):
        sizes, packed = block.column("n_bytes").to_pylist(), block.column("packed").to_pylist()
        yield block, [codec.decompress(text, size, asbytes=True) if size else b"" for text, size in zip(packed, sizes, strict=True)]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in _unpacked(batches):
        anchor, _, _, text = anchored_runs(texts)
        order = np.lexsort((anchor, text))
        anchor, text = anchor[order], text[order]
        once = np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))[: len(anchor)]
        anchor, text = anchor[once], text[once]
        yield pa.RecordBatch.from_arrays([pa.array(anchor), block.column("doc_id").take(pa.array(text))], ["anchor", "doc_id"])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all runs whose anchor is in the row's list ``shared``."""
    for block, texts in _unpacked(batches):
        data, limits = b"".join(texts), joined(texts)[1]
        anchor, starts, ends, text = anchored_runs(texts)
        lists = block.column("shared")
        listed = np.unique(lists.flatten().to_numpy(zero_copy_only=False))
        used = listed[np.minimum(np.searchsorted(listed, anchor), len(listed) - 1)] == anchor
        anchor, starts, ends, text = anchor[used], starts[used], ends[used], text[used]
        pieces = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(anchor), *(block.column(name).take(pa.array(text)) for name in ("doc_id", "version")),
                                          pa.array(starts - limits[text]), pa.array(pieces, pa.binary())], ["anchor", "doc_id", "version", "first", "piece"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs in order of anchor and document: the spans of windows that a smaller document has.

    The first owner of each window is remembered only while its bucket lasts.
    """
    last, known, owners = None, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, version, first = (batch.column(name).to_numpy() for name in ("anchor", "doc_id", "version", "first"))
        if anchor[0] != last:
            known, owners = known[:0], owners[:0]
        data, limits = joined(text_bytes(batch.column("piece")))
        hashes = Spans(data).windows(WINDOW)
        row = np.repeat(np.arange(len(doc)), np.diff(limits))[: len(hashes)]
        at = np.flatnonzero(np.arange(len(hashes)) + WINDOW <= limits[row + 1])
        keys, holders = np.concatenate([known, hashes[at]]), np.concatenate([owners, doc[row[at]]])
        distinct, index, group = np.unique(keys, return_index=True, return_inverse=True)
        repeated = at[(holders[index][group] < holders)[len(known):]]
        new = np.ones(len(repeated), dtype=bool)
        new[1:] = (np.diff(repeated) != 1) | (np.diff(row[repeated]) != 0)
        begin = np.flatnonzero(new)
        starts, ends = repeated[begin], repeated[np.append(begin[1:], len(repeated))[: len(begin)] - 1] + WINDOW
        offset = first[row[starts]] - limits[row[starts]]
        yield pa.RecordBatch.from_arrays([pa.array(doc[row[starts]]), pa.array(version[row[starts]]), pa.array(starts + offset), pa.array(ends + offset)],
                                         ["doc_id", "version", "first", "last"])
        last = anchor[-1]
        open_bucket = np.concatenate([np.full(len(known), anchor[0]), anchor[row[at]]])[index] == last
        known, owners = distinct[open_bucket], holders[index][open_bucket]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in _unpacked(batches):
        kept, spans = [], []
        for text, copy, found in zip(texts, block.column("is_copy").to_pylist(), block.column("spans").to_pylist(), strict=True):
            merged: list[dict[str, int]] = [{"first": 0, "last": len(text)}] if copy and len(text) >= WINDOW else []
            for span in sorted(found or [], key=lambda span: span["first"]):
                if merged and span["first"] <= merged[-1]["last"]:
                    merged[-1]["last"] = max(merged[-1]["last"], span["last"])
                else:
                    merged.append(span)
            ends = [0, *(span["last"] for span in merged)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, [*(span["first"] for span in merged), len(text)], strict=True)))
            spans.append(merged)
        removed = pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("n_bytes"), removed, pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 50-byte string that also starts in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the spans cut out, in order
    and apart from each other) and ``kept`` (the bytes left). Strings are
    judged on the texts as given. Null and empty texts have no bytes; texts
    under 50 bytes stay whole; repeats inside one document stay. Rows with
    one doc_id count as one document, each cut by its own text, and rows without any are left out, as
    their order is not defined.

    Anchors that only one document has are dropped before any text moves, and
    of whole copies only the first takes part in the search.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text).select("*", F.md5("text").alias("digest"))
    copies = texts.select("doc_id", "digest").distinct()
    version = F.row_number().over(Window.partitionBy("doc_id").orderBy("digest"))
    first = copies.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    copies = stored(copies.join(first, "digest").select(
        "doc_id", "digest", (F.col("first_doc") < F.col("doc_id")).alias("is_copy"), version.alias("version")), "copies")
    # With the filter, the three joins below ask for the same texts in the same order and share one shuffle.
    texts = texts.mapInArrow(_packed, "doc_id long, digest string, n_bytes long, packed binary").where("doc_id IS NOT NULL AND digest IS NOT NULL")
    bucket = Window.partitionBy("anchor")
    searched = texts.join(copies.where("NOT is_copy"), ["doc_id", "digest"], "left_semi")
    anchors = (searched.mapInArrow(_anchors, "anchor long, doc_id long")
               .withColumns({"low": F.min("doc_id").over(bucket), "high": F.max("doc_id").over(bucket)}).where("low < high"))
    lists = anchors.groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
    runs = texts.join(copies.where("NOT is_copy").join(lists, "doc_id"), ["doc_id", "digest"]).mapInArrow(
        _shared_runs, "anchor long, doc_id long, version int, first long, piece binary")
    spans = (runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(_repeats, "doc_id long, version int, first long, last long")
             .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    return texts.join(copies.join(spans, ["doc_id", "version"], "left"), ["doc_id", "digest"], "left").mapInArrow(
        _kept, f"doc_id long, n_bytes long, removed array<{SPAN}>, kept binary")
