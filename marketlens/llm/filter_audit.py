"""Show what each of several row filters removes, for every order in which they could be applied."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class Node(NamedTuple):
    """A filter, the diagrams of the rows that pass and fail it, and how many rows (and marked rows) come here."""

    filter: int
    passed: Node | None
    failed: Node | None
    weight: tuple[int, ...]


class Diagram:
    """A decision diagram over the masks of failed filters; equal parts of it are one node.

    Level k of the diagram tests the k-th filter of ``order``. Swapping two
    neighbouring levels touches only these, so all orders are reached one
    swap at a time without going back to the masks.
    """

    def __init__(self, weights: dict[int, tuple[int, ...]], n_filters: int):
        self.nodes: dict[tuple, Node] = {}
        self.order = list(range(n_filters))
        nothing = tuple(0 for _ in next(iter(weights.values())))
        level = [self.nodes.setdefault((weight,), Node(-1, None, None, weight))
                 for weight in (weights.get(mask, nothing) for mask in range(1 << n_filters))]
        for bit in reversed(self.order):
            level = [self._join(bit, passed, failed) for passed, failed in zip(level[: 1 << bit], level[1 << bit :], strict=True)]
        self.root = level[0]

    def _join(self, bit: int, passed: Node, failed: Node) -> Node:
        key = (bit, id(passed), id(failed))
        if key not in self.nodes:
            self.nodes[key] = Node(bit, passed, failed, tuple(map(add, passed.weight, failed.weight)))
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below."""
        self.order[level : level + 2] = self.order[level + 1], self.order[level]
        done: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if id(node) not in done:
                yes, no = node.passed, node.failed
                done[id(node)] = (self._join(node.filter, swapped(yes, depth - 1), swapped(no, depth - 1)) if depth else
                                  self._join(yes.filter, self._join(node.filter, yes.passed, no.passed), self._join(node.filter, yes.failed, no.failed)))
            return done[id(node)]

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path of rows that pass everything: each filter with the weights it keeps and removes."""
        node = self.root
        while node.passed:
            yield node.filter, node.passed.weight, node.failed.weight
            node = node.passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places at which to swap neighbours, one after another, to see every order of ``n`` items once."""
    if n > 1:
        down, inner = True, neighbour_swaps(n - 1)
        while True:
            yield from reversed(range(n - 1)) if down else range(n - 1)
            place = next(inner, None)
            if place is None:
                return
            yield place + down
            down = not down


def audit_part(names: str, weights: dict[int, tuple[int, ...]]) -> pd.DataFrame:
    """One row per order of the filters and step, from the weights of each set of failed filters."""
    diagram, rows = Diagram(weights, len(names)), []
    for place in [None, *neighbour_swaps(len(names))]:
        if place is not None:
            diagram.swap(place)
        order = "".join(names[bit] for bit in diagram.order)
        rows += [(order, step, names[bit], kept[0], *removed) for step, (bit, kept, removed) in enumerate(diagram.steps(), 1)]
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *range(len(rows[0]) - 5)])
    first, last = (found[found["step"] == step].groupby("filter")["removed"].first() for step in (1, len(names)))
    found["redundant"] = found["filter"].map(first) - found["removed"]  # as the first one, a filter removes all that fail it
    found["unique_fails"] = found["filter"].map(last)  # as the last one, only what passed all others
    found["shapley"] = found.groupby("filter")["removed"].transform("sum")
    return found


def audit_filters(rows: DataFrame, part: Column, fails: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """What each filter removes from each part of ``rows``, in every order of the filters.

    ``fails`` maps a one-letter name to the condition under which a row fails
    that filter; a null condition counts as passed. Returns one row per part,
    order and step with ``kept`` and ``removed`` rows, ``redundant`` (fail
    this filter, but were removed before), ``unique_fails`` (fail this filter
    only), ``shapley`` (what this filter removes, summed over all orders) and,
    under each name in ``marks``, the removed rows for which its condition
    holds. A null part is the empty string; an empty table gives no rows.

    Rows are first counted per part and set of failed filters, so that a part
    has at most 2 to the power of ``len(fails)`` counts, whatever its size.
    """
    names = "".join(fails)
    if len(set(names)) != len(fails) or not 0 < len(fails) <= 7:
        raise ValueError("fails takes 1 to 7 filters with names of one letter")
    mask = reduce(add, [F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(fails.values())])
    weights = F.array(F.count("*"), *(F.count_if(F.col(f"mark_{i}")) for i in range(len(marks))))
    counts = (rows.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), *(mark.alias(f"mark_{i}") for i, mark in enumerate(marks.values())))
              .groupBy("part", "mask").agg(weights.alias("weights")).groupBy("part").agg(F.collect_list(F.struct("mask", "weights")).alias("counts")))
    columns = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    order = ["filter_order", "step", *columns[:4], *range(len(marks)), "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = audit_part(names, {entry["mask"]: tuple(entry["weights"]) for entry in row["counts"]})
                table = [pa.array([row["part"]] * len(found)), *(pa.array(found[name].astype("int32") if name == "step" else found[name]) for name in order)]
                yield pa.RecordBatch.from_arrays(table, ["part", "filter_order", "step", *columns])

    return counts.mapInArrow(run, ", ".join(["part string, filter_order string, step int", *(f"`{name}` long" for name in columns)]))


def text_facts(docs: DataFrame) -> DataFrame:
    """What common filters ask of each whole ``text``: one row per row of ``docs``, with ``doc_id`` and ``lang``.

    ``n_words`` and ``n_distinct`` count words between ASCII white space,
    ``n_capitals`` the letters A to Z, ``n_chars`` code points; ``has_symbol``
    tells of any of ``#$%&*|``, and ``is_copy`` whether a smaller ``doc_id``
    has the same text. A null text is empty. A row without an id is no copy,
    nor is any other row a copy of it. The facts are stored first, so texts
    are read once and no join moves them.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")
    facts = stored(docs.select("doc_id", "lang", F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
                               F.regexp_count(text, F.lit("[A-Z]")).alias("n_capitals"), F.char_length(text).alias("n_chars"),
                               text.rlike("[#$%&*|]").alias("has_symbol"), F.unhex(F.sha2(text, 256)).alias("digest")), "text-facts")
    firsts = facts.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    return facts.join(firsts, ["doc_id", "digest"], "left").withColumn("is_copy", F.col("is_first").isNull() & F.col("doc_id").isNotNull()).drop("digest", "is_first")
