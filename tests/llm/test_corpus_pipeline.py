"""All stages of the corpus pipeline on a small table, with null and shared ids. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import byte_pairs, decontamination, quality_rules, queries
from marketlens.llm.tables import ROW, numbered


def _words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_every_row_is_judged_by_its_own_text(spark, tmp_path):
    import corpus_pipeline

    passage = _words("shared", 80)
    rows = {
        "plain": (1, _words("plain", 200)), "copy": (2, _words("plain", 200)), "copy without id": (None, _words("plain", 200)), "equal row": (1, _words("plain", 200)),
        "short": (3, "too short"), "same id as short": (3, _words("long", 120)), "null": (4, None),
        "first": (5, f"{_words('one', 100)} {passage}"), "second": (6, f"{_words('two', 100)} {passage} {_words('three', 40)}"), "same id as second": (6, _words("six", 150)),
        "item": (None, f"{_words('item', 30)} {_words('rest', 100)}"), "no id": (None, _words("nobody", 100))}
    docs = spark.createDataFrame([(*row, name, "x") for name, row in rows.items()], "doc_id long, text string, source string, n_words string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, _words("item", 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "ids"]
    left = {row.source: row.text for row in found.collect()}
    plain = {"plain", "copy", "copy without id", "equal row"} & left.keys()
    assert len(plain) == 1 and left.keys() - plain == {"same id as short", "first", "second", "same id as second", "no id"} and found.count() == len(left)
    assert left["second"].split() == f"{_words('two', 100)} {_words('three', 40)}".split()
    assert all(left[name] == rows[name][1] for name in left if name != "second")


def test_rows_are_numbered_in_order_of_their_ids(spark):
    unique = spark.createDataFrame([(7, "a"), (-3, "b")], "doc_id int, text string")
    assert {(row.doc_id, row[ROW]) for row in numbered(unique).collect()} == {(7, 7), (-3, -3)}
    rows = sorted(numbered(spark.createDataFrame([(7, "a"), (None, "b"), (7, "a"), (2, "c"), (None, None)], "doc_id long, text string")).collect(), key=lambda row: row[ROW])
    assert [row.doc_id for row in rows] == [2, 7, 7, None, None] and [row[ROW] for row in rows] == [1, 2, 3, 4, 5]


def test_benchmark_words_of_rows_that_share_an_id(spark):
    item = _words("w", 20)
    docs = spark.createDataFrame([(1, item), (1, "three clean words"), (None, f"x {item}"), (None, None)], "doc_id long, text string")
    found = decontamination.benchmark_hits(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted((row.doc_id is None, row.n_words, row.n_hit, row.item_ids) for row in found) == [(False, 3, 0, []), (False, 20, 20, ["9"]), (True, 0, 0, []), (True, 21, 20, ["9"])]


def test_regular_strings_are_told_apart(spark):
    """Two different lines of 1,024 letters whose sums are equal modulo 2 to the 64th."""
    line = "a"
    while len(line) < 1024:
        line += line.translate(str.maketrans("ab", "ba"))
    other = line.translate(str.maketrans("ab", "ba"))
    counts = quality_rules.text_counts(spark.createDataFrame([(1, f"{line}\n{other}"), (2, f"{line}\n{line}")], "doc_id long, text string"))
    assert {row.doc_id: row.n_dup_lines for row in counts.collect()} == {1: 0, 2: 1}


@pytest.fixture(scope="module")
def encodings():
    tokens = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS))
    return tokens, tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_newer_letters_and_unbroken_text_are_encoded_as_by_the_library(spark, encodings):
    tokens, library = encodings
    texts = ["ա՘", "՘", "՘!", "a՘b ՘", "!\U00032400?", "x" * 300_000, *(chr(c) + "a!" for c in range(0x500, 0x900))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for row in byte_pairs.encode(docs, tokens).withColumn("n", F.lit(1)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text)
