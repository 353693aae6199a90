"""Vector codes, token counts and the filter audit against brute-force versions, on small made-up rows and the sample tables."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import filter_audit, queries, token_counts, vector_codes
from tests.conftest import data_dir

NAN, INF = float("nan"), float("inf")
# Made up for the tests: texts that a tokenizer could cut at other places than white space suggests.
ODD_TEXTS = [None, "", " \n\t", "don't DON'T 'll", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "é ́x \x85y z \x1c", "ΑΣ İ ß ﬁ ½",
             "漢字" * 4000, "a" * 30_000, "12 345.6 🙂👍🏽 ‍", "word " * 3000, "word " * 3000, "same\vline\fbreak"]


def brute_codes(rows, parts=8, entries=16, rounds=6):
    """Full search in plain numpy over (vec_id, vector, label)."""
    kept = sorted((i, np.floor(4096 * np.array(v, dtype=float)).astype(int), label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    data = np.stack([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = data[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        far = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        if step < rounds:
            for part in range(parts):
                for entry in set(codes[:, part]):
                    own = data[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    errors = far.min(axis=2).sum(axis=1)
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {i: ("".join(f"{c:02x}" for c in code), int(error), by_label[label], digest)
            for (i, _, label), code, error in zip(kept, codes, errors, strict=True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vector_codes_of_sample_tables(spark, folder):
    rows = spark.read.parquet(os.path.join(data_dir(folder), "embeddings.parquet")).select("vec_id", "embedding", "label").collect()
    found = queries.vector_compression(spark, data_dir(folder)).collect()
    assert {row.vec_id: tuple(row[1:]) for row in found} == brute_codes([tuple(row) for row in rows]) and len(found) == len({row.vec_id for row in found})


def test_vector_codes_of_odd_rows(spark, tmp_path):
    """Ties, equal vectors, fewer vectors than entries, and rows that drop out."""
    odd = [(1, None, 1), (2, [0.0, None] * 8, 1), (3, [NAN] * 16, 1), (4, [0.5] * 15 + [INF], None)]
    good = [(i, [float((i * k) % 5 - 2) / 3 for k in range(16)], None if i % 3 else 7) for i in range(5, 15)]
    columns = "vec_id long, embedding array<float>, label int"
    for rows in (odd + good + [(20 + i, *row[1:]) for i, row in enumerate(good)], odd + good[:3]):
        spark.createDataFrame(rows, columns).withColumn("codes", F.lit("x")).write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
        exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
        assert {row.vec_id: tuple(row[1:]) for row in queries.vector_compression(spark, str(tmp_path)).collect()} == brute_codes(exact)
    spark.createDataFrame(odd, columns).write.mode("overwrite").parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.vector_compression(spark, str(tmp_path)).collect() == []


def test_nearest_entry_from_any_guess():
    random = np.random.default_rng(1)
    points, entries = random.integers(-3, 4, (400, 2)), random.integers(-3, 4, (9, 2))
    far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for guess in range(9):
        found, error = vector_codes.nearest(points, entries, np.full(400, guess))
        assert (found == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()


def test_vectors_of_unequal_length_stop_the_job(spark):
    rows = spark.createDataFrame([(1, [1.0] * 8, 0), (2, [1.0] * 16, 0)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(Exception, match="differ in length"):
        vector_codes.compress(rows)[0].collect()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(5000 + i, text) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id"), (5000, "same id")], "doc_id long, text string")
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").union(odd).withColumn("n_tokens", F.lit("x"))
    texts = [(row.doc_id, row.text or "") for row in docs.collect()]
    counts = [len(found.ids) for found in library.encode_batch([text for _, text in texts], add_special_tokens=False)]
    want = Counter((doc, len(text.encode()), n) for (doc, text), n in zip(texts, counts, strict=True))
    assert Counter(tuple(row) for row in token_counts.count_tokens(docs, path).collect()) == want
    assert token_counts.count_tokens(docs.where("false"), path).collect() == []


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="white space"):
        token_counts.whole_tokens(file.read())


def brute_audit(docs, labels):
    """Apply the five filters one after another, in every order."""
    good, toxic = ({row.doc_id for row in labels if row[name] == 1} - {None} for name in ("quality", "toxic"))
    first: dict[str, int] = {}
    for row in docs:
        if row.doc_id is not None:
            first[row.text or ""] = min(row.doc_id, first.get(row.text or "", row.doc_id))
    parts: dict[str, list] = {}
    for row in docs:
        text, words = row.text or "", (row.text or "").encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")),
                 "E": row.doc_id is not None and row.doc_id > first[text]}
        parts.setdefault(row.lang or "", []).append((row.doc_id, {name for name, failed in fails.items() if failed}))
    found = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [doc for doc, fails in left if name in fails]
                left = [(doc, fails) for doc, fails in left if name not in fails]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [len(left), len(gone), sum(name in fails for _, fails in rows) - len(gone),
                                                     sum(fails == {name} for _, fails in rows), len(good.intersection(gone)), len(toxic.intersection(gone))]
        for (own, order, step), row in found.items():
            if own == part:
                row.append(shapley[order[step - 1]])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_filter_audit(spark, folder, tmp_path):
    base = data_dir(folder)
    if folder == "made up":
        base = str(tmp_path)
        texts = [None, "", "", "A# b", "A# b", "x " * 300, "x " * 300, " ".join(map(str, range(250))), "AA " * 210 + "|"]
        rows = [(i if i % 7 else None, text, None if i % 2 else "en", "z") for i, text in enumerate(texts * 2, 1)]
        spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string").write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    docs, labels = (spark.read.parquet(f"{base}/{name}.parquet").collect() for name in ("documents", "labels"))
    found = queries.filter_interactions(spark, base)
    want = brute_audit(docs, labels)
    rows = {(row.part, row.filter_order, row.step): [row[name] for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
            for row in found.collect()}
    assert rows == want and len(rows) == 600 * len({row.lang for row in docs})


def test_audit_of_nothing_and_of_one_filter(spark):
    rows = spark.range(10).withColumn("part", F.lit("p"))
    assert filter_audit.audit_filters(rows.where("false"), F.col("part"), {"A": F.col("id") > 3}, {}).collect() == []
    (row,) = filter_audit.audit_filters(rows, F.col("part"), {"A": F.when(F.col("id") > 3, True)}, {}).collect()
    assert (row.filter_order, row.kept, row.removed, row.redundant, row.unique_fails, row.shapley) == ("A", 4, 6, 0, 6, 6)


def test_every_order_comes_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.neighbour_swaps(n):
            order[place : place + 2] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n)))) == 1 + sum(1 for _ in filter_audit.neighbour_swaps(n))
