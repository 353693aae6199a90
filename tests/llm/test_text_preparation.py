"""The text operators against brute-force versions, on small made-up rows and the small sample tables.

``ODD`` is made up for these tests: null, empty, long, repetitive and equal texts.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import (archives, byte_pairs, decontamination, language_model, quality_rules, repeated_bytes, sharding,
                            toxicity)
from tests.conftest import data_dir

ODD = ["", None, "   \n\t", "word", "a" * 5000, "b" + "a" * 60, "a" * 49, "same words again " * 40, "same words again " * 40, "É é <|endoftext|> don't  \n\n x",
       " ".join(f"w{i}" for i in range(200)), "new start " + " ".join(f"w{i}" for i in range(100)) + " other end",
       " ".join("changed" if i % 40 == 20 else f"w{i}" for i in range(200))]
SCHEMA = "doc_id long, text string, n_words string, hash string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Sample documents and the odd ones, with columns whose names the operators use themselves."""
    odd = spark.createDataFrame([(5000 + i, text, "x", "y", "z") for i, text in enumerate(ODD)], SCHEMA)
    sample = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    return sample.select("doc_id", "text", *(F.lit("x").alias(name) for name in ("n_words", "hash", "shard"))).union(odd).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("limit", [1 << 40, 20_000, 500])
def test_shards_are_exactly_as_large_as_they_say_and_bounded(docs, texts, limit):
    rows = sharding.shard_by_size(docs, "doc_id", F.octet_length("text"), limit).collect()
    sizes, members = Counter(), Counter()
    for row in rows:
        sizes[row.shard] += row.n_bytes
        members[row.shard] += 1
    assert len(rows) == len(texts)
    assert all(row.shard_bytes == sizes[row.shard] for row in rows)
    assert all(size <= limit or members[shard] == 1 for shard, size in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_one_key_with_most_rows_is_split(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, id, 7) AS k", "10 AS n")
    sizes = sharding.shard_by_size(rows, "k", F.col("n"), 500).groupBy("shard").agg(F.sum("n_bytes").alias("b")).collect()
    assert max(row.b for row in sizes) <= 500 and sum(row.b for row in sizes) == 30_000


def test_repeated_bytes_are_removed_from_later_documents(docs, texts):
    found, seen = by_id(repeated_bytes.remove_repeats(docs)), set()
    for doc in sorted(texts):
        text = texts[doc].encode()
        windows = [text[i : i + 50] for i in range(len(text) - 49)]
        cut = np.zeros(len(text) + 1, dtype=bool)
        for i, window in enumerate(windows):
            cut[i : i + 50] |= window in seen
        seen.update(windows)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], cut]).astype(int)))
        assert bytes(found[doc].kept) == bytes(b for b, gone in zip(text, cut, strict=False) if not gone)
        assert [x for span in found[doc].removed for x in (span.first, span.last)] == edges.tolist()


def test_rows_with_one_id_are_cut_by_their_own_text(spark):
    known, new, other = ("".join(f"{name}{i} " for i in range(40)) for name in "abc")
    rows = [(1, known), (2, known), (2, new), (2, other + known)]
    found = repeated_bytes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, bytes(row.kept).decode()) for row in found) == sorted([(1, known), (2, ""), (2, new), (2, other)])


def test_tokens_equal_those_of_the_public_library(docs, texts):
    tokens = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    found = by_id(byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens))
    for doc, text in texts.items():
        assert np.frombuffer(found[doc].ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert found[doc].decoded.decode() == text


def test_quality_counts(docs, texts):
    found = by_id(quality_rules.text_counts(docs))
    for doc, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + skip for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for skip in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        row = found[doc]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_rules_are_learned_as_threshold_conditions(spark):
    rng = np.random.default_rng(1)
    values = {name: rng.random(3000) for name in quality_rules.FEATURES}
    poor = (values["capital_share"] > 0.7) | ((values["digit_share"] > 0.5) & (values["n_words"] < 0.3))
    rules = quality_rules.learn_rules(values, poor)
    frame = spark.createDataFrame([tuple(map(float, row)) for row in zip(*values.values(), strict=True)], list(values))
    verdict = np.array([row[0] for row in frame.select(quality_rules.rejected(rules)).collect()])
    assert (verdict == poor).mean() > 0.97
    assert quality_rules.learn_rules(values, np.zeros(3000, dtype=bool)) == []


def test_benchmark_words(spark, docs, texts):
    items = {1: texts[5010][30:400], 2: "Same words", 3: None, 4: "...", 5: texts[0], 6: "w1 W2 w3"}
    found = by_id(decontamination.benchmark_hits(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = defaultdict(set)
    for item, text in items.items():
        own = words(text)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[i : i + size])].add(str(item))
    for doc, text in texts.items():
        own, hit, held = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if window := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    held |= window
        assert (found[doc].n_words, found[doc].n_hit, found[doc].item_ids) == (len(own), len(hit), sorted(held))


def test_no_benchmark_no_hits(spark, docs):
    assert decontamination.benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).where("n_hit > 0").count() == 0


def test_language_model(docs, texts):
    found = by_id(language_model.score_texts(docs, docs.where("doc_id % 2 = 0")))
    tokens = {doc: [*text.encode().lower().split(), None] for doc, text in texts.items()}
    counts = Counter(token for doc, own in tokens.items() if doc % 2 == 0 for token in own)
    for doc, own in tokens.items():
        base = sum(math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1)) for token in own)
        row = found[doc]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), counts.total())
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_language_model_uses_rare_runs_too(docs, texts, monkeypatch):
    """Few counts are sent to the tasks here, and the scores are still those of all counts."""
    for name in ("MODEL_SHARE", "FREQUENT_RUNS", "BUCKET_RUNS"):
        monkeypatch.setattr(language_model, name, 1000, raising=False)
    follow = defaultdict(Counter)
    plain = {doc: b"\n" * 6 + b" ".join(text.encode().lower().split()) + b"\n" for doc, text in texts.items()}
    for doc, text in plain.items():
        for i in range(6, len(text) if doc % 2 == 0 else 0):
            for size in range(7):
                follow[text[i - size : i]][text[i]] += 1

    @lru_cache(maxsize=None)
    def probability(context, byte):
        own = follow.get(context, Counter())
        if byte in own:
            return (own[byte] - 0.5) / own.total()
        lower = probability(context[1:], byte) if context else 1 / 256
        known = sum(probability(context[1:], other) if context else 1 / 256 for other in own)
        return lower * 0.5 * len(own) / own.total() / (1 - known) if own else lower

    found = by_id(language_model.score_texts(docs, docs.where("doc_id % 2 = 0")))
    for doc, text in plain.items():
        assert found[doc].score == pytest.approx(sum(math.log10(probability(text[i - 6 : i], text[i])) for i in range(6, len(text))))


@pytest.mark.parametrize("context", [b"\n\n\n\n\n\n", b" eht d", b"zqxjkv", b"\xa9\xc3 el "])
def test_language_model_probabilities_sum_to_one(docs, context):
    runs = language_model.corpus_counts(docs).where("NOT is_word").toArrow()
    levels = language_model.levels(runs["key"].to_numpy(), runs["n"].to_numpy(), range(language_model.CONTEXT_BYTES + 1))
    scorer = language_model.Scorer(language_model.build_trie(levels))
    keys = (np.arange(256) << 8 * language_model.CONTEXT_BYTES) + int.from_bytes(context, "big")
    assert (10 ** scorer.log10(keys)).sum() == pytest.approx(1)


def test_toxicity_on_held_out_rows(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights, bias = toxicity.fit_toxicity(docs, labels.where(~held))
    rows = toxicity.score_toxicity(docs, weights, bias).join(labels.where(held), "doc_id").toPandas()
    assert ((rows.score >= 0.5) == (rows.toxic == 1)).mean() > 0.95


def test_archives(spark, tmp_path):
    page = b"<p>\r\n\r\n caf\xe9 </p>" * 80
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    arc = lambda version, fields, extra, rows: b"".join(
        url + b" 192.0.2.1 " + date + b" text/html " + extra + str(len(content)).encode() + b"\n" + content + b"\n"
        for url, date, content in [(b"filedesc://x", b"20010101000000", version + b" 0 test\n" + fields + b"\n"), *rows])
    rows = [(b"http://a/with space", b"20200101000000", head + page), (b"http://b/", b"20210101000000", head + page), (b"http://c/", b"20200101000001", head),
            (b"dns:a", b"20200101000002", b"short"), (b"http://d/", b"20200101000003", head + b"short")]
    (tmp_path / "one.arc").write_bytes(arc(b"1", b"URL", b"", rows))
    (tmp_path / "two.arc").write_bytes(arc(b"2", b"URL", b"200 - - 0 two.arc ", [(b"http://e/", b"20190101000000", head + page)]))
    archives.write_warc(archives.read_arc(spark, f"file://{tmp_path}/*.arc"), f"file://{tmp_path}/warc")
    found = by_id(archives.read_warc(spark, f"file://{tmp_path}/warc"), "url")
    assert {url: row.record_type for url, row in found.items()} == {
        "http://a/with space": "revisit", "http://b/": "response", "http://c/": "response", "dns:a": "resource", "http://d/": "response", "http://e/": "revisit"}
    digest = hashlib.sha1(page).hexdigest()
    for url in ("http://a/with space", "http://b/", "http://e/"):
        assert (found[url].payload_bytes, found[url].payload_digest) == (len(page), digest)
    assert found["http://e/"].refers_to == found["http://b/"].record_id and bytes(found["http://b/"].content) == head + page
    assert (found["http://c/"].payload_bytes, found["dns:a"].payload_bytes) == (0, 5)


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up revisits whose digests are in base 32, of another algorithm or missing, and which don't tell the full size."""
    page = hashlib.sha1(b"page")
    digests = {"a": f"sha1:{base64.b32encode(page.digest()).decode()}", "b": f"SHA1:{page.hexdigest().upper()}", "c": "md5:00", "d": None}
    records = [f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
               + (f"WARC-Payload-Digest: {digest}\r\n" if digest else "") + "Content-Length: 19\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\n" for name, digest in digests.items()]
    (tmp_path / "other.warc").write_bytes("".join(records).encode())
    found = archives.read_warc(spark, f"file://{tmp_path}").collect()
    assert [(row.record_type, row.payload_digest, row.payload_bytes) for row in found] == [
        ("revisit", digest, None) for digest in (page.hexdigest(), page.hexdigest(), None, None)]
