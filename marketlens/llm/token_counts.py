"""Count the tokens of texts without merging the words that are known to be one token."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.texts import blocks, text_bytes

CACHED_WORDS = 400_000
CACHED_BYTES = 64


class Counter:
    """Counts the tokens of words, as the tokenizer described by the JSON text ``model`` would encode them.

    ``whole`` holds the pre-tokens that are one token each (see
    ``whole_tokens``); only other pre-tokens are merged.
    """

    def __init__(self, model: str, whole: frozenset[str]):
        self.tokenizer, self.whole, parts = Tokenizer.from_str(model), whole, json.loads(model)
        self.merge = self.tokenizer.model.tokenize
        self.added = [token["content"] for token in parts["added_tokens"]]
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def __call__(self, word: str) -> int:
        if any(token in word for token in self.added):
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if word.isascii() and word.isprintable():  # these letters stand for themselves in the byte alphabet
            pieces = self.split(word.lower())
        else:
            pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))]
        return sum(1 if piece in self.whole else len(self.merge(piece)) for piece in pieces)


def whole_tokens(model: str) -> frozenset[str]:
    """The vocabulary strings that, standing alone as a pre-token, are encoded as one token.

    Merge order can split a string although the vocabulary has it, so each
    one is tried. Strings are in the byte alphabet of the model and without
    its word end. Only tokenizers that drop white space and end each word
    alike are taken: with them no token depends on the next word.
    """
    tokenizer, parts = Tokenizer.from_str(model), json.loads(model)
    end = parts["model"].get("end_of_word_suffix")
    if not end or [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a \t b")] != ["a", "b"] \
            or any(set(token["content"]) & set(" \t\n\v\f\r") for token in parts["added_tokens"]):
        raise ValueError("the tokenizer does not split texts at white space")
    words = [token.removesuffix(end) for token in parts["model"]["vocab"] if token.endswith(end) and token != end]
    return frozenset(word for word in words if len(tokenizer.model.tokenize(word)) == 1)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole ``text``; ``tokenizer`` is the path of a JSON file.

    Counts equal those of the tokenizers library without begin and end
    tokens, truncation or padding; the names of added tokens count as one
    token where a text holds them. Null and empty texts have none. Every row
    is counted by itself, whatever its id. Each task remembers the words it
    has counted, up to a fixed number, and then starts afresh.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, whole_tokens(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, known = Counter(*shared.value), {}
        for block in blocks(batches):
            totals = []
            for text in text_bytes(block.column("text")):
                words = text.split()
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = set(words).difference(known)
                long = {word: count(word.decode()) for word in new if len(word) > CACHED_BYTES}
                known.update((word, count(word.decode())) for word in new if len(word) <= CACHED_BYTES)
                totals.append(sum(map((known | long if long else known).__getitem__, words)))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("n_bytes"), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sizes.mapInArrow(run, sizes.drop("text").schema.add("n_tokens", "long"))
