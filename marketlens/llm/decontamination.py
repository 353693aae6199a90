"""Find benchmark passages in documents by winnowing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import ROW, numbered
from marketlens.session import checkpointed

WINDOW_WORDS = 13
GRAM_WORDS = 8
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 200_000


def words(text: Column) -> Column:
    """Words of letters and digits with A-Z in lower case; null has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), NO_WORD), "")


def _combined(table: DataFrame, column: str, length: int, combine) -> DataFrame:
    """Replace each element of an array by a combination of the ``length`` elements that start there.

    Doubling the covered run needs about log2(length) passes over the array.
    """
    done = 1
    while done < length:
        step = min(done, length - done)
        count = F.greatest(F.size(column) - step, F.lit(0))
        table = table.withColumn(column, F.zip_with(F.slice(column, 1, count), F.slice(column, 1 + step, count), combine))
        done += step
    return table


def _grams(table: DataFrame, length: int, column: str) -> DataFrame:
    """Add ``column``: the hash of every run of ``length`` words, by first word."""
    table = table.withColumn(column, F.transform("words", lambda word: F.xxhash64(word)))
    return _combined(table, column, length, lambda a, b: F.xxhash64(a, b))


def _fingerprints(table: DataFrame, lengths: list[int], key: str) -> DataFrame:
    """``key``, ``length`` and ``print``: what two texts with a common run of ``length`` words have in common.

    For whole windows, the smallest gram hash of every window is kept, so a
    run of ``WINDOW_WORDS`` words always shares one. Shorter runs are their
    own fingerprints.
    """
    found = []
    for length in lengths:
        gram = min(GRAM_WORDS, length) if length == WINDOW_WORDS else length
        prints = _combined(_grams(table, gram, "prints"), "prints", length - gram + 1, lambda a, b: F.least(a, b))
        found.append(prints.select(key, F.lit(length).alias("length"), F.explode(F.array_distinct("prints")).alias("print")))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _covered(hits: str) -> Column:
    """How many words the runs in a sorted array of (start, length) cover together."""
    first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(state: Column, run: Column) -> Column:
        end = run["start"] + run["length"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["total"] + F.greatest(F.lit(0), end - F.greatest(state["end"], run["start"]))).alias("total"))

    return F.aggregate(hits, first, add, lambda state: state["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count, for every document, the words that lie inside a passage of ``benchmark``.

    A passage is any run of 13 words of an item, or the whole of a shorter
    one. First, fingerprints of both sides are joined, which finds every
    document that shares a passage. The hits are then extended: in those
    documents alone, every run is compared word by word.

    Returns ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``, the sorted
    ids (as text) of the items found. Null or empty texts and items have no
    words and match nothing; an empty benchmark leaves every count at 0.
    Each row is judged by its own text, also where ids are null or repeated.
    """
    texts = numbered(docs.select("doc_id", "text")).select("doc_id", ROW, words(F.col("text")).alias("words"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")).where("size(words) > 0")
    items = items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    lengths = sorted(row[0] for row in items.select("length").distinct().collect()) or [WINDOW_WORDS]
    windows = (items.withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
               .groupBy("length", F.expr("slice(words, start, length)").alias("passage"))
               .agg(F.collect_set("item_id").alias("items"))).transform(checkpointed)
    known = _fingerprints(windows.withColumn("words", F.col("passage")), lengths, "passage").select("length", "print").distinct().transform(checkpointed)
    small = lambda table: F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
    suspects = _fingerprints(texts, lengths, ROW).join(small(known), ["length", "print"], "left_semi").select(ROW).distinct()
    suspected = texts.join(suspects, ROW, "left_semi")
    passages = small(windows.groupBy("length", F.xxhash64("passage").alias("hash")).agg(F.collect_list(F.struct("passage", "items")).alias("same")))
    runs = None
    for length in lengths:
        every = suspected.where(F.size("words") >= length).withColumn("start", F.explode(F.expr(f"sequence(1, size(words) - {length} + 1)")))
        some = every.select(ROW, F.lit(length).alias("length"), "start", F.expr(f"slice(words, start, {length})").alias("found"))
        runs = some if runs is None else runs.union(some)
    hits = (runs.withColumn("hash", F.xxhash64("found")).join(passages, ["length", "hash"])
            .withColumn("match", F.expr("filter(same, x -> x.passage = found)")).where("size(match) > 0"))
    found = hits.groupBy(ROW).agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.flatten("match.items"))))).alias("item_ids"))
    counts = texts.select("doc_id", ROW, F.size("words").cast("long").alias("n_words"))
    return counts.join(found.select(ROW, _covered("runs").cast("long").alias("n_hit"), "item_ids"), ROW, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def is_contaminated(least_share: float = 0.05) -> Column:
    """Whether at least a twentieth of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words"))
