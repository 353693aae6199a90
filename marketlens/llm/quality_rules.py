"""Learn an ordered list of threshold rules that rejects poor documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.texts import WHITE_SPACE, Spans, blocks, joined, mix, text_bytes, word_limits

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
LABELLED_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_digits", "n_lines")
RATIOS = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
FEATURES = ("n_words", *RATIOS)
Rule = list[tuple[str, str, float]]


def _per_text(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[limits[1:]] - sums[limits[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys if len(again) else np.zeros(len(keys), dtype=bool)


def count_block(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The numbers in ``COUNTS`` for each text."""
    data, limits = joined(texts)
    is_word = ~WHITE_SPACE[data]
    starts, ends = word_limits(is_word, limits)
    first_word = np.searchsorted(starts, limits)
    spans, text_of = Spans(data), np.repeat(np.arange(len(texts)), np.diff(first_word))
    in_set = lambda chars: _per_text(np.isin(data, list(chars)), limits)
    result = {"n_words": np.diff(first_word), "word_chars": _per_text(is_word & (data & 0xC0 != 0x80), limits),
              "n_symbols": in_set(SYMBOLS), "n_marks": in_set(MARKS), "n_capitals": in_set(range(65, 91)), "n_digits": in_set(range(48, 58))}

    words, repeat = spans.hashes(starts, ends), np.zeros(len(starts), dtype=bool)
    if len(words) > 2:
        own = np.flatnonzero(text_of[2:] == text_of[:-2])
        runs = mix(mix(mix(words[own]) + words[own + 1]) + words[own + 2]) + mix(text_of[own].astype(np.uint64))
        for skip in range(3):
            repeat[own[_repeated(runs)] + skip] = True
    result["n_repeat_words"] = _per_text(repeat, first_word)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([limits[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, limits[1:]]))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(limits, line_starts, side="right") - 1
    lines = spans.hashes(line_starts, line_ends) + mix(line_text.astype(np.uint64))
    order = np.argsort(lines, kind="stable")
    later = order[1:][lines[order[1:]] == lines[order[:-1]]]
    result["n_lines"] = np.bincount(line_text, minlength=len(texts))
    result["n_dup_lines"] = np.bincount(line_text[later], minlength=len(texts))
    return result


def _counted(rows: DataFrame, text: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of each row with the counts of its column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            counts = count_block(text_bytes(block.column(text)))
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), *(pa.array(counts[name].astype(np.int64)) for name in COUNTS)], [*kept, *COUNTS])

    schema = rows.select(*kept).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema)


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers in ``COUNTS`` for every whole text; a null or empty text has zeros."""
    return _counted(docs.select(F.col("doc_id").cast("long"), "text"), "text", ["doc_id"])


def with_ratios(counts: DataFrame) -> DataFrame:
    return counts.withColumns({name: F.expr(formula) for name, formula in RATIOS.items()})


def base_failed() -> Column:
    """Too short to be a document, or half of it repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _holds(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), dtype=bool)
    for name, sign, limit in rule:
        held &= values[name] >= limit if sign == ">=" else values[name] <= limit
    return held


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, cuts: int) -> Rule:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: Rule = []
    held = np.ones(len(poor), dtype=bool)
    while (held & ~poor).any() and len(rule) < len(FEATURES):
        before, best = np.log2((held & poor).sum() / held.sum()), (0.0, None)
        for name in FEATURES:
            for limit in np.unique(np.quantile(values[name][held & poor], np.linspace(0, 1, cuts))):
                for sign in (">=", "<="):
                    now = held & (values[name] >= limit if sign == ">=" else values[name] <= limit)
                    hit = (now & poor).sum()
                    gain = hit * (np.log2(hit / now.sum()) - before) if hit else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, (name, sign, float(limit)))
        if best[1] is None:
            break
        rule.append(best[1])
        held = _holds(rule, values)
    return rule


def _worth(rule: Rule, values: dict[str, np.ndarray], poor: np.ndarray) -> float:
    held = _holds(rule, values)
    return ((held & poor).sum() - (held & ~poor).sum()) / max(1, held.sum()) if rule else -1.0


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.8, cuts: int = 24) -> list[Rule]:
    """Cover the poor documents one rule at a time.

    Two thirds of the rows grow a rule, the other third prunes it: last
    conditions go while that makes the rule no worse there. The rows that a
    rule covers are set aside for the next. The list ends with the first rule
    that is right in less than ``least_precision`` of the pruning rows.
    """
    rules: list[Rule] = []
    left, prunes = np.ones(len(poor), dtype=bool), np.arange(len(poor)) % 3 == 2
    while (left & poor & ~prunes).any() and (left & poor & prunes).any():
        part = lambda rows: ({name: column[rows] for name, column in values.items()}, poor[rows])
        rule = _grow(*part(left & ~prunes), cuts)
        tested = part(left & prunes)
        while len(rule) > 1 and _worth(rule[:-1], *tested) >= _worth(rule, *tested):
            rule = rule[:-1]
        if not rule or _worth(rule, *tested) < 2 * least_precision - 1 or _holds(rule, tested[0]).sum() < 3:
            break
        rules.append(rule)
        left &= ~_holds(rule, values)
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The rules as one ordered Spark condition: true where the first rule that holds rejects a row."""
    verdict = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        holds = F.lit(True)
        for name, sign, limit in rule:
            holds = holds & (F.col(name) >= limit if sign == ">=" else F.col(name) <= limit)
        verdict = verdict.when(holds, F.lit(True))
    return verdict.otherwise(F.lit(False))


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality 0 or 1) and the texts they mark.

    At most ``max_rows`` labelled documents are read, chosen by a hash of
    their id. Without labels of both kinds there are no rules.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    rows = with_ratios(text_counts(marked)).where(~base_failed()).join(F.broadcast(sample), "doc_id").select("doc_id", "quality", *FEATURES)
    table = rows.orderBy("doc_id").toArrow()  # max_rows at most
    return learn_rules({name: table[name].to_numpy().astype(float) for name in FEATURES}, table["quality"].to_numpy() == 0)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id``, its counts, ``base_failed`` and ``kept``; one row for each row of ``docs``."""
    counts = with_ratios(text_counts(docs)).withColumn("base_failed", base_failed())
    return counts.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected(rules)).alias("kept"))


def kept_rows(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the rules keep, each judged by its own text, whatever its id. No row is moved."""
    places = [f"_{i}" for i in range(len(docs.columns))]  # names that no count has
    counts = with_ratios(_counted(docs.toDF(*places), places[docs.columns.index("text")], places))
    return counts.where(~base_failed() & ~rejected(rules)).select(*places).toDF(*docs.columns)
