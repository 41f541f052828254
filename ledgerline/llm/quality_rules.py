"""Rule-based quality filter that stops at the first rule a text breaks.

Rules differ in cost and in how many texts they reject. Both are estimated on a
sample; the rules then run in order of rejections per unit of cost, each only on
texts that passed those before it. The order changes the time taken, never the result.
All work is done by Spark's own expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows on which cost and rejections are estimated.
SAMPLE_ROWS = 2000

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return let(lines_with_words(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice.

    Each window becomes one number, its hash rounded down to a multiple of the
    text's length plus its place. Sorted, equal windows are neighbours, so the
    cost stays near the text's length however long or repetitive it is."""

    def windows(w: Column) -> Column:
        def number(word: Column, i: Column) -> Column:
            h = F.shiftright(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)), 2)
            # Known not to be null, so that Spark sorts plain numbers.
            return F.coalesce(h - F.pmod(h, F.size(w)) + i, F.lit(0))

        return F.sort_array(F.transform(w, number))

    def places(s: Column, n: Column) -> Column:
        near = lambda e, i: (F.get(s, i + 1) - e < n) | (e - F.get(s, i - 1) < n)
        return F.sort_array(F.transform(F.filter(s, near), lambda e: F.pmod(e, n)))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b)

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(let(windows(w), lambda s: places(s, F.size(w))), covered)))


#: Each rule tells from a text, and its words, whether to reject it.
RULES: dict[str, Callable[[Column, Column], Column]] = {
    "few words": lambda t, w: F.size(w) < 50,
    "repeated phrases": lambda t, w: let(w, lambda x: 100 * repeated_words(x) > 50 * F.size(x)),
    "symbols": lambda t, w: 5 * F.regexp_count(t, F.lit(SYMBOLS)) > F.size(w),
    "exclamations": lambda t, w: 5 * F.regexp_count(t, F.lit("!")) > F.size(w),
    "repeated lines": lambda t, w: let(lines_with_words(t), lambda x: 2 * F.size(F.array_distinct(x)) < F.size(x)),
    "word length": lambda t, w: let(w, lambda x: ~(F.length(F.array_join(x, "")) / F.greatest(F.size(x), F.lit(1))).between(2, 15)),
}


def ordered_rules(docs: DataFrame, names: list[str]) -> list[str]:
    """``names`` by rejections per second on a sample, highest first."""
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")).limit(SAMPLE_ROWS).persist()
    sample.count()
    gain = {}
    for name in names:
        rejects = RULES[name](F.col("text"), words(F.col("text")))
        began = time.perf_counter()
        share = sample.agg(F.avg(rejects.cast("int"))).first()[0] or 0.0
        gain[name] = share / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(names, key=gain.__getitem__, reverse=True)


def passes(text: Column, words: Column, names: list[str]) -> Column:
    """Whether ``text`` breaks none of the rules, tried in the order of ``names``."""
    kept = F.lit(True)
    for name in reversed(names):
        kept = F.when(RULES[name](text, words), False).otherwise(kept)
    return kept


def quality_filter(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes all rules, unchanged.

    Null and empty texts have too few words and go. Repeated rows are judged alike."""
    names = ordered_rules(docs, list(RULES))
    text = F.coalesce("text", F.lit(""))
    return docs.where(let(words(text), lambda w: passes(text, w, names)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts behind the rules, per row of ``docs(doc_id, text)``, and the verdict.

    ``base_failed``: under 50 words, or more than half of them in repeated phrases;
    ``kept``: passed these and every other rule. A null text counts as empty."""
    names = ordered_rules(docs, [n for n in RULES if n not in ("few words", "repeated phrases")])
    text = F.coalesce("text", F.lit(""))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def judged(w: Column, c: Column) -> Column:
        failed = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        kept = F.when(failed, False).otherwise(passes(text, w, names))
        return F.struct(c.alias("counts"), failed.alias("base_failed"), kept.alias("kept"))

    report = let(words(text), lambda w: let(counts(w), lambda c: judged(w, c)))
    return docs.select("doc_id", report.alias("r")).select("doc_id", "r.counts.*", "r.base_failed", "r.kept")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
